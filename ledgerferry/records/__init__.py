"""Processing of exported records, whose text cells are interpreted from the catalog at run time."""
