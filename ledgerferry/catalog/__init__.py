"""Column catalog operations for the hosted databases: listings, target schemas, keys and DDL."""
