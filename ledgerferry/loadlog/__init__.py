"""Bulk load log analysis: outcomes, errors, table statistics and backup retention."""
