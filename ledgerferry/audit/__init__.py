"""Migration audits: row counts, content, referential integrity, column profiles and statistics."""
