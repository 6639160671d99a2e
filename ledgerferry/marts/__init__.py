"""Build and publish the nine reporting marts with MySQL or PostgreSQL semantics."""
