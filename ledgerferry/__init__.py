"""Migrate ERP databases between MySQL and PostgreSQL on Spark, with verification and reporting."""

__version__ = "0.1.0"
