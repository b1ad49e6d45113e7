"""Readers: source tables, catalogs, database tables and file-store listings."""
