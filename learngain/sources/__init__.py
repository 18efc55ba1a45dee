"""Readers for drop folders, workbooks, CSV exports, Parquet tables and site settings."""
