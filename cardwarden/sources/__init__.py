"""Readers for Parquet extracts, the landing folder, and its text files and workbooks."""
