"""Ingestion logic for the three daily feeds: reading files, validating them and selecting the rows to load."""
