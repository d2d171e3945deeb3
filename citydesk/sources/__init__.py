"""Readers and writers: tables, NDJSON extracts and the paged open-data service."""
