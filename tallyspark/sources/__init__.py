"""Readers: Parquet tables, CSV with malformed-line reporting, HTML product pages."""
