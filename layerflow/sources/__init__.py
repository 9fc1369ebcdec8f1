"""Readers and writers for the raw JSON layer, tables and the paged source."""
