"""Readers and writers for CSV exports, landing zones, stage tables and keyed upserts."""
