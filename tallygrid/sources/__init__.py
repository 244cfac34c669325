"""Readers, parsers, writers and table storage."""
