"""Readers and writers of stored tables: bars, listings, result stores and model catalogs."""
