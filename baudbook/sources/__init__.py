"""Readers for tables, raw text files, record files and lookup files."""
