"""Incrementally maintained tables that track each phone's entry as new records arrive."""
