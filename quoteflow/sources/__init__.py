"""Readers and writers: raw keyed tables, seeds and the document archive."""
