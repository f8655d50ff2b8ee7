"""Readers for stored tables, word lists and streaming feeds."""
