"""Readers for landing tables, files on disk and lookup lists, plus report writers."""
