"""Readers, writers and table landing."""
