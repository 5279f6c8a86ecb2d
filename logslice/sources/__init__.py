"""Readers for access-log objects and stored tables."""
