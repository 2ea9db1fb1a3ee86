"""Readers and writers for input tables, raw files, stored tables, databases and the price service."""
