"""Readers and writers for input tables, the warehouse, text exports and config directories."""
