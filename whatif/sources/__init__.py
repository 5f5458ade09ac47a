"""Readers and writers for Parquet tables, CSV exports, databases, JSON Lines and scratch space."""
