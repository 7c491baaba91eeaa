"""Readers and writers for files with declared schemas, raw API responses, tables, CSV and JDBC."""
