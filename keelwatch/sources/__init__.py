"""Readers and writers for tables, topics, CSV datasets and filings."""
