"""Typed readers for the directory tables and writers for search extracts."""
