"""Readers and writers for datasets, output directories and materialized tables."""
