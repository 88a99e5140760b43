"""Readers for tables, CSV exports, the sales feed, the raw zone and dimension bundles."""
