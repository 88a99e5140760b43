"""Builders for the date dimension and synthetic test tables of any size."""
