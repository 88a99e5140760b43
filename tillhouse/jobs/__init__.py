"""Batch jobs that move data from the feed through the raw zone into the processed zone."""
