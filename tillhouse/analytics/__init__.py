"""Analytics reports over the star schema.

Reports accept raw sales from the feed and deduplicate them. Revenue is in integer cents.
Unless noted otherwise, strings are compared exactly and nulls form a separate group.
"""
