"""Reports on sales, deliveries, stock and the catalogue.

Each report takes cleaned rows, from the store or directly from the extracts. Rows are aggregated to
daily or monthly grain before window functions are applied, so window partition size is bounded by
the date range even for skewed keys.
"""
