"""Column expressions: buckets, keys, hashes, dates and test statistics."""
