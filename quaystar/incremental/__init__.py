"""Incremental loads of stored tables. Each is idempotent and safe to retry if interrupted."""
