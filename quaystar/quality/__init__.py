"""Data quality: checks on published tables, profiles of raw cells, and audits of clean rows."""
