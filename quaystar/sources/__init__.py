"""Readers for the extracts and for drop folders of loosely formatted CSV files."""
