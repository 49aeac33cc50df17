"""Aggregations, ordered scans, reports and result-store merges."""
