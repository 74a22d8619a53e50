"""Incremental table updates from a change extract, without a full rebuild."""
