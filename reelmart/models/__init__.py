"""Warehouse models: staging, the star schema and the analyses built on it."""
