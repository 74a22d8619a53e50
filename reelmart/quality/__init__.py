"""Data quality: the input contract, warehouse checks and data cleaning audits."""
