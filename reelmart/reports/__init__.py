"""Reports that supplement the standard analyses, built from the comma-separated list columns of staged titles."""
