"""End-to-end pipelines that ingest an export, build the models and validate them."""
