"""Structured Streaming jobs that update warehouse tables as files and change events arrive."""
