"""End-to-end jobs, from source to sink, run by the CLI."""
