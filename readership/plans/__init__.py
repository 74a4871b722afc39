"""Pipelines: demand, usage, downloads, catalogue, reach, citations and account extracts."""
