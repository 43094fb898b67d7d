"""Streaming and incremental jobs: Structured Streaming aggregations and
batch upserts that keep keyed tables current as input arrives."""
