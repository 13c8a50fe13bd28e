"""Incremental jobs on Structured Streaming: raw files arrive, keyed tables stay current."""
