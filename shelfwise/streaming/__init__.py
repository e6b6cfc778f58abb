"""Structured Streaming forms of the jobs: topic readers, keyed pairing state,
the live decision service, streaming ingest and live spend."""
