"""Structured Streaming runners of the warehouse jobs (file sources, ``foreachBatch`` sinks)."""
