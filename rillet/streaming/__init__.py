"""Long-running Structured Streaming jobs.

Every job takes its source, output and checkpoint locations as parameters,
returns the started queries, and survives a stop and restart: offsets,
processed files and aggregate state live in the checkpoint, and every sink
either appends through a transactional log or replaces a whole micro-batch.
"""
