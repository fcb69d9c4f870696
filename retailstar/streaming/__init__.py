"""Structured Streaming versions of the load jobs.

Feed files landing in a folder are read as a stream of new files; the
dimensions are snapshotted once when a stream starts and joined as static
sides. Sinks are idempotent per micro-batch, so a restart from the
checkpoint or a replayed batch adds no rows.
"""
