"""Structured Streaming jobs that incrementally update stored tables.

Each ``maintain_*`` function takes a stream and an output folder, processes all available data and
returns the stored table. Calling it again with the same folder resumes from the checkpoint. With a
``poll_interval``, it runs continuously instead. Other applications can read the result while it
runs through the corresponding ``*_table`` function.

Arbitrarily late data must still be included, so no job sets a watermark. Per-key state, such as a
track's first occurrence, is kept in Spark's state store, and each micro-batch writes the rows it
changed. State is never evicted, so use RocksDB; see ``session.RECOMMENDED_SETTINGS``.
"""
