"""Structured Streaming jobs over deliveries as they arrive.

Each job reads a folder of arriving Parquet files with ``readStream`` and
processes micro-batches in ``foreachBatch``. Every micro-batch writes its
outputs into fresh folders and publishes them with a commit marker named by the
batch id, so a batch replayed after a restart is recognised and skipped:
together with the stream checkpoint this gives each row exactly one effect.
State that must outlive a batch (pairs already seen, headers known, rows
waiting for their header) is kept as committed Parquet folders and joined
against the next batch.
"""
