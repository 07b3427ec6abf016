"""Structured Streaming jobs: micro-batches merged idempotently into tables.

No watermark is used: late rows are never dropped. Each micro-batch is merged
with ``foreachBatch`` into partitioned Parquet tables by recomputing only the
keys it touches, so replaying a batch after a restart, or a trigger with no
new rows, leaves the tables unchanged. Progress lives in the checkpoint.
"""
