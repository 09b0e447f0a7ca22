"""Structured Streaming jobs over the revision feed and label write-backs.

Every job keeps a checkpoint, so a restart resumes from the last committed
micro-batch. Sinks are either Spark's file sink (exactly-once append) or a
keyed snapshot table written from ``foreachBatch`` with the batch id as the
snapshot version, so a replayed batch rewrites the same snapshot.
"""
