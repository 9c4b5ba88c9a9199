"""Structured Streaming jobs that keep the current tables up to date.

State lives in Spark's state store: each stream is a keyed ``max``/``min`` of
(time, row) structs in update mode, the same aggregate the batch ingest uses, so
late and out-of-order rows resolve exactly as a batch pass over everything would.
Each micro-batch merges the changed keys into committed table versions; a batch id
already committed is skipped, so replays after a restart never double count.
"""
