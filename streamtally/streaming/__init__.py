"""Structured Streaming jobs.

These jobs accept arbitrarily late records, which rules out watermarks. Without watermarks, Spark's
state store would keep every key on the executors indefinitely. Instead, each micro-batch is aggregated
independently and upserted into Parquet tables, where old keys add no overhead until a batch touches them.
"""
