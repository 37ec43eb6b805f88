"""Structured Streaming jobs that update published tables as files arrive.

Facts can arrive months late and must still be counted, so no job sets a watermark. Spark's state
store is used only for aggregates with the same cardinality as the published output; state that
grows with the raw input is stored in a partitioned table instead.
"""
