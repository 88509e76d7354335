"""Structured Streaming jobs. Each consumes a streaming DataFrame and incrementally updates tables in a ``Store``.

No job uses a watermark, because late-arriving warehouse rows must still be processed. State that would grow
unbounded in Spark's state store is kept in date-partitioned tables instead, and each micro-batch accesses
only the partitions for the dates it contains.
"""
