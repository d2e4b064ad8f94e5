"""Structured Streaming jobs that update tables incrementally as feed files arrive.

None of them sets a watermark. Hospital records can arrive years late, and a mistyped future date
would advance the watermark past all valid events, so any watermark would drop rows. State is
bounded in other ways: per-period counts live in Spark's state store, where the number of calendar
periods limits their size, and state that grows with event volume lives in partitioned tables, from
which each batch reads only the partitions it needs.
"""
