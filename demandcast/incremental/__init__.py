"""Incremental updates of stored results as batches arrive, without rereading earlier input.

Each step updates tables within a ``Transaction``. When run through ``TableStore.apply_once``, a
batch is applied exactly once, even if it is redelivered or interrupted.
"""
