"""Shared model training utilities: deterministic partitioning and model persistence."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame

from demandcast.sources.store import TableStore

ROWS_PER_TASK = 25_000


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort a persisted table based only on its unique ``keys`` and row count.

    Seeded sampling and floating-point sums depend on partitioning and row order. This makes both
    independent of the input file layout and the cluster size.
    """
    n_partitions = max(1, math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def save_model(store: TableStore, name: str, model: MLWritable) -> None:
    """Save ``model`` as the current version of ``name``. Previous versions are retained."""
    model_dir = f"models/{name}-{uuid.uuid4().hex}"
    with store.transaction() as txn:
        model.save(f"{store.root}/{model_dir}")
        txn.set_note(name, model_dir)


def load_model[M: MLReadable](store: TableStore, name: str, model_class: type[M]) -> M:
    model_dir = store.snapshot().note(name)
    if model_dir is None:
        raise LookupError(f"{store.root} has no model {name!r}")
    return model_class.load(f"{store.root}/{model_dir}")
