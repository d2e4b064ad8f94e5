"""Shared utilities for corpus operators: reading documents and applying NumPy code to their text.

A document table has an integer ``doc_id`` and a ``text`` column. Operators ignore other columns
unless documented otherwise, so extra columns can have any name. Null text is treated as empty, and
invalid UTF-8 bytes are read as the replacement character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from demandcast.llm.words import lengths_to_bounds
from demandcast.session import materialise, release_native_memory, setting

# Texts are processed in slices of about this size so that their arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# Composite key that identifies a row even if its ``doc_id`` is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each write in the block as soon as it finishes.

    Otherwise they remain until the next garbage collection and accumulate over a job's steps.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint(df: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory, truncating its lineage.

    Downstream steps then survive executor loss, get accurate size statistics, and can have skewed
    joins against the table split.
    """
    release_native_memory(df.sparkSession)
    with eager_shuffle_cleanup(df.sparkSession):
        return materialise(df, label, compression="zstd", within=within)


def union_sequentially(
    dfs: Iterable[DataFrame], label: str, within: str | None = None
) -> DataFrame:
    """Checkpoint and union ``dfs`` one by one, so only one has shuffle files on disk at a time."""
    return reduce(DataFrame.union, (checkpoint(df, label, within) for df in dfs))


def clean_text(text: Column | str = "text") -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``extra_cols`` and a non-null ``text`` for every row."""
    return docs.select(
        col("doc_id").cast("long"), *extra_cols, clean_text().alias("text")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", text_hash(), struct("*").alias("row"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output references other documents.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Rows with a unique id bypass the text aggregation.
    """
    rows = pack_rows(docs).filter(isnotnull("doc_id"))
    counts = rows.groupBy("doc_id").agg(count("*").alias("n_rows"))
    duplicate_ids = checkpoint(
        counts.filter("n_rows > 1").select("doc_id"), "repeated-ids"
    )
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(max_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices covering ``texts``, each at most ``n_bytes`` plus one text in size."""
    byte_offsets = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.unique(byte_offsets // n_bytes, return_index=True)[1]
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_texts(
    texts: DataFrame,
    transform: BatchTransform,
    consumed: Sequence[str] = ("text",),
    **output_types: pa.DataType,
) -> DataFrame:
    """Apply ``transform`` slice by slice, replacing the ``consumed`` columns with its output.

    The text column must come first in ``consumed``. ``transform`` returns either one value per
    input row, or any number of values plus the input ``row`` index of each. All other columns are
    passed through.
    """
    passthrough_schema = texts.drop(*consumed).schema
    passthrough_cols = passthrough_schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[consumed[0]]):
                result = transform(batch[rows])
                passthrough = batch[rows].select(passthrough_cols)
                if "row" in result:
                    passthrough = passthrough.take(pa.array(result["row"], pa.int64()))
                outputs = [
                    pa.array(result[name], dtype)
                    for name, dtype in output_types.items()
                ]
                if len(outputs[0]):
                    yield pa.record_batch(
                        [*passthrough.columns, *outputs],
                        [*passthrough_cols, *output_types],
                    )

    added_schema = from_arrow_schema(pa.schema(output_types))
    return texts.mapInArrow(
        transform_batches, StructType([*passthrough_schema, *added_schema]).toNullable()
    )


def score_texts(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a column that scores each text with ``score_fn``."""

    @arrow_udf("double")
    def text_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(score_fn(texts[rows]) for rows in iter_text_slices(texts))]
            )
        )

    return text_score(clean_text(text))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``to_list_array``, but packed as binary to avoid per-element overhead in Spark."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])
