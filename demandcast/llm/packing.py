"""Pack document pieces into training sequences with little padding.

Only the length histogram is collected to the driver, and only a slot table is broadcast back; the
context window bounds the size of both. Pieces are numbered within each length and assigned to
slots by row number.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    transform,
    when,
)

from demandcast.llm.corpus import checkpoint
from demandcast.llm.layouts import MAX_PACKING_DEPTH, Layout, plan_layouts
from demandcast.llm.tokens import ID_TYPE
from demandcast.operators.ranking import add_group_row_number

_SLOT_COLUMN_NAMES = (
    "length",
    "first_row",
    "n_rows",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, window: int, depth: int = MAX_PACKING_DEPTH
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    ``pieces`` needs the ``doc_id``, ``start`` and ``length`` from ``tokenize_into_pieces``. Other
    columns are passed through, but an existing ``sequence_id`` or ``offset`` is overwritten. Pieces
    of equal length are placed in id order, duplicate rows each get a slot, and empty input gives
    an empty result. Raises ``ValueError`` if a length is not between 1 and ``window``.
    """
    piece_struct = struct("*").alias("piece")
    nested = pieces.drop("sequence_id", "offset").select(piece_struct)
    keyed_pieces = checkpoint(
        nested.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    piece_lengths = keyed_pieces.select(
        "key", "piece.doc_id", "piece.start", "piece.length"
    )

    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, window, depth))
    )

    slot_index = col("row_no") - col("first_row")
    assignments = (
        add_group_row_number(piece_lengths, ["length"], ["doc_id", "start", "key"])
        .join(broadcast(slots), "length")
        .filter(slot_index.between(0, col("n_rows") - 1))
        .withColumn("number", slot_index)
        .selectExpr(
            "key",
            "first_sequence + number DIV per_sequence AS sequence_id",
            "first_offset + number % per_sequence * length AS offset",
        )
    )
    return keyed_pieces.join(assignments, "key").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, window: int, pad_id: int, pad_powers_of_two: bool = True
) -> DataFrame:
    """Return each sequence's ``n_tokens``, ``ids`` padded to ``window``, and ordered ``pieces``.

    The piece offsets are the boundaries needed for an attention mask. If ``pad_powers_of_two`` is
    false, a sequence whose length is a power of two is left unpadded. Pieces with a null or
    duplicate ``doc_id`` keep the position assigned by ``pack_pieces``, like any other piece.
    Extra columns are ignored, and empty input gives an empty result.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    skip_padding = (bit_count("n_tokens") == 1) & lit(not pad_powers_of_two)
    target_length = when(skip_padding, col("n_tokens")).otherwise(window).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, target_length * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Return one row per layout and piece length, with the range of row numbers assigned to it."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, n in layout.lengths.items():
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    n * layout.repeats,
                    n,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += n * layout.repeats
            offset += n * length
        sequence_id += layout.repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMN_NAMES)).T
    return pa.table(list(columns), _SLOT_COLUMN_NAMES)
