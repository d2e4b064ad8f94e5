"""Pipeline that turns raw documents into packed training tokens, checkpointing each stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the ``documents``, ``labels`` and ``benchmark`` tables. All but the last stage
preserve their input columns, whatever their names. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from demandcast.llm import jobs
from demandcast.llm.corpus import checkpoint
from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.near_duplicates import drop_near_duplicates
from demandcast.llm.packing import pack_pieces
from demandcast.llm.secret_scan import SecretFilter, redact_secrets
from demandcast.llm.toxicity import FactorizationMachine, drop_toxic
from demandcast.session import build_session


def remove_toxic(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: FactorizationMachine | None = None,
) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or more.

    The default model is trained on the ``labels`` table in ``sf_dir``. Rows are scored
    independently, even if their id is null or duplicated. Null text is treated as empty.
    """
    return drop_toxic(docs, model or jobs.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% or more of their five-word shingles, keeping the lowest id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Null or blank texts are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that match any 13-word n-gram of a benchmark item in at least 11 positions.

    Shorter items must match in full, with one substitution allowed for items of ten or more words.
    Items under four words must match the row's entire text. See ``MatchTolerance`` for scripts
    without spaces. Rows are checked independently, even if their id is null or duplicated. Null
    and empty texts are kept.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: SecretFilter | None = None
) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped.

    Requires a ``source`` column, which the model uses as the file path. Both ``source`` and
    ``n_chars`` may be null. Rows are processed independently, even if their id is null or
    duplicated. Rows without secrets, including those with null or empty text, are unchanged.
    """
    text_length = coalesce(length("text"), lit(0))
    with_length_offset = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted = redact_secrets(
        with_length_offset, model or jobs.secret_model(spark, sf_dir), path="source"
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4096-token sequences.

    Returns one row per piece, with its token ``ids`` and position in a sequence. Rows with null or
    duplicate ids are included. A null or empty text becomes a single end-of-text token.
    """
    return pack_pieces(jobs.token_pieces(docs), jobs.CONTEXT_WINDOW)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(
        args.output, compression="zstd"
    )
