"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory holds a ``<table>.parquet`` for each table a job needs: ``documents``, ``labels``,
``benchmark``, ``embeddings`` or ``pages``. A ``findings`` table of labelled secrets is optional.
"""

from __future__ import annotations

import json
import os
import re
from datetime import datetime
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, struct, try_sum

from demandcast.llm import archive, neighbours, passages, quality, toxicity, warc
from demandcast.llm.byte_tokens import tokenize_to_pieces
from demandcast.llm.corpus import checkpoint
from demandcast.llm.decontamination import find_benchmark_overlaps
from demandcast.llm.island_packing import pack_by_evolution
from demandcast.llm.learning import in_fold
from demandcast.llm.licenses import scan_licenses
from demandcast.llm.manifest import read_manifest, write_manifest
from demandcast.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from demandcast.llm.packing import assemble_sequences, pack_pieces
from demandcast.llm.secret_examples import generate_synthetic_findings
from demandcast.llm.secret_scan import SecretFilter, fit_secret_filter, scan_secrets
from demandcast.llm.tokens import Encoder, tokenize_into_pieces
from demandcast.llm.vector_codes import compress_vectors
from demandcast.operators.joins import join_group_values
from demandcast.session import new_scratch_path
from demandcast.sources.filesystem import FileSystem

# (number of folds, holdout fold) for each classifier. Holdout labels are excluded from training.
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (4, 2)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
CONTEXT_WINDOW = 4096
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
BEST_FIT_WINDOW = 1024

# Pages have no capture timestamp, but WARC records require one.
DEFAULT_TIMESTAMP = datetime(1970, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries, k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all overlaps between documents and benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Archive the pages as WARC records, read them back, and return an index of their contents."""
    output_dir = archive_dir or new_scratch_path(spark, "page-archive")
    archive.write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages"), captured),
        output_dir,
    )
    return warc.build_page_index(archive.read_archive(spark, output_dir))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence statements in the documents and report how they differ from the standard text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 80% similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, percent=80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(
        docs, _read_training_labels(spark, data_dir, QUALITY_FOLD)
    )
    return _with_holdout_flag(quality.score_quality(docs, model), QUALITY_FOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _with_holdout_flag(scores, TOXICITY_FOLD)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), CONTEXT_WINDOW)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed token id sequences, padded with EOS unless their length is a power of two."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return assemble_sequences(
        pack_pieces(pieces, CONTEXT_WINDOW),
        CONTEXT_WINDOW,
        EOS_TOKEN_ID,
        pad_powers_of_two=False,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words repeated from an earlier document, allowing for edits."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Find candidate credentials and classify whether each is a real secret."""
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, secret_model(spark, data_dir, tokenizer_dir), path="source"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct so that a null label is a valid join key.
    labelled = vectors.select("vec_id", struct("label").alias("label"), "embedding")
    codes, codebooks = compress_vectors(labelled)
    codes = checkpoint(codes, "codes")
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    return join_group_values(
        codes, label_errors.hint("merge"), ["label"], ["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def best_fit_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign documents to 1024-token sequences, splitting only those that exceed that length."""
    tokenizer = _resolve_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_to_pieces(docs, tokenizer, EOS_TOKEN_ID, BEST_FIT_WINDOW)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_by_evolution(checksummed, BEST_FIT_WINDOW)


def document_proofs(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Write a Merkle manifest of the documents and return each document's inclusion proof."""
    return write_manifest(
        read_table(spark, data_dir, "documents"), manifest_dir
    ).proofs()


def changed_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the documents that were modified, removed or added since the manifest was written."""
    verification = read_manifest(spark, manifest_dir).verify(
        read_table(spark, data_dir, "documents")
    )
    return verification.filter("NOT verified").select("doc_id", "status")


JOBS = (
    nearest_neighbours,
    benchmark_leaks,
    archive_pages,
    license_statements,
    near_duplicates,
    quality_scores,
    toxicity_scores,
    packed_pieces,
    training_sequences,
    repeated_passages,
    secret_findings,
    vector_codes,
    best_fit_pieces,
    document_proofs,
    changed_documents,
)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, TOXICITY_FOLD)
    )


def secret_model(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> SecretFilter:
    """Train a secret filter on the ``findings`` table, or on synthetic findings if it is missing.

    The filter's dictionary consists of the whole words in the tokenizer vocabulary.
    """
    tokenizer = _resolve_tokenizer_path(tokenizer_dir)
    if FileSystem(spark, data_dir).exists(f"{data_dir}/findings.parquet"):
        return fit_secret_filter(
            read_table(spark, data_dir, "findings"), _load_whole_words(tokenizer)
        )
    return _fit_default_secret_model(spark, tokenizer)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoder = Encoder.from_file(
        _resolve_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, by_word=True
    )
    return tokenize_into_pieces(docs, encoder, CONTEXT_WINDOW).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


@lru_cache(maxsize=1)
def _fit_default_secret_model(spark: SparkSession, tokenizer: Path) -> SecretFilter:
    """Fit a filter on synthetic findings. Cached per session, since it reads no input table."""
    words = _load_whole_words(tokenizer)
    return fit_secret_filter(generate_synthetic_findings(spark, words), words)


def _load_whole_words(tokenizer: Path) -> list[str]:
    vocabulary = json.loads(tokenizer.read_text("utf-8"))["model"]["vocab"]
    return [
        match[1]
        for token in vocabulary
        if (match := re.fullmatch("([a-z]+)</w>", token))
    ]


def _resolve_tokenizer_path(
    tokenizer_dir: str | None, name: str = TOKENIZER_FILE
) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def _read_training_labels(
    spark: SparkSession, data_dir: str, fold: tuple[int, int]
) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(*fold))


def _with_holdout_flag(scores: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scores.select(
        "doc_id", in_fold(*fold).alias("held_out"), "score", "predicted"
    )
