"""Detect and redact credentials.

High-recall patterns generate candidates, and a random forest trained on labelled findings filters
out the false positives. Results contain the location of a secret, never its value.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    col,
    collect_set,
    inline,
    isnull,
    left,
    length,
    lit,
    right,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandcast.llm.corpus import (
    ROW_KEY,
    pack_rows,
    checkpoint,
    clean_text,
    map_texts,
    text_hash,
    select_texts,
)
from demandcast.llm.secret_candidates import (
    PREFILTER_REGEX,
    CONTEXT_CHARS,
    Finding,
    find_candidate_spans,
    extract_features,
    fit_clue_log_odds,
)
from demandcast.operators.joins import join_null_safe

REDACTED = "[REDACTED]"

_CHAR_SPAN = ("start_char", "end_char")
_BYTE_SPAN = ("start_byte", "end_byte")
_CANDIDATE_FIELDS = {
    "shape": pa.string(),
    **dict.fromkeys(_CHAR_SPAN + _BYTE_SPAN, pa.int64()),
    "features": pa.list_(pa.float64()),
}


@dataclass(frozen=True)
class SecretFilter:
    dictionary: frozenset[str]
    leanings: dict[tuple, float]
    forest: RandomForestClassificationModel
    threshold: float = 0.5


def fit_secret_filter(
    labelled_df: DataFrame,
    dictionary: Collection[str],
    max_rows: int = 20_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Train the filter on up to ``max_rows`` findings, sampled deterministically by content hash.

    ``labelled_df`` must have ``path``, ``before``, ``value``, ``after`` and ``is_secret``. Rows
    without a value or label are ignored, and both classes must be present. ``dictionary`` contains
    lower-case words.
    """
    sample = (
        labelled_df.select(
            clean_text("path").alias("path"),
            right(clean_text("before"), lit(CONTEXT_CHARS)).alias("before"),
            clean_text("value").alias("value"),
            left(clean_text("after"), lit(CONTEXT_CHARS)).alias("after"),
            col("is_secret").cast("boolean").cast("int").alias("label"),
        )
        .filter("value != '' AND label IS NOT NULL")
        .orderBy(xxhash64(*Finding._fields, "label"))
        .limit(max_rows)
        .collect()
    )
    findings = [Finding(*row[:-1]) for row in sample]
    labels = [row.label for row in sample]
    if set(labels) != {0, 1}:
        raise ValueError("training needs both real secrets and false positives")
    dictionary, log_odds = frozenset(dictionary), fit_clue_log_odds(findings, labels)
    features = [extract_features(finding, dictionary, log_odds) for finding in findings]
    features_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"label": labels, "values": features})
    )
    # Bagging depends on partitioning, so use one partition to get the same model on any cluster.
    train_df = features_df.coalesce(1).withColumn("features", array_to_vector("values"))
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=12, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretFilter(dictionary, log_odds, classifier.fit(train_df))


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path: str | None = None
) -> DataFrame:
    """Return one row per candidate secret in each document, in a single pass with no shuffle.

    The output has ``doc_id``, the candidate's ``shape``, its zero-based, half-open span from
    ``start_char`` to ``end_char``, its ``score``, and ``is_secret``, which is true at or above the
    model's threshold. ``path`` names the column with each document's source path; a null is
    treated as an empty path.

    Texts are scanned in full. Null and empty texts have no candidates. Rows with a null or
    duplicate id are scanned normally, and empty input gives an empty result.
    """
    return _score_candidates(docs, model, path).drop("text_hash", *_BYTE_SPAN)


def redact_secrets(
    docs: DataFrame, model: SecretFilter, path: str | None = None
) -> DataFrame:
    """Replace each secret ``scan_secrets`` finds with ``REDACTED``, keeping all rows and columns."""
    spans = array_sort(collect_set(struct(*_BYTE_SPAN)))
    secrets_df = (
        _score_candidates(docs, model, path)
        .filter("is_secret")
        .groupBy(*ROW_KEY)
        .agg(spans.alias("spans"))
    )
    joined_df = join_null_safe(
        pack_rows(docs), checkpoint(secrets_df, "secrets"), ROW_KEY, "left"
    )
    text = when(isnull("spans"), col("row.text")).otherwise(
        _redact(clean_text("row.text"))
    )
    return joined_df.select(inline(array(col("row").withField("text", text))))


def _redact(text: Column) -> Column:
    """Redact spans by byte offset, since Spark rescans the text for every character offset."""

    def replace_spans(text_bytes: Column) -> Column:
        starts = array_prepend(col("spans.end_byte"), lit(0).cast("long"))
        ends = array_append(col("spans.start_byte"), length(text_bytes).cast("long"))
        segments = zip_with(
            starts, ends, lambda start, end: substr(text_bytes, start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), REDACTED)

    # Bind the text as a lambda argument so that it is encoded once rather than once per span.
    return transform(array(text.cast("binary")), replace_spans)[0]


def _locate_candidates(text: str) -> Iterator[tuple[str, int, int, int, int]]:
    """Yield each candidate's shape, character span and byte span, ordered by start offset."""
    prev_end = end_byte = 0
    for shape, start, end in sorted(
        find_candidate_spans(text), key=lambda span: span[1]
    ):
        start_byte = end_byte + len(text[prev_end:start].encode())
        prev_end = end
        end_byte = start_byte + len(text[start:end].encode())
        yield shape, start, end, start_byte, end_byte


def _score_candidates(
    docs: DataFrame, model: SecretFilter, path: str | None
) -> DataFrame:
    dictionary = model.dictionary
    log_odds = model.leanings

    def extract_candidates(batch: pa.RecordBatch) -> dict:
        candidates = []
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], PREFILTER_REGEX)
        ):
            text = batch["text"][row].as_py()
            source_path = batch["path"][row].as_py()
            for shape, start, end, *byte_span in _locate_candidates(text):
                features = extract_features(
                    Finding.at(source_path, text, start, end), dictionary, log_odds
                )
                candidates.append((row, shape, start, end, *byte_span, features))
        return {
            name: [row[i] for row in candidates]
            for i, name in enumerate(("row", *_CANDIDATE_FIELDS))
        }

    texts_df = select_texts(
        docs, text_hash(), clean_text(path or lit("")).alias("path")
    )
    candidates_df = map_texts(texts_df, extract_candidates, **_CANDIDATE_FIELDS)
    predictions_df = model.forest.transform(
        candidates_df.withColumn("features", array_to_vector("features"))
    )
    score = vector_to_array("probability")[1].alias("score")
    scored_df = predictions_df.select(
        *ROW_KEY, "shape", *_CHAR_SPAN, *_BYTE_SPAN, score
    )
    return scored_df.withColumn("is_secret", col("score") >= model.threshold)
