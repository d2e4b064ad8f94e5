"""Synthetic texts and DataFrames for the tests."""

import random

from pyspark.sql.functions import lit

from demandcast.llm import jobs
from tests.support import make_df

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "row text_hash n_rows score predicted label kept root component_id n_shingles spans features"
    " path words seed place start length ids key offset sequence_id shard payload sha256 address"
    " row.text"
).split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdeéhilmnorstuß", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], positions, tag: object = "") -> list[str]:
    positions = set(positions)
    return [
        f"other{tag}x{n}" if n in positions else word for n, word in enumerate(words)
    ]


def with_colliding_columns(df):
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def make_documents_df(spark, rows):
    """Build a DataFrame of (doc_id, text) rows with the ``COLLIDING_COLUMNS`` added."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(3)
    )


LONG_TEXT = text_of(generate_words(120_000, seed=-1))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, LONG_TEXT),
    (905, "x" * 70_000),
    (906, "\0 🙂 İstanbul ǅ 漢字"),
    (907, "the same row twice"),
    (907, "the same row twice"),
    (908, "one id and its first text"),
    (908, "one id with another text"),
    (None, "a row without an id"),
    (None, None),
]


def load_sample_texts(spark, data_dir: str) -> dict[int, str]:
    return dict(
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
