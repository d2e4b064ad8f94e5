"""Helpers for packing, unpacking, labelling and hashing series keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    pmod,
    regexp_replace,
    sha2,
    substring,
    to_json,
    xxhash64,
)


def series_key(keys: Sequence[str]) -> Column:
    """Pack the keys into a string array, so that tables with different keys can be unioned."""
    return array(*(col(key).cast("string") for key in keys))


def unpack_key(packed_key: str, names: Sequence[str]) -> list[Column]:
    """Unpack a ``series_key`` into named columns, padding shorter keys with nulls."""
    return [
        get(packed_key, position).alias(name) for position, name in enumerate(names)
    ]


def series_label(keys: Sequence[str]) -> Column:
    """Concatenate the non-null keys with spaces. For display only: labels may not be unique."""
    return concat_ws(" ", *keys)


def series_folder_name(keys: Sequence[str]) -> Column:
    """Build a folder name for a series from a readable slug and a digest that makes it unique.

    The name is safe for keys of any length or characters, and on case-insensitive file systems.
    """
    slug = substring(regexp_replace(series_label(keys), "[^A-Za-z0-9]+", "-"), 1, 40)
    digest = substring(sha2(to_json(series_key(keys)), 256), 1, 32)
    return concat_ws("-", slug, digest)


def hash_bucket(keys: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``n_buckets - 1``."""
    # Coalesce marks it non-nullable, so a join on it won't push an IS NOT NULL filter to the scan.
    return coalesce(pmod(xxhash64(*keys), lit(n_buckets)), lit(0))
