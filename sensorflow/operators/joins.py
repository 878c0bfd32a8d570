"""Joins of a large table with a small lookup table.

A lookup derived from the data (one row per sensor type, per file, ...) is usually tiny,
but its size is not promised. It is therefore materialised once (a reliable checkpoint,
which also survives the loss of an executor), counted, and broadcast only when its row
count is under a limit. Above the limit the join falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.workspace import shared_dir

# Largest lookup, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (a checkpoint in the shared folder)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join on ``keys`` taken from ``left``; with ``null_safe`` NULL keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    renamed = right.select(*[F.col(k).alias(f"__lk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__lk_{k}" for k in keys])


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    max_rows: int = BROADCAST_ROW_LIMIT,
    small_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a lookup ``small`` on ``keys`` (equality; NULL-safe if asked).

    The key columns are taken from ``big``; the lookup's other columns are appended. When
    the caller has already materialised the lookup and knows its row count, it passes
    ``small_rows`` and the lookup is used as it is.
    """
    if small_rows is None:
        small = materialize(small)
        small_rows = small.count()
    side = F.broadcast(small) if small_rows <= max_rows else small
    return key_join(big, side, keys, how, null_safe)
