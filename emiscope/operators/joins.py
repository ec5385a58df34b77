"""Equi-joins on shared or mapped key names, with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def stored_aggregate(df: DataFrame) -> DataFrame:
    """``df`` written once and read back.

    Meant for per-group aggregates (fences, country totals) that a large side
    is joined with. They are not computed a second time, and Spark knows the
    size of their files: below its threshold it broadcasts them, above it
    plans a shuffle join.
    """
    return write_table(df, fresh_output_dir(df.sparkSession, "aggregate"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    A small job counts the rows on every call, so a table that has grown since
    is judged by its present size. Above the limit the frame is returned
    unmarked and Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def natural_inner_join(left: DataFrame, right: DataFrame, on: list[str] | None = None,
                       null_safe: bool = False) -> DataFrame:
    """Inner join on every shared column name (or ``on``), keeping left order.

    With ``null_safe`` a null key matches a null key; otherwise nulls never
    match. Duplicate keys multiply rows as in SQL.
    """
    keys = on if on is not None else [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("the two tables share no column to join on")
    if not null_safe:
        return left.join(right, keys, "inner")
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])
    rest = [c for c in right.columns if c not in keys]
    return joined.select(*left.columns, *rest)


def left_join_mapped_keys(left: DataFrame, right: DataFrame, left_key: str,
                          right_key: str) -> DataFrame:
    """Left join ``left.left_key = right.right_key``, keeping only the left key.

    Null keys never match, so a left row with a null key keeps null attributes.
    """
    r = right.withColumnRenamed(right_key, "__right_key")
    return left.join(r, left[left_key] == r["__right_key"], "left").drop("__right_key")


def left_join_lookup(table: DataFrame, facts: DataFrame, keys: list[str],
                     attributes: list[str]) -> DataFrame:
    """Re-attach attributes to an aggregate from the distinct (keys, attributes)
    of the facts; a key with several attribute combinations gets several rows.

    Keys match null-safely. The distinct projection is pre-aggregated
    map-side, so only one row per key and task crosses the network.
    """
    lookup = facts.select(*keys, *attributes).distinct()
    r = lookup.select(*[F.col(k).alias(f"__l_{k}") for k in keys], *attributes)
    cond = F.lit(True)
    for k in keys:
        cond = cond & table[k].eqNullSafe(r[f"__l_{k}"])
    return table.join(r, cond, "left").drop(*[f"__l_{k}" for k in keys])
