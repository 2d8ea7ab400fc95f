"""Ranking helpers that survive a hot key.

``row_number().over(Window.partitionBy(account))`` sends every row of an account
to one task. When one account holds a third of the ledger, that task holds a
third of the data. The helpers here avoid that:

- :func:`position_within` cuts each key into parts by a coarse form of the sort
  key, such as the day of a timestamp. Rows are numbered inside their part, and
  the sizes of the parts before it are added.
- :func:`top_k_within` keeps the first *k* rows per key with a rank filter,
  which Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so at
  most *k* rows per key and partition are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_within(df: DataFrame, keys: list[str], part: Column, order: list[Column], name: str = "position",
                    totals: dict[str, Column] | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows within ``keys`` by ``order``.

    ``order`` must be a total order within each key (end it with a unique id).
    ``part`` must never be null nor fall along ``order``: rows of a lower part
    come first. ``totals`` maps column names to counts or sums over the whole key,
    repeated on every row.
    """
    totals = totals or {}
    rows = df.withColumn("_part", part)
    per_part = rows.groupBy(*keys, "_part").agg(F.count("*").alias("_size"), *(agg.alias(c) for c, agg in totals.items()))
    key = Window.partitionBy(*keys)
    earlier = key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *keys, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        *(F.sum(c).over(key).alias(c) for c in totals),
    )
    inside = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return rows.withColumn("_inside", inside).join(offsets, [*keys, "_part"]).select(
        *df.columns, *totals, (F.col("_before") + F.col("_inside")).cast("int").alias(name)
    )


def top_k_within(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per key by ``order`` and number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def totals_within(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Repeat per-key aggregates on every row through an aggregate and a join.

    A join on the key lets AQE split a skewed key on the large side, which a
    window over the key cannot do.
    """
    return df.join(df.groupBy(*keys).agg(*aggs), keys)
