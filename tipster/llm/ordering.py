"""Neighbours and running totals over rows in id order, without one global sort.

Ids are cut into ranges of about equal row counts.  Each range is then an
ordinary window partition, and only one row per range is needed to join the
ranges up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def order_key(id_column: str) -> Column:
    """The id as a sortable long; a null id comes before all others."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(LOWEST))


def range_count(df: DataFrame) -> int:
    """Four ranges for each shuffle partition, so that hashing them stays even."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_points(df: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts`` - 1 increasing keys that cut the rows into even ranges."""
    marks = [i / parts for i in range(1, parts)]
    if not marks:
        return []
    found = df.agg(F.percentile_approx(key, marks).alias("at")).first()["at"]
    return sorted(set(found or []))


def range_number(key: str, points: list[int]) -> Column:
    """The number of split points below the key."""
    if not points:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, points)), lambda p: p < F.col(key)))
