"""Joins of small per-group tables back to rows.

A per-group table is broadcast only when its group keys come from a fixed,
small domain (cohorts, attestation flags, analytics roles, or no key at all),
so its size is bounded by construction.  Any other key is joined normally and
left to adaptive execution, which broadcasts only after measuring the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Group keys whose values form a fixed, small set.
BOUNDED_KEYS = frozenset({"cohort", "flag_column", "role", "side", "_group"})


NO_GROUP = "_group"


def attach_row(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row, as a scalar subquery (no join).

    The row is packed into one struct, so the plan holds the subquery once however
    many columns it has.  An empty table gives NULL values.
    """
    cols = list(one_row.columns)
    packed = rows.withColumn("_row", one_row.select(F.struct(*cols).alias("_row")).scalar())
    return packed.withColumns({c: F.col("_row")[c] for c in cols}).drop("_row")


def join_group_table(rows: DataFrame, groups: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join a per-group table to rows on ``keys``, broadcasting it only when its size is bounded.

    Without real groups (the constant key ``_group``) the single row is
    attached as a scalar subquery instead of a join.
    """
    keys = list(keys)
    if keys == [NO_GROUP] and how == "inner":
        return attach_row(rows, groups.drop(NO_GROUP))
    small = F.broadcast(groups) if set(keys) <= BOUNDED_KEYS else groups
    return rows.join(small, keys, how)
