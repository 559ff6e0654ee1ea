"""Co-occurrence of codes within a group (drugs dispensed together, diagnoses recorded
together).

The pairs come from an equi self-join of the distinct ``(group, code)`` rows on the
group key with ``a < b``, never from building an array per group: the join is
distributed, both sides share the same hash partitioning, and adaptive execution splits
a group that is much larger than the others across tasks. The pair count is then a
partially aggregated hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(rows: DataFrame, group: str, code: str, left: str, right: str,
                count_name: str) -> DataFrame:
    """Number of groups per unordered pair of different codes (``left < right`` in
    code-point order); repeated rows of a group add nothing."""
    distinct = rows.where(F.col(code).isNotNull()).select(group, code).distinct()
    a = distinct.select(F.col(group).alias("_g"), F.col(code).alias(left))
    b = distinct.select(F.col(group).alias("_g2"), F.col(code).alias(right))
    joined = a.join(b, (a["_g"] == b["_g2"]) & (a[left] < b[right]), "inner")
    return joined.groupBy(left, right).agg(F.count("*").alias(count_name))
