"""Approximate aggregates with bounded error, all mergeable sketches evaluated inside
Spark's hash aggregation (partial sketches per task, merged after the shuffle):

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a chosen relative
  standard deviation;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose answer is a value
  of the column with a rank error of at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5% error bound
# at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values."""
    return F.approx_count_distinct(c, rsd=rsd)


def approx_quantiles(c: str | Column, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles, each a value present in the column."""
    return F.percentile_approx(c, probabilities, accuracy)
