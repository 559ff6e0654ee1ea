"""SQL over DataFrames: register them as session views and run a statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``statement``.

    Catalyst plans the statement exactly as it would the equivalent DataFrame calls, so
    filters still reach the scans behind the views.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
