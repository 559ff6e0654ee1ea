"""Catalog lookups.

Catalog keys are not guaranteed unique, and a duplicated code would multiply the fact
rows it matches. Every lookup therefore first reduces a catalog to one row per code
(keeping the least name in code-point order) and then left-joins it. Spark broadcasts a catalog
if its measured size allows, else it joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_name_per_code(catalog: DataFrame, code: str, name: str,
                        code_alias: str | None = None, name_alias: str | None = None) -> DataFrame:
    """One row per catalog code with the least non-NULL name (code-point order)."""
    return (catalog.where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias(code_alias or code))
            .agg(F.min(name).alias(name_alias or name)))


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Left lookup of ``dim`` columns onto ``fact``; keys are compared as exact text."""
    dim_key = dim_key or fact_key
    if dim_key == fact_key:
        return fact.join(dim, fact_key, "left")
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    return joined.drop(dim[dim_key])
