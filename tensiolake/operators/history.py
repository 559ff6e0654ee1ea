"""Per-entity history operators: latest versions, previous values, recency ranks and
first/last rows of a group.

Ordering inside an entity (a patient) is given as an orderable struct ``key`` whose
natural ascending order is the wanted order (Spark orders NULL struct fields first).

Skew. Visits without a patient code form one group, which may hold a large share of all
rows, and a window over it would sort them in one task. ``previous_values`` and
``recency_rank`` therefore always cut that group into contiguous segments that follow the
key order, window each segment on its own, and carry what crosses a boundary through a
small table with one row per segment. Patients with a code have a person's number of
visits and are windowed whole. Group-level picks (first/last row) are aggregates and need
no splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def latest_versions(encounters: DataFrame, keep: Column | None = None,
                    key: str = "encounter_id", version: str = "cutoff_date") -> DataFrame:
    """The latest version (greatest ``version`` text) of each ``key``, one row per key.

    With ``keep``, only keys whose *latest* version satisfies ``keep`` are returned. The
    filter runs before the wide shuffle (so it can reach the scan), and a narrow
    ``(key, max(version))`` aggregate removes keys whose kept row is not their latest.
    Rows equal in ``(key, version)`` are copies, of which one is kept; grouping by these two
    lets columns that nobody asks for be left out of the scan and the shuffle.
    """
    newest = (encounters.groupBy(key).agg(F.max(version).alias("_newest"))
              .withColumnRenamed(key, "_newest_key"))
    rows = encounters if keep is None else encounters.where(keep)
    cond = (rows[key] == newest["_newest_key"]) & (rows[version] >= newest["_newest"])
    return rows.join(newest, cond, "left_semi").dropDuplicates([key, version])


def _segmented(df: DataFrame, entity: str, key: Column, split: Column) -> DataFrame:
    """Add ``_key``, ``_ek`` (the entity in a struct, so that NULL joins like any value) and
    ``_seg`` (the segment of a row without an entity, else NULL)."""
    return df.withColumns({"_key": key, "_ek": F.struct(F.col(entity).alias("e")),
                           "_seg": F.when(F.col(entity).isNull(), F.struct(split.alias("s")))})


def previous_values(df: DataFrame, entity: str, key: Column, values: dict[str, Column],
                    split: Column | None = None) -> DataFrame:
    """Add, for each row, ``values`` evaluated on the row just before it in ``key`` order
    within its ``entity`` (NULL entity is one group); NULL when there is no row before.

    ``split`` must never decrease along ``key`` (NULLs first); it cuts the group of rows
    without an entity into segments. Leave it out only if every row has an entity.
    """
    if split is None:
        w = Window.partitionBy(entity).orderBy("_key")
        return (df.withColumn("_key", key)
                .withColumns({n: F.lag(e).over(w) for n, e in values.items()}).drop("_key"))
    rows = _segmented(df, entity, key, split)
    w = Window.partitionBy("_ek", "_seg").orderBy("_key")
    windowed = rows.withColumns({n: F.lag(e).over(w) for n, e in values.items()}).withColumn(
        "_first", F.col("_seg").isNotNull() & (F.row_number().over(w) == 1))
    last = F.max_by(F.struct(*[e.alias(n) for n, e in values.items()]), "_key")
    before = (rows.where(F.col(entity).isNull()).groupBy("_ek", "_seg").agg(last.alias("_last"))
              .withColumn("_prev", F.lag("_last").over(Window.partitionBy("_ek").orderBy("_seg")))
              .drop("_last"))
    out = windowed.join(before, ["_ek", "_seg"], "left")
    return out.withColumns(
        {n: F.when(F.col("_first"), F.col("_prev").getField(n)).otherwise(F.col(n)) for n in values}
    ).drop("_key", "_ek", "_seg", "_first", "_prev")


def recency_rank(df: DataFrame, entity: str, key: Column, out: str = "recency_rank",
                 split: Column | None = None) -> DataFrame:
    """Number each entity's rows from the last in ``key`` order (1) to the first, without
    gaps or ties. ``split`` works as in :func:`previous_values`: a row's rank is its rank
    inside its segment plus the rows of the later segments."""
    if split is None:
        w = Window.partitionBy(entity).orderBy(F.col("_key").desc())
        return df.withColumn("_key", key).withColumn(out, F.row_number().over(w)).drop("_key")
    rows = _segmented(df, entity, key, split)
    w = Window.partitionBy("_ek", "_seg").orderBy(F.col("_key").desc())
    later = Window.partitionBy("_ek").orderBy(F.col("_seg").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (rows.where(F.col(entity).isNull()).groupBy("_ek", "_seg").count()
               .withColumn("_offset", F.sum("count").over(later)).drop("count"))
    ranked = rows.withColumn("_rank", F.row_number().over(w)).join(offsets, ["_ek", "_seg"], "left")
    return (ranked.withColumn(out, (F.coalesce("_offset", F.lit(0)) + F.col("_rank")).cast("int"))
            .drop("_key", "_ek", "_seg", "_rank", "_offset"))


def last_per_group(df: DataFrame, group: list[str] | str, key: Column) -> DataFrame:
    """The row last in ``key`` order for each group (NULL group values form one group).

    An aggregate (``max_by`` over the whole row), so it is partially computed before the
    shuffle and a hot group does not land whole in one task.
    """
    group = [group] if isinstance(group, str) else list(group)
    cols = [c for c in df.columns]
    picked = (df.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group])
              .agg(F.max_by(F.struct(*cols), key).alias("_row")))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def first_per_group(df: DataFrame, group: list[str] | str, key: Column) -> DataFrame:
    """The row first in ``key`` order for each group; see :func:`last_per_group`."""
    group = [group] if isinstance(group, str) else list(group)
    cols = [c for c in df.columns]
    picked = (df.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group])
              .agg(F.min_by(F.struct(*cols), key).alias("_row")))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])
