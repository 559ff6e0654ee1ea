"""Streaming maintenance of the Silver encounters, each patient's latest visit and the
monthly visit counts, as encounter rows arrive.

Rows may arrive in any order and an older version may arrive after a newer one. Every
micro-batch (``foreachBatch``) is merged into a stored table holding the newest raw
version of each encounter: the incoming rows and the stored rows of the touched hash
buckets are reduced to the greatest cut-off per encounter and only those buckets are
rewritten. Because "newest wins" does not depend on arrival order, replaying a batch
after a failure changes nothing, and no row is dropped for being late. The stream's own
checkpoint records which files have been consumed, so a stopped job resumes where it
left off.

Derived tables are refreshed from the stored versions for the keys a batch touched
(the patients or visit months of its rows and of the versions they replaced). The replaced
versions are stored under the batch's number before the merge, so a batch repeated after a
stop still refreshes them. Each job keeps versions of its own, as another job's merge would
hide what this one has yet to refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensiolake.functions.parsing import date_from_yyyymmdd, month_start
from tensiolake.operators.history import last_per_group
from tensiolake.plans.incremental import merge_versions
from tensiolake.plans.silver import shape_encounters, study_district
from tensiolake.schemas import RAW_SCHEMAS
from tensiolake.sources.store import TableStore

VERSIONS_TABLE = "stream_encounter_versions"
PATIENT_VERSIONS_TABLE = "stream_latest_visit_versions"
MONTH_VERSIONS_TABLE = "stream_monthly_visits_versions"
PATIENT_TABLE = "stream_latest_visit"
MONTH_TABLE = "stream_monthly_visits"
# Hash buckets of the stored version table; a batch rewrites only the buckets it touches.
VERSION_BUCKETS = 16


def encounter_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw encounter rows arriving in ``folder`` as Parquet files, or folders of such files, whose names match ``pattern``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["encounters"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def silver_from_versions(versions: DataFrame) -> DataFrame:
    """The Silver encounter table from stored newest versions."""
    return shape_encounters(versions.where(study_district()))


def _run(stream: DataFrame, handler, checkpoint: str, store: TableStore, table: str) -> None:
    """Hand all rows that have arrived to ``handler``; if there never were any, it makes ``table`` from none."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.exists(table):
        handler(store.spark.createDataFrame([], stream.schema), "none")


def upsert_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the Silver encounter table at each encounter's newest version; returns it."""
    def handle(batch: DataFrame, batch_id: int | str) -> None:
        merge_versions(store, batch, VERSIONS_TABLE, str(batch_id), VERSION_BUCKETS)

    _run(stream, handle, checkpoint, store, VERSIONS_TABLE)
    return silver_from_versions(store.read_without_buckets(VERSIONS_TABLE))


def _latest_visit_rows(silver: DataFrame) -> DataFrame:
    known = silver.where(F.col("patient_code").isNotNull())
    last = last_per_group(known.select("patient_code", "encounter_id", "visit_date", "systolic",
                                       "diastolic"),
                          "patient_code", F.struct(F.col("visit_date"), F.col("encounter_id")))
    visits = known.groupBy("patient_code").agg(F.count("*").alias("visits"))
    return last.join(visits, "patient_code").select(
        "patient_code", "encounter_id", "visit_date", "systolic", "diastolic", "visits")


def latest_visit_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep each patient's latest study-district visit and visit count; returns the
    per-patient table."""
    def handle(batch: DataFrame, batch_id: int | str) -> None:
        incoming, replaced = merge_versions(store, batch, PATIENT_VERSIONS_TABLE, str(batch_id), VERSION_BUCKETS)
        touched = (incoming.select("patient_code").unionByName(replaced.select("patient_code"))
                   .where(F.col("patient_code").isNotNull()).distinct())
        versions = store.read_without_buckets(PATIENT_VERSIONS_TABLE)
        silver = silver_from_versions(versions.join(touched, "patient_code", "left_semi"))
        store.replace_keys(store.stage(_latest_visit_rows(silver)), PATIENT_TABLE,
                           ["patient_code"], touched, buckets=VERSION_BUCKETS)

    _run(stream, handle, checkpoint, store, PATIENT_TABLE)
    return store.read_without_buckets(PATIENT_TABLE)


def _visit_month(c: str = "visit_date") -> F.Column:
    return month_start(date_from_yyyymmdd(c))


def monthly_visits_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the number of study-district visits per visit month; late rows update past
    months and a corrected encounter counts once, in its newest version's month."""
    def handle(batch: DataFrame, batch_id: int | str) -> None:
        incoming, replaced = merge_versions(store, batch, MONTH_VERSIONS_TABLE, str(batch_id), VERSION_BUCKETS)
        touched = (incoming.select(_visit_month().alias("month"))
                   .unionByName(replaced.select(_visit_month().alias("month")))
                   .where(F.col("month").isNotNull()).distinct())
        versions = store.read_without_buckets(MONTH_VERSIONS_TABLE)
        silver = silver_from_versions(versions)
        counts = (silver.where(F.col("visit_date").isNotNull())
                  .withColumn("month", month_start("visit_date"))
                  .join(F.broadcast(touched), "month", "left_semi")  # one row per touched month
                  .groupBy("month").agg(F.count("*").alias("visits")))
        store.replace_keys(store.stage(counts), MONTH_TABLE, ["month"], touched)

    _run(stream, handle, checkpoint, store, MONTH_TABLE)
    return store.read_without_buckets(MONTH_TABLE)
