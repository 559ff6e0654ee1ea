"""Job entry points: each takes a Spark session and the folder holding the raw extracts
(one ``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Jobs that publish tables write them into a ``TableStore`` (by default a fresh folder in
the shared checkpoint location, registered in the session catalog) and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tensiolake.operators import rollups
from tensiolake.plans import (
    approximate, audits, bronze, catalogs, classifier, codes, dashboards, gold, history_table, incremental, lines,
    patients, point_in_time, prescribing, profiles, reports, sharing, silver, treatment, versions,
)
from tensiolake.schemas import (
    BRONZE_TABLES, CATALOG_TABLES, CONSOLIDATED_TABLE, ENCOUNTER_VIEW, FACT_TABLES, GOLD_HISTORY_TABLE,
    GOLD_LATEST_TABLE, LINE_TABLES, SILVER_TABLES,
)
from tensiolake.session import work_root
from tensiolake.sources.store import TableStore, export_csv, path_table
from tensiolake.sources.tables import RawSource
from tensiolake.sources.workbooks import workbook_files
from tensiolake.streaming import encounters as streams


class Layers:
    """Silver and Gold DataFrames of one source folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.raw = RawSource(spark, source_dir)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def encounters(self) -> DataFrame:
        return self._get("encounters", lambda: silver.silver_encounters(self.raw.encounters))

    @property
    def cohort(self) -> DataFrame:
        """The Silver encounters, stored once for jobs that read them several times, so that no task repeats their making."""
        return self._get("cohort", lambda: path_table(self.spark, self.encounters, f"{work_root(self.spark)}/silver_encounters"))

    @property
    def encounters_wide(self) -> DataFrame:
        return self._get("encounters_wide",
                         lambda: silver.silver_encounters_wide(self.raw.encounters))

    @property
    def diagnoses(self) -> DataFrame:
        return self._get("diagnoses", lambda: silver.silver_diagnoses(self.raw.diagnoses))

    @property
    def medications(self) -> DataFrame:
        return self._get("medications", lambda: silver.silver_medications(self.raw.medications))

    @property
    def procedures(self) -> DataFrame:
        return self._get("procedures", lambda: silver.silver_procedures(self.raw.procedures))

    @property
    def supplies(self) -> DataFrame:
        return self._get("supplies", lambda: silver.silver_supplies(self.raw.supplies))

    @property
    def consolidated(self) -> DataFrame:
        return self._get("consolidated", lambda: gold.consolidated_encounters(
            self.cohort, self.diagnoses, self.medications, self.procedures, self.supplies,
            self.raw.diagnosis_catalog, self.raw.drug_catalog,
            keep=lambda summary: path_table(self.spark, summary, work_root(self.spark))))

    @property
    def features(self) -> DataFrame:
        return self._get("features", lambda: gold.visit_features(self.consolidated,
                                                                 encounters=self.cohort))


# -- Bronze -----------------------------------------------------------------------------

def bronze_fact_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the five raw fact extracts as text-only Bronze tables."""
    raw = RawSource(spark, source_dir)
    return bronze.ingest_facts(store or TableStore(spark), {t: raw.table(t) for t in FACT_TABLES})


def bronze_catalog_ingest(workbooks: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Publish one text-only dimension table per sheet of the catalog workbooks (path and content)."""
    return bronze.ingest_workbooks(store or TableStore(workbooks.sparkSession), workbooks)


def catalog_workbook_merge(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge all released workbooks of the folder into one current dimension table per catalog."""
    workbooks = spark.read.parquet(f"{source_dir.rstrip('/')}/workbook.parquet")
    return catalogs.merge_workbooks(store or TableStore(spark), workbooks)


def bronze_parquet_copy(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                        dataset: str = "encounters", table: str = "bronze_parquet_copy") -> DataFrame:
    """Copy one Parquet dataset of the folder, schema as found, into a Bronze table."""
    store = store or TableStore(spark)
    return bronze.copy_parquet(spark, store, f"{source_dir.rstrip('/')}/{dataset}.parquet", table)


# -- Silver -----------------------------------------------------------------------------

def silver_encounters(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest study-district encounter versions, typed; stored as the Silver table."""
    store = store or TableStore(spark)
    return store.overwrite(Layers(spark, source_dir).encounters, SILVER_TABLES["encounters"])


def silver_encounters_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older Silver layout with the exact district match."""
    return Layers(spark, source_dir).encounters_wide


def _silver_lines(spark, source_dir, name, store):
    store = store or TableStore(spark)
    layers = Layers(spark, source_dir)
    return store.overwrite(getattr(layers, name), SILVER_TABLES[name])


def silver_diagnoses(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed diagnosis lines, stored as the Silver diagnosis table."""
    return _silver_lines(spark, source_dir, "diagnoses", store)


def silver_procedures(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed procedure lines, stored as the Silver procedure table."""
    return _silver_lines(spark, source_dir, "procedures", store)


def silver_medications(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed medication lines, stored as the Silver medication table."""
    return _silver_lines(spark, source_dir, "medications", store)


def silver_supplies(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed supply lines, stored as the Silver supply table."""
    return _silver_lines(spark, source_dir, "supplies", store)


def silver_catalogs(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver catalogs: drug presentation defaulted, diagnosis name renamed, procedure and
    supply catalogs unchanged. Returns the stored drug catalog."""
    store = store or TableStore(spark)
    raw = RawSource(spark, source_dir)
    store.overwrite(silver.silver_diagnosis_names(raw.diagnosis_catalog), "silver_nam_diag")
    store.overwrite(raw.procedure_catalog, "silver_procedure_catalog")
    store.overwrite(raw.supply_catalog, "silver_supply_catalog")
    return store.overwrite(silver.silver_drug_catalog(raw.drug_catalog), "silver_drug_catalog")


# Extracts taken per step when a backlog of extracts is applied.
BACKLOG_EXTRACTS_PER_STEP = 12


def silver_encounters_upsert(spark: SparkSession, source_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Merge the encounter extracts, in cut-off order, into the Silver table."""
    store = store or TableStore(spark)
    raw = RawSource(spark, source_dir)
    return incremental.upsert_silver_encounters(store, raw.encounters, "silver_hta_upsert",
                                                extracts_per_step=BACKLOG_EXTRACTS_PER_STEP)


def encounter_views(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the Silver encounters and publish the persistent view over them."""
    store = store or TableStore(spark)
    silver_encounters(spark, source_dir, store)
    return store.create_or_replace_view(ENCOUNTER_VIEW, SILVER_TABLES["encounters"])


# -- Rollups and Gold -------------------------------------------------------------------

def principal_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return lines.principal_diagnosis(layers.diagnoses, layers.raw.diagnosis_catalog)


def medication_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return lines.medication_summary(layers.medications, layers.raw.drug_catalog)


def procedure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.procedure_summary(Layers(spark, source_dir).procedures)


def supply_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.supply_summary(Layers(spark, source_dir).supplies)


def consolidated_encounters(spark: SparkSession, source_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """One wide row per study-district encounter, published as the consolidated table."""
    store = store or TableStore(spark)
    return store.overwrite(Layers(spark, source_dir).consolidated, CONSOLIDATED_TABLE)


def visit_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).features


def gold_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """All-visits ML dataset: stored and exported as one CSV file."""
    store = store or TableStore(spark)
    stored = store.overwrite(gold.gold_history(Layers(spark, source_dir).features),
                             GOLD_HISTORY_TABLE)
    export_csv(stored, store.path("exports/history_csv"))
    return stored


def gold_history_from_csv(spark: SparkSession, extract_dir: str, diagnosis_catalog: DataFrame, drug_catalog: DataFrame,
                          store: TableStore | None = None) -> DataFrame:
    """All-visits ML dataset from the source's own CSV extracts, by way of stored Bronze and Silver tables."""
    store = store or TableStore(spark)
    bronze.ingest_csv(store, extract_dir)
    facts = {t: bronze.from_source_names(store.read(BRONZE_TABLES[t]), t) for t in FACT_TABLES}
    stored = {name: store.overwrite(df, SILVER_TABLES[name]) for name, df in silver.silver_tables(facts).items()}
    consolidated = gold.consolidated_encounters(**stored, diagnosis_catalog=diagnosis_catalog, drug_catalog=drug_catalog, keep=store.stage)
    features = gold.visit_features(consolidated, encounters=stored["encounters"])
    history = store.overwrite(gold.gold_history(features), GOLD_HISTORY_TABLE)
    export_csv(history, store.path("exports/history_csv"))
    return history


def gold_latest(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest-visit ML dataset: stored and exported as one CSV file."""
    store = store or TableStore(spark)
    stored = store.overwrite(gold.gold_latest(Layers(spark, source_dir).features),
                             GOLD_LATEST_TABLE)
    export_csv(stored, store.path("exports/latest_csv"))
    return stored


def point_in_time_dataset(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """All-visits ML dataset without hindsight, as a stored table."""
    store, raw = store or TableStore(spark), RawSource(spark, source_dir)
    known = store.stage(point_in_time.cohort_versions(raw.encounters))
    rows = point_in_time.point_in_time_dataset(known, {t: raw.table(t) for t in LINE_TABLES}, raw.diagnosis_catalog, raw.drug_catalog, keep=store.stage)
    return store.overwrite(rows, "gold_point_in_time")


def shareable_dataset(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """All-visits ML dataset in which no combination of age, sex and place of care belongs to few patients; exported as one CSV file."""
    store = store or TableStore(spark)
    return sharing.share_history(store, store.stage(gold.gold_history(Layers(spark, source_dir).features)))


def names_as_released(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Principal diagnosis and drug names of each visit as the catalogs released up to its day gave them."""
    layers = Layers(spark, source_dir)
    workbooks = spark.read.parquet(f"{source_dir.rstrip('/')}/workbook.parquet")
    decoded = (store or TableStore(spark)).stage(catalogs.decode_workbooks(workbooks))
    return point_in_time.names_as_released(layers.encounters, layers.diagnoses, layers.medications, decoded)


def patient_day_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Diagnosed patient-days with previous-day values, merged into the history table."""
    store = store or TableStore(spark)
    layers = Layers(spark, source_dir)
    rows = history_table.patient_day_history(layers.encounters_wide, layers.diagnoses,
                                             layers.raw.diagnosis_catalog)
    return store.upsert(rows, history_table.HISTORY_TABLE, history_table.HISTORY_KEYS, check_keys=False, buckets=incremental.UPSERT_BUCKETS)


def medallion_run(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                  workbook_glob: str | None = None) -> DataFrame:
    """Raw extracts to Bronze, Silver, both Gold tables and their CSV exports; one row per
    artifact with its row count. Each step overwrites its outputs, so a rerun or a
    restart from any step ends with the same artifacts.

    Catalogs come from the workbooks matching ``workbook_glob``, or else from the catalog
    tables of ``source_dir`` standing in for the workbook's sheets.
    """
    store = store or TableStore(spark)
    raw = RawSource(spark, source_dir)
    counts: list[tuple[str, int]] = []
    facts = bronze.ingest_facts(store, {t: raw.table(t) for t in FACT_TABLES})
    counts += [(r["bronze_table"], r["rows"]) for r in facts.collect()]
    if workbook_glob:
        dims = bronze.ingest_workbooks(store, workbook_files(spark, workbook_glob))
    else:
        dims = bronze.publish_sheets(store, {bronze.CATALOG_SHEETS[c]: raw.table(c)
                                             for c in CATALOG_TABLES})
    counts += [(r["dim_table"], r["rows"]) for r in dims.collect()]

    from_bronze = {t: bronze.from_bronze(store.read(BRONZE_TABLES[t]), t) for t in FACT_TABLES}
    typed = silver.silver_tables(from_bronze)
    stored = {name: store.overwrite(df, SILVER_TABLES[name]) for name, df in typed.items()}
    counts += [(SILVER_TABLES[n], stored[n].count()) for n in typed]

    dim_diag = store.read("dim_diagnostico").select(
        F.col("DIAG_CODE").alias("diag_code"), F.col("DIAG_NAME").alias("diag_name"))
    dim_drug = store.read("dim_medicamentos").select(
        F.col("DRUG_CODE").alias("drug_code"), F.col("DRUG_NAME").alias("drug_name"))
    consolidated = store.overwrite(gold.consolidated_encounters(
        stored["encounters"], stored["diagnoses"], stored["medications"], stored["procedures"],
        stored["supplies"], dim_diag, dim_drug, keep=store.stage), CONSOLIDATED_TABLE)
    counts.append((CONSOLIDATED_TABLE, consolidated.count()))

    features = store.overwrite(gold.visit_features(consolidated), "gold_visit_features")
    history = store.overwrite(gold.gold_history(features), GOLD_HISTORY_TABLE)
    latest = store.overwrite(gold.gold_latest(features), GOLD_LATEST_TABLE)
    counts += [(GOLD_HISTORY_TABLE, history.count()), (GOLD_LATEST_TABLE, latest.count())]
    for artifact, table in [("export_history_csv", history), ("export_latest_csv", latest)]:
        folder = export_csv(table, store.path(f"exports/{artifact}"))
        counts.append((artifact, spark.read.option("header", True).csv(folder).count()))
    return spark.createDataFrame(counts, "artifact string, rows bigint")


def gold_latest_incremental(spark: SparkSession, source_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Apply the extracts in cut-off order to a stored latest-visit table, refreshing only
    the patients each extract touches."""
    store = store or TableStore(spark)
    return incremental.refresh_latest_by_extract(store, RawSource(spark, source_dir),
                                                 extracts_per_step=BACKLOG_EXTRACTS_PER_STEP)


# -- Reports ----------------------------------------------------------------------------

def _se(spark, source_dir):
    return Layers(spark, source_dir).encounters


def pressure_by_age_band(spark, source_dir):
    return reports.pressure_by_age_band(_se(spark, source_dir))


def age_sex_distribution(spark, source_dir):
    return reports.age_sex_distribution(_se(spark, source_dir))


def pressure_levels(spark, source_dir):
    return reports.pressure_levels(_se(spark, source_dir))


def monthly_trend(spark, source_dir):
    return reports.monthly_trend(_se(spark, source_dir))


def destination_distribution(spark, source_dir):
    return reports.destination_distribution(_se(spark, source_dir))


def hospital_stay(spark, source_dir):
    return reports.hospital_stay(_se(spark, source_dir))


def pressure_range_check(spark, source_dir):
    return reports.pressure_range_check(_se(spark, source_dir))


def capitation_share_by_month(spark, source_dir):
    return reports.capitation_share_by_month(_se(spark, source_dir))


def staff_workload(spark, source_dir):
    return reports.staff_workload(_se(spark, source_dir))


def diagnosis_search(spark, source_dir):
    return reports.diagnosis_search(Layers(spark, source_dir).consolidated)


def treatment_cost(spark, source_dir):
    return reports.treatment_cost(Layers(spark, source_dir).consolidated)


def monthly_cost_by_service(spark, source_dir):
    return reports.monthly_cost_by_service(Layers(spark, source_dir).consolidated)


def visit_gap_distribution(spark, source_dir):
    return reports.visit_gap_distribution(Layers(spark, source_dir).features)


def top_medications(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.top_medications(layers.encounters, layers.medications, layers.raw.drug_catalog)


def drug_combinations(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.drug_combinations(layers.cohort, layers.medications)


def diagnosis_pairs(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.diagnosis_pairs(layers.cohort, layers.diagnoses)


def associated_procedures(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.associated_procedures(layers.consolidated, layers.procedures,
                                       layers.raw.procedure_catalog)


def procedure_frequency_by_service(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.procedure_frequency_by_service(layers.encounters, layers.procedures,
                                                layers.raw.procedure_catalog)


def supply_cost_by_code(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.supply_cost_by_code(layers.encounters, layers.supplies, layers.raw.supply_catalog)


def comorbidities(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.comorbidities(layers.encounters, layers.diagnoses, layers.raw.diagnosis_catalog)


def diagnosis_type_mix(spark, source_dir):
    return lines.diagnosis_type_mix(Layers(spark, source_dir).diagnoses)


def polypharmacy(spark, source_dir):
    layers = Layers(spark, source_dir)
    return lines.polypharmacy(layers.cohort, layers.medications)


def visit_recency_rank(spark, source_dir):
    return patients.visit_recency_rank(_se(spark, source_dir))


def patient_summary(spark, source_dir):
    return patients.patient_summary(Layers(spark, source_dir).consolidated)


def patient_pressure_change(spark, source_dir):
    return patients.patient_pressure_change(_se(spark, source_dir))


def revisit_within_30_days(spark, source_dir):
    return patients.revisit_within_30_days(_se(spark, source_dir))


def same_day_visits(spark, source_dir):
    return patients.same_day_visits(_se(spark, source_dir))


def care_episodes(spark, source_dir):
    return patients.care_episodes(_se(spark, source_dir))


def drug_switches(spark, source_dir):
    layers = Layers(spark, source_dir)
    return patients.drug_switches(layers.encounters, layers.medications)


def new_patients_by_month(spark, source_dir):
    return patients.new_patients_by_month(_se(spark, source_dir))


def patient_retention_cohort(spark, source_dir):
    return patients.patient_retention_cohort(_se(spark, source_dir))


def top_patients_by_drug_cost(spark, source_dir):
    return patients.top_patients_by_drug_cost(Layers(spark, source_dir).consolidated)


def medication_adherence(spark, source_dir):
    layers = Layers(spark, source_dir)
    return treatment.medication_adherence(layers.encounters, layers.medications)


def pressure_control_by_drug(spark, source_dir):
    layers = Layers(spark, source_dir)
    return treatment.pressure_control_by_drug(layers.encounters, layers.medications)


def prescribing_rules(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Which drugs go with which diagnoses and other drugs, with confidence and lift."""
    layers = Layers(spark, source_dir)
    sets = (store or TableStore(spark)).stage(prescribing.code_sets(layers.encounters, layers.diagnoses, layers.medications))
    return prescribing.prescribing_rules(sets, layers.encounters.count())


def report_cube(spark, source_dir):
    return dashboards.report_cube(Layers(spark, source_dir).consolidated)


def time_to_pressure_control(spark, source_dir):
    return dashboards.time_to_pressure_control(_se(spark, source_dir))


def approx_patients_by_month(spark, source_dir):
    return approximate.approx_patients_by_month(_se(spark, source_dir))


def approx_pressure_quantiles(spark, source_dir):
    return approximate.approx_pressure_quantiles(_se(spark, source_dir))


def approx_top_drugs(spark, source_dir):
    layers = Layers(spark, source_dir)
    return approximate.approx_top_drugs(layers.encounters, layers.medications)


def destination_classifier(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Post-visit destinations predicted for held-out patients."""
    features = (store or TableStore(spark)).stage(Layers(spark, source_dir).features)  # each fitting pass reads them
    return classifier.destination_classifier(features)


def pressure_control_forecast(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whether held-out patients will be under 140/90 at their next measured visit."""
    history = classifier.pressure_history(Layers(spark, source_dir).features)
    return classifier.pressure_control_forecast((store or TableStore(spark)).stage(history))


# -- Audits -----------------------------------------------------------------------------

def encounter_latest_version(spark, source_dir):
    return audits.encounter_latest_version(RawSource(spark, source_dir).encounters)


def encounter_quarantine(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validate raw encounter rows; store quarantined rows (with their reasons) and
    accepted rows as separate tables and return one row per failed rule."""
    store = store or TableStore(spark)
    quarantined, accepted = audits.validate_encounters(RawSource(spark, source_dir).encounters)
    store.overwrite(accepted, audits.ACCEPTED_TABLE)
    return audits.quarantine_reasons(store.overwrite(quarantined, audits.QUARANTINE_TABLE))


def quarantine_release(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Repair the quarantined encounter rows and release those that now pass into the accepted table.

    A store that already holds a quarantine is taken as it is; otherwise the folder's encounters are validated first."""
    store = store or TableStore(spark)
    if not store.exists(audits.QUARANTINE_TABLE):
        encounter_quarantine(spark, source_dir, store)
    return audits.release_quarantined(store)


def orphan_lines(spark, source_dir):
    raw = RawSource(spark, source_dir)
    return audits.orphan_lines(raw.encounters, {t: raw.table(t) for t in LINE_TABLES})


def catalog_duplicate_keys(spark, source_dir):
    raw = RawSource(spark, source_dir)
    return audits.catalog_duplicate_keys({c: raw.table(c) for c in CATALOG_TABLES})


def catalog_misses(spark, source_dir):
    raw = RawSource(spark, source_dir)
    return audits.catalog_misses({t: raw.table(t) for t in LINE_TABLES},
                                 {c: raw.table(c) for c in CATALOG_TABLES})


def line_code_standards(spark, source_dir):
    raw = RawSource(spark, source_dir)
    return codes.line_code_standards({t: raw.table(t) for t in LINE_TABLES},
                                     {c: raw.table(c) for c in CATALOG_TABLES})


def encounter_version_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every version of each encounter with the extracts between which it held, as a stored table."""
    store = store or TableStore(spark)
    return store.overwrite(versions.encounter_versions(RawSource(spark, source_dir).encounters), "encounter_versions")


def extract_profile(spark, source_dir):
    raw = RawSource(spark, source_dir)
    return profiles.extract_profile({t: raw.table(t) for t in FACT_TABLES})


def extract_reporting_lag(spark, source_dir):
    return audits.extract_reporting_lag(RawSource(spark, source_dir).encounters)


def correction_changes(spark, source_dir):
    return audits.correction_changes(RawSource(spark, source_dir).encounters)


def district_coverage(spark, source_dir):
    return audits.district_coverage(audits.encounter_latest_version(RawSource(spark, source_dir).encounters))


# -- Streaming --------------------------------------------------------------------------

def _stream_args(spark, source_dir, store, name):
    store = store or TableStore(spark)
    stream = streams.encounter_stream(spark, source_dir, pattern="encounters*.parquet")
    return stream, store, store.path(f"_checkpoints/{name}")


def encounter_stream_upsert(spark: SparkSession, source_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Stream the encounter files of the folder into the Silver table (newest wins)."""
    return streams.upsert_stream(*_stream_args(spark, source_dir, store, "encounter_upsert"))


def latest_visit_stream(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Stream the encounter files of the folder into the per-patient latest-visit table."""
    return streams.latest_visit_stream(*_stream_args(spark, source_dir, store, "latest_visit"))


def monthly_visits_stream(spark: SparkSession, source_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Stream the encounter files of the folder into the monthly visit counts."""
    return streams.monthly_visits_stream(*_stream_args(spark, source_dir, store, "monthly"))
