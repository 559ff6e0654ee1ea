"""Models trained on the visit features with Spark ML: the post-visit destination, and whether blood pressure
will be under control at the next measured visit.

Training and scoring are distributed: categorical columns are indexed, numeric columns
assembled into a vector, and a random forest is grown from per-partition histograms.
Rows are split by patient so a patient's visits never sit on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.plans.treatment import is_controlled, is_measured

CATEGORICAL = ["sex", "service", "staff_type", "diagnosis_type", "principal_diagnosis"]
NUMERIC = ["age", "facility_level", "stay_days", "systolic", "diastolic", "post_fed_flag",
           "is_capitated", "medication_lines", "medication_units", "medication_cost",
           "procedure_lines", "supply_lines", "supply_cost", "prev_systolic", "prev_diastolic",
           "days_since_prev"]
LABEL = "destination"


def held_out_patients() -> Column:
    """Rows of patients whose code ends in E or F are held out for testing."""
    code = F.col("patient_code")
    return code.isNotNull() & (code.endswith("E") | code.endswith("F"))


def _prepared(features: DataFrame) -> DataFrame:
    filled = features.fillna(-1, subset=[c for c in NUMERIC if c not in ("medication_cost",
                                                                         "supply_cost")])
    filled = filled.fillna(-1.0, subset=["medication_cost", "supply_cost"])
    return filled.fillna("unknown", subset=CATEGORICAL)


def destination_classifier(features: DataFrame, num_trees: int = 40, max_depth: int = 8,
                           seed: int = 7) -> DataFrame:
    """Train on rows outside the held-out patients with a known destination, predict
    every held-out row: ``(encounter_id, predicted_destination)``.

    Categories are indexed in one pass; the forest gets as many bins as the largest has values.
    """
    data = _prepared(features)
    train = data.where(~held_out_patients() & F.col(LABEL).isNotNull())
    test = data.where(held_out_patients())
    named = [c for c in CATEGORICAL if c != "principal_diagnosis"]
    indexed = [f"{c}_idx" for c in named]
    indexer = StringIndexer(inputCols=named, outputCols=indexed, handleInvalid="keep").fit(train)
    label = StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="error").fit(train)
    bins = max(64, 1 + max(len(values) for values in indexer.labelsArray))
    assembler = VectorAssembler(inputCols=indexed + NUMERIC, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                    maxDepth=max_depth, maxBins=bins, seed=seed)
    model = forest.fit(assembler.transform(label.transform(indexer.transform(train))))
    scored = model.transform(assembler.transform(indexer.transform(test)))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_destination", labels=label.labels)
    return decode.transform(scored).select("encounter_id", "predicted_destination")


# What a patient's earlier measured visits tell at a visit.
PAST = ["visits_so_far", "controlled_share", "mean_systolic", "mean_diastolic", "last_systolic", "last_diastolic", "days_since_measured"]


def pressure_history(features: DataFrame) -> DataFrame:
    """Measured, dated visits of known patients with summaries of the patient's visits up to this one, and the outcome.

    ``next_controlled`` tells whether the next of these visits is under 140/90; it is NULL for the last one. Visits are in order of date,
    then encounter. All other columns use only the visit and earlier ones.
    """
    order = Window.partitionBy("patient_code").orderBy("visit_date", "encounter_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = features.where(F.col("patient_code").isNotNull() & F.col("visit_date").isNotNull() & is_measured())
    past = [F.count("*").over(so_far), F.avg(is_controlled().cast("int")).over(so_far), F.avg("systolic").over(so_far), F.avg("diastolic").over(so_far),
            F.lag("systolic").over(order), F.lag("diastolic").over(order), F.datediff("visit_date", F.lag("visit_date").over(order))]
    return rows.withColumns({name: F.coalesce(value.cast("double"), F.lit(-1.0)) for name, value in zip(PAST, past, strict=True)}
                            | {"next_controlled": F.lead(is_controlled()).over(order)})


def pressure_control_forecast(history: DataFrame, num_trees: int = 60, max_depth: int = 7, seed: int = 7) -> DataFrame:
    """Learn from the visits of other patients, predict every visit of held-out ones: encounter_id, probability
    of control at the next measured visit, and predicted_controlled (probability of 0.5 or more)."""
    data = _prepared(history)
    train = data.where(~held_out_patients() & F.col("next_controlled").isNotNull()).withColumn("label", F.col("next_controlled").cast("double"))
    named = [c for c in CATEGORICAL if c != "principal_diagnosis"]
    indexer = StringIndexer(inputCols=named, outputCols=[f"{c}_idx" for c in named], handleInvalid="keep").fit(train)
    bins = max(64, 1 + max(len(values) for values in indexer.labelsArray))
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in named] + NUMERIC + PAST, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=bins, seed=seed)
    model = forest.fit(assembler.transform(indexer.transform(train)))
    scored = model.transform(assembler.transform(indexer.transform(data.where(held_out_patients()))))
    return (scored.select("encounter_id", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
            .withColumn("predicted_controlled", F.col("probability") >= 0.5))
