"""Predictive models over inpatient stays, trained with Spark ML.

Features are only what is known at admission (or at discharge, for
readmission risk). The hold-out set is every fifth encounter in binary order of
``encounter_id``; positions come from a range-partitioned sort, so no step
gathers the stays in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.scalars import length_of_stay_days, reference_id
from wardflow.operators.history import current_versions
from wardflow.operators.ordering import with_positions
from wardflow.plans.clinical import INPATIENT, next_admissions
from wardflow.plans.layers import Layers
from wardflow.resources import CONDITION, ENCOUNTER, PATIENT
from wardflow.session import new_run_dir
from wardflow.sources.tables import Warehouse

HOLDOUT_EVERY = 5
CATEGORICAL = ("encounter_type", "primary_reason", "admit_source", "gender")


def _saved(predictions: DataFrame, path: str) -> DataFrame:
    """Store a model's predictions next to the model and return them as stored."""
    predictions.write.mode("overwrite").parquet(path)
    return predictions.sparkSession.read.parquet(path)


def inpatient_features(layers: Layers) -> DataFrame:
    """One row per current inpatient encounter with admission-time features and label."""
    encounters = (current_versions(layers.history(ENCOUNTER))
                  .where(F.col("encounter_class") == INPATIENT))
    patients = current_versions(layers.history(PATIENT)).select(
        F.col("patient_id").alias("_pid"), "gender", "birth_date")
    conditions = (current_versions(layers.history(CONDITION))
                  .where(F.col("condition_name").isNotNull())
                  .groupBy(reference_id("encounter_reference").alias("_eid"))
                  .agg(F.collect_set("condition_name").alias("conditions")))
    stays = (encounters.withColumn("_pid", reference_id("patient_reference"))
             .join(patients, "_pid", "left")
             .join(conditions, F.col("encounter_id") == F.col("_eid"), "left"))
    los = length_of_stay_days("admission_time", "discharge_time")
    age = F.datediff(F.to_date("admission_time"), F.col("birth_date")) / F.lit(365.25)
    return stays.select(
        "encounter_id", F.col("_pid").alias("patient_id"), "admission_time", "discharge_time",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.coalesce(age, F.lit(-1.0)).cast("double").alias("age_at_admission"),
        F.coalesce("conditions", F.array().cast("array<string>")).alias("conditions"),
        F.when(F.col("discharge_time").isNotNull() & (los >= 0), los).cast("double").alias("label"))


def with_holdout(df: DataFrame) -> DataFrame:
    return (with_positions(df, [F.col("encounter_id")], "_position")
            .withColumn("in_holdout", (F.col("_position") + 1) % HOLDOUT_EVERY == 0).drop("_position"))


def feature_stages(extra_numeric: tuple[str, ...] = ()) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vocabulary = CountVectorizer(inputCol="conditions", outputCol="conditions_vec", binary=True,
                                 minDF=1.0, vocabSize=2**31 - 1)
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["conditions_vec", "age_at_admission",
                                                        *extra_numeric],
        outputCol="features")
    return [*indexers, encoder, vocabulary, assembler]


def length_of_stay_model(spark: SparkSession, data_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Predict length of stay of inpatient encounters from admission-time facts.

    Trains on finished stays outside the hold-out, saves the fitted pipeline and
    writes hold-out MAE next to the MAE of predicting the training median.
    """
    stays = with_holdout(inpatient_features(Layers(spark, data_dir, rescued=False))).persist()
    train = stays.where(~F.col("in_holdout") & F.col("label").isNotNull())
    model = Pipeline(stages=[*feature_stages(), RandomForestRegressor(
        featuresCol="features", labelCol="label", maxDepth=5, numTrees=100, seed=7)]).fit(train)
    run_dir = new_run_dir(spark, "length_of_stay_model")
    model.write().overwrite().save(f"{run_dir}/model")
    predicted = (model.transform(stays)
                 .withColumn("predicted_los_days", F.greatest(F.col("prediction"), F.lit(0.0))))
    median = train.agg(F.percentile("label", 0.5).alias("_median"))
    scored = (predicted.where(F.col("in_holdout") & F.col("label").isNotNull())
              .withColumn("_k", F.lit(1))
              .join(F.broadcast(median.withColumn("_k", F.lit(1))), "_k"))
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted_los_days") - F.col("label"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("_median") - F.col("label"))).alias("median_baseline_mae"),
        F.count(F.lit(1)).alias("holdout_rows"))
    wh = warehouse or Warehouse(spark, f"{run_dir}/warehouse", database="wardflow_" + run_dir[-12:])
    wh.overwrite(metrics.withColumn("model_path", F.lit(f"{run_dir}/model")), "length_of_stay_metrics",
                 comment="Hold-out error of the length-of-stay model next to the median baseline.")
    return _saved(predicted.select("encounter_id", "predicted_los_days", "in_holdout"),
                  f"{run_dir}/predictions")


def readmission_risk_model(spark: SparkSession, data_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Risk that a finished inpatient stay is followed by readmission within 30 days.

    A logistic regression over stay, patient and condition facts known at
    discharge; the fitted pipeline and the hold-out AUC are saved. Returns one
    row per finished stay with its label, risk and hold-out flag.
    """
    layers = Layers(spark, data_dir, rescued=False)
    known = inpatient_features(layers).where(F.col("patient_id").isNotNull()
                                             & (F.col("patient_id") != ""))
    # Stays still open count as readmissions of earlier ones, though they are not scored.
    nexts = next_admissions(known.select("encounter_id", "patient_id", "admission_time",
                                         "discharge_time"))
    stays = known.where(F.col("discharge_time").isNotNull())
    last_seen = known.agg(F.max(F.greatest("admission_time", "discharge_time"))).first()[0]
    gap = F.unix_micros("next_admission_time") - F.unix_micros("discharge_time")
    labels = nexts.select("encounter_id", (F.col("next_encounter_id").isNotNull()
                                           & (gap <= F.lit(30 * 86_400_000_000)))
                          .cast("double").alias("readmitted"))
    data = (with_holdout(stays.join(labels, "encounter_id"))
            .withColumn("length_of_stay", F.coalesce(F.col("label"), F.lit(0.0))).persist())
    # Whether a stay of the last 30 days leads to a readmission is not known yet.
    settled = (F.col("readmitted") == 1) | (
        F.col("discharge_time") <= F.lit(last_seen) - F.expr("INTERVAL 30 DAYS"))
    train = data.where(~F.col("in_holdout") & settled)
    model = Pipeline(stages=[*feature_stages(("length_of_stay",)), LogisticRegression(
        featuresCol="features", labelCol="readmitted", regParam=0.05, maxIter=50)]).fit(train)
    run_dir = new_run_dir(spark, "readmission_risk_model")
    model.write().overwrite().save(f"{run_dir}/model")
    predicted = model.transform(data).withColumn("risk", vector_to_array("probability")[1])
    holdout = predicted.where(F.col("in_holdout") & settled)
    auc = None
    if holdout.select("readmitted").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="readmitted",
                                            metricName="areaUnderROC").evaluate(holdout)
    wh = warehouse or Warehouse(spark, f"{run_dir}/warehouse", database="wardflow_" + run_dir[-12:])
    wh.overwrite(holdout.agg(F.count(F.lit(1)).alias("holdout_rows"),
                             F.avg("readmitted").alias("holdout_rate"))
                 .withColumn("holdout_auc", F.lit(auc).cast("double"))
                 .withColumn("model_path", F.lit(f"{run_dir}/model")),
                 "readmission_risk_metrics", comment="Hold-out quality of the readmission model.")
    return _saved(predicted.select("encounter_id", "patient_id", "discharge_time",
                                   F.col("readmitted").cast("boolean").alias("readmitted_30d"),
                                   "risk", "in_holdout"), f"{run_dir}/predictions")
