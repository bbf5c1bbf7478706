"""Clinical analytics over the type-2 histories and their current versions.

Every job takes ``(spark, data_dir)`` and builds the histories it needs from the
landed records. Aggregations combine partially before shuffling, so a patient
who owns a tenth of all observations costs one partial row per task, not one
hot partition.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.scalars import length_of_stay_days, reference_id, usable_id
from wardflow.operators.analytics import exact_median, null_safe_join_condition, sessionize
from wardflow.operators.history import START, as_of, current_versions, with_version_at
from wardflow.operators.marts import encounter_master, patient_snapshot
from wardflow.plans.layers import DEFAULT_AS_OF, Layers
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT

INPATIENT = "inpatient encounter"
ACTIVE_STATUSES = ("active", "recurrence", "relapse")
EXCLUDED_VERIFICATION = ("refuted", "entered-in-error")
VOID_OBSERVATION_STATUSES = ("cancelled", "entered-in-error")
CENSUS_FIRST_DAY = _dt.date(2026, 9, 1)
CENSUS_LAST_DAY = _dt.date(2026, 12, 31)
PATIENT_AS_OF_TS = "2026-11-01 00:00:00"
DAY_MICROS = 86_400_000_000


def _patient_key(column: str = "patient_reference") -> Column:
    """The referenced patient id; NULL for NULL or empty ids."""
    return usable_id(reference_id(column))


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


# --- encounters -------------------------------------------------------------------

def _stays(layers: Layers) -> DataFrame:
    return current_versions(layers.history(ENCOUNTER)).withColumn(
        "los", length_of_stay_days("admission_time", "discharge_time"))


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-of-stay statistics per encounter class, one count per encounter."""
    stays = _stays(Layers(spark, data_dir, rescued=False))
    stats = stays.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count("los").alias("with_stay"),
        F.avg("los").alias("mean_los"),
        F.min("los").alias("min_los"),
        F.max("los").alias("max_los"),
        F.count_if(F.col("los") < 0).alias("negative_stays"))
    median = exact_median(stays.where(F.col("los").isNotNull()), ["encounter_class"], "los",
                          "median_los", lower=True)
    joined = stats.join(median, null_safe_join_condition(stats, median, ["encounter_class"]), "left")
    return joined.select(stats["encounter_class"], "encounters", "with_stay", "mean_los",
                         "min_los", "max_los", F.col("median_los").cast("int"), "negative_stays")


def encounter_daily_census(spark: SparkSession, data_dir: str,
                           first_day: _dt.date = CENSUS_FIRST_DAY,
                           last_day: _dt.date = CENSUS_LAST_DAY) -> DataFrame:
    """Encounters in progress at each midnight, per class.

    Each encounter contributes +1 on its admission day and -1 on its discharge
    day; a running sum over the days of the range gives the census, so the work
    is linear in encounters however long the stays are.
    """
    encounters = current_versions(Layers(spark, data_dir, rescued=False).history(ENCOUNTER)) \
        .where(F.col("admission_time").isNotNull())
    first, last = F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")
    admit_day = F.to_date("admission_time")
    leave_day = F.to_date("discharge_time")
    # Stays that end on their admission day (or before it) are never in at midnight.
    counted = encounters.where(F.col("discharge_time").isNull() | (leave_day > admit_day))
    starts = counted.select("encounter_class", admit_day.alias("day"), F.lit(1).alias("delta"))
    ends = (counted.where(F.col("discharge_time").isNotNull())
            .select("encounter_class", leave_day.alias("day"), F.lit(-1).alias("delta")))
    deltas = (starts.unionByName(ends).where(F.col("day") <= last)
              .withColumn("day", F.greatest("day", first))
              .groupBy("encounter_class", "day").agg(F.sum("delta").alias("delta")))
    grid = (encounters.select(F.col("encounter_class").alias("_class")).distinct()
            .withColumn("_day", F.explode(F.sequence(first, last))))
    joined = grid.join(deltas, grid["_class"].eqNullSafe(deltas["encounter_class"])
                       & (grid["_day"] == deltas["day"]), "left")
    by_day = Window.partitionBy("_class").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    census = joined.select(F.col("_day").alias("day"), F.col("_class").alias("encounter_class"),
                           F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(by_day).alias("census"))
    return census.where(F.col("census") > 0).select("day", "encounter_class",
                                                    F.col("census").cast("bigint"))


def _inpatient_stays(layers: Layers) -> DataFrame:
    return (current_versions(layers.history(ENCOUNTER))
            .where((F.col("encounter_class") == INPATIENT) & F.col("admission_time").isNotNull())
            .withColumn("patient_id", _patient_key())
            .where(F.col("patient_id").isNotNull()))


def next_admissions(stays: DataFrame) -> DataFrame:
    """For each stay with a discharge, the same patient's next admission at or after it.

    An as-of scan per patient: admissions and discharges are merged into one
    ordered event list and a running ``last`` carries the nearest later
    admission, so no pairs of stays are formed. Ties go to the least
    encounter_id; a stay never follows itself.
    """
    admission = F.struct(F.col("admission_time").alias("at"), F.col("encounter_id").alias("id"))
    in_order = Window.partitionBy("patient_id").orderBy("admission_time", "encounter_id")
    stays = stays.withColumn("_following", F.lead(admission).over(in_order))
    events = (stays.select("patient_id", F.col("admission_time").alias("_t"), F.lit(1).alias("_kind"),
                           "encounter_id", admission.alias("_adm"),
                           F.lit(None).cast("timestamp").alias("discharge_time"),
                           F.lit(None).cast(stays.schema["_following"].dataType).alias("_following"))
              .unionByName(stays.where(F.col("discharge_time").isNotNull()).select(
                  "patient_id", F.col("discharge_time").alias("_t"), F.lit(0).alias("_kind"),
                  "encounter_id", F.lit(None).cast(stays.schema["_following"].dataType).alias("_adm"),
                  "discharge_time", "_following")))
    backwards = (Window.partitionBy("patient_id")
                 .orderBy(F.col("_t").desc(), F.col("_kind").desc(), F.col("encounter_id").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = F.last("_adm", ignorenulls=True).over(backwards)
    found = events.withColumn("_best", nearest).where(F.col("_kind") == 0)
    chosen = F.when(F.col("_best.id") == F.col("encounter_id"), F.col("_following")) \
        .otherwise(F.col("_best"))
    return found.select("encounter_id", "patient_id", "discharge_time",
                        chosen["id"].alias("next_encounter_id"),
                        chosen["at"].alias("next_admission_time"))


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient stays followed by another inpatient admission within 30 days."""
    nexts = next_admissions(_inpatient_stays(Layers(spark, data_dir, rescued=False)))
    gap = F.unix_micros("next_admission_time") - F.unix_micros("discharge_time")
    return (nexts.where(F.col("next_encounter_id").isNotNull() & (gap <= F.lit(30 * DAY_MICROS)))
            .select("encounter_id", "patient_id", "discharge_time", "next_encounter_id",
                    "next_admission_time", F.floor(gap / F.lit(DAY_MICROS)).cast("int")
                    .alias("days_between")))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's encounters grouped into episodes joined within 24 hours."""
    encounters = (current_versions(Layers(spark, data_dir, rescued=False).history(ENCOUNTER))
                  .where(F.col("admission_time").isNotNull())
                  .withColumn("patient_id", _patient_key())
                  .where(F.col("patient_id").isNotNull()))
    end = F.when(F.col("discharge_time").isNull()
                 | (F.col("discharge_time") < F.col("admission_time")), F.col("admission_time")) \
        .otherwise(F.col("discharge_time"))
    runs = sessionize(encounters.withColumn("_end", end), "patient_id", "admission_time", "_end",
                      ["admission_time", "encounter_id"], 24 * 3600)
    return runs.groupBy("patient_id", F.col("run_no").alias("episode_no")).agg(
        F.min("admission_time").alias("episode_start"),
        F.max("_end").alias("episode_end"),
        F.count(F.lit(1)).alias("encounters"),
        F.min_by("encounter_id", F.struct("admission_time", "encounter_id")).alias("first_encounter_id"))


def practitioner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters, patients, inpatient stays and admission span per practitioner."""
    encounters = current_versions(Layers(spark, data_dir, rescued=False).history(ENCOUNTER))
    return (encounters.withColumn("practitioner", _patient_key("practitioner_reference"))
            .where(F.col("practitioner").isNotNull())
            .groupBy("practitioner").agg(
                F.count(F.lit(1)).alias("encounters"),
                F.countDistinct(_patient_key()).alias("patients"),
                F.count_if(F.col("encounter_class") == INPATIENT).alias("inpatient_encounters"),
                F.min("admission_time").alias("first_admission"),
                F.max("admission_time").alias("last_admission")))


def encounter_admission_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current encounter with the patient's address as recorded at admission."""
    layers = Layers(spark, data_dir, rescued=False)
    encounters = current_versions(layers.history(ENCOUNTER)).select(
        "encounter_id", reference_id("patient_reference").alias("patient_id"), "admission_time")
    patients = layers.history(PATIENT)
    recorded = with_version_at(encounters, "patient_id", "admission_time", patients, "patient_id",
                               ("city", "state", "postal_code", "marital_status"))
    current = current_versions(patients).select("patient_id", F.col("city").alias("current_city"))
    return (recorded.join(current, "patient_id", "left")
            .select("encounter_id", "patient_id", "admission_time", "city", "state",
                    "postal_code", "marital_status", "current_city"))


# --- conditions -------------------------------------------------------------------

def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients currently holding each active condition, and their share of all patients."""
    layers = Layers(spark, data_dir, rescued=False)
    patients = current_versions(layers.history(PATIENT)).select(
        F.col("patient_id").alias("_known"))
    conditions = (current_versions(layers.history(CONDITION))
                  .where(F.col("clinical_status").isin(*ACTIVE_STATUSES)
                         & (F.col("verification_status").isNull()
                            | ~F.col("verification_status").isin(*EXCLUDED_VERIFICATION)))
                  .withColumn("_patient", _patient_key()))
    flagged = conditions.join(patients, conditions["_patient"] == patients["_known"], "left")
    per_name = flagged.groupBy("condition_name").agg(
        F.count(F.lit(1)).alias("conditions"),
        F.countDistinct("_patient").alias("patients"),
        F.countDistinct("_known").alias("known_patients"))
    total = patients.agg(F.count(F.lit(1)).alias("_total"))
    return (_one_row_key(per_name).join(F.broadcast(_one_row_key(total)), "_k")
            .select("condition_name", "conditions", "patients", "known_patients",
                    (F.col("known_patients") / F.col("_total")).cast("double").alias("prevalence")))


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of condition names recorded against the same current encounter.

    Encounters are first reduced to their distinct name sets and counted per
    set, so pairs are formed once per distinct set (weighted by its count)
    rather than once per encounter.
    """
    conditions = (current_versions(Layers(spark, data_dir, rescued=False).history(CONDITION))
                  .withColumn("_encounter", _patient_key("encounter_reference"))
                  .where(F.col("_encounter").isNotNull() & F.col("condition_name").isNotNull()))
    sets = (conditions.groupBy("_encounter")
            .agg(F.array_sort(F.collect_set("condition_name")).alias("names"))
            .groupBy("names").agg(F.count(F.lit(1)).alias("weight")))
    singles = (sets.select(F.explode("names").alias("name"), "weight")
               .groupBy("name").agg(F.sum("weight").alias("encounters")))
    indexed = sets.select("weight", F.posexplode("names").alias("_i", "name_a"), "names")
    pairs = (indexed.select("weight", "name_a",
                            F.explode(F.slice("names", F.col("_i") + 2, F.size("names")))
                            .alias("name_b"))
             .groupBy("name_a", "name_b").agg(F.sum("weight").alias("encounters_both")))
    a = singles.select(F.col("name").alias("name_a"), F.col("encounters").alias("encounters_a"))
    b = singles.select(F.col("name").alias("name_b"), F.col("encounters").alias("encounters_b"))
    return (pairs.join(a, "name_a").join(b, "name_b")
            .select("name_a", "name_b", F.col("encounters_both").cast("bigint"),
                    F.col("encounters_a").cast("bigint"), F.col("encounters_b").cast("bigint")))


def condition_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How conditions move between clinical statuses across consecutive versions."""
    history = Layers(spark, data_dir, rescued=False).history(CONDITION)
    ordered = Window.partitionBy("condition_id").orderBy(START)
    pairs = (history.withColumn("from_status", F.lag("clinical_status").over(ordered))
             .withColumn("_has_prev", F.lag(START).over(ordered).isNotNull())
             .where(F.col("_has_prev")
                    & ~F.col("from_status").eqNullSafe(F.col("clinical_status"))))
    return pairs.groupBy("from_status", F.col("clinical_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("condition_id").alias("conditions"))


def top_conditions_by_state(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five most frequent condition names on current encounters per patient state."""
    layers = Layers(spark, data_dir, rescued=False)
    master = encounter_master(current_versions(layers.history(ENCOUNTER)),
                              current_versions(layers.history(PATIENT)),
                              current_versions(layers.history(CONDITION)))
    counts = (master.where(F.col("condition_name").isNotNull())
              .groupBy("state", "condition_name")
              .agg(F.countDistinct("encounter_id").alias("encounters")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("state").orderBy(F.col("encounters").desc(), F.col("condition_name"))))
    return ranked.where(F.col("rank") <= top).select(
        "state", F.col("rank").cast("int"), "condition_name", "encounters")


# --- observations -----------------------------------------------------------------

def observation_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and distribution statistics of current numeric values per name."""
    observations = current_versions(Layers(spark, data_dir, rescued=False).history(OBSERVATION))
    return observations.groupBy("observation_name").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("value_numeric").alias("numeric_values"),
        F.avg("value_numeric").alias("mean_value"),
        F.stddev_samp("value_numeric").alias("stddev_value"),
        F.min("value_numeric").alias("min_value"),
        F.max("value_numeric").alias("max_value"),
        F.countDistinct(reference_id("patient_reference")).alias("patients"))


def latest_vitals_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's most recent numeric value per observation name."""
    observations = (current_versions(Layers(spark, data_dir, rescued=False).history(OBSERVATION))
                    .where(F.col("value_numeric").isNotNull()
                           & F.col("effective_timestamp").isNotNull()
                           & F.col("observation_name").isNotNull()
                           & (F.col("status").isNull()
                              | ~F.col("status").isin(*VOID_OBSERVATION_STATUSES)))
                    .withColumn("patient_id", _patient_key())
                    .where(F.col("patient_id").isNotNull()))
    recency = F.struct("effective_timestamp", F.col("issued_timestamp").isNotNull(),
                       "issued_timestamp", "observation_id")
    latest = F.max_by(F.struct("observation_id", "effective_timestamp", "value_numeric"), recency)
    return (observations.groupBy("patient_id", "observation_name")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("readings"))
            .select("patient_id", "observation_name", "_latest.observation_id",
                    "_latest.effective_timestamp", "_latest.value_numeric", "readings"))


def observation_outliers(spark: SparkSession, data_dir: str, min_values: int = 20,
                         threshold: float = 5.0) -> DataFrame:
    """Current numeric observations far from their name's median, by robust z-score."""
    values = (current_versions(Layers(spark, data_dir, rescued=False).history(OBSERVATION))
              .where(F.col("value_numeric").isNotNull() & F.col("observation_name").isNotNull())
              .select("observation_id", "observation_name", "value_numeric"))
    sizes = values.groupBy("observation_name").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= min_values)
    eligible = values.join(sizes.select("observation_name"), "observation_name", "left_semi")
    medians = exact_median(eligible, ["observation_name"], "value_numeric", "median_value")
    with_median = eligible.join(medians, "observation_name")
    deviations = with_median.withColumn("_dev", F.abs(F.col("value_numeric") - F.col("median_value")))
    mads = exact_median(deviations, ["observation_name"], "_dev", "mad")
    scored = (deviations.join(mads, "observation_name").where(F.col("mad") > 0)
              .withColumn("robust_z", F.col("_dev") / (F.lit(1.4826) * F.col("mad"))))
    return scored.where(F.col("robust_z") > threshold).select(
        "observation_id", "observation_name", "value_numeric", "median_value", "mad", "robust_z")


def observation_value_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose numeric value or status changed after first recorded."""
    history = Layers(spark, data_dir, rescued=False).history(OBSERVATION)
    version = F.struct(START, "value_numeric", "status", "observation_name")
    grouped = history.groupBy("observation_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(version, F.col(START)).alias("_first"),
        F.max_by(version, F.col(START)).alias("_current"))
    changed = (~F.col("_first.value_numeric").eqNullSafe(F.col("_current.value_numeric"))
               | ~F.col("_first.status").eqNullSafe(F.col("_current.status")))
    return grouped.where((F.col("versions") >= 2) & changed).select(
        "observation_id", F.col("_current.observation_name").alias("observation_name"),
        F.col("_first.value_numeric").alias("first_value"),
        F.col("_current.value_numeric").alias("current_value"),
        F.col("_first.status").alias("first_status"),
        F.col("_current.status").alias("current_status"),
        "versions",
        F.col(f"_first.{START}").alias("first_recorded"),
        F.col(f"_current.{START}").alias("last_amended"))


def observation_encounter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations whose encounter belongs to another patient."""
    layers = Layers(spark, data_dir, rescued=False)
    observations = current_versions(layers.history(OBSERVATION)).select(
        "observation_id", reference_id("encounter_reference").alias("encounter_id"),
        reference_id("patient_reference").alias("observation_patient"))
    encounters = current_versions(layers.history(ENCOUNTER)).select(
        F.col("encounter_id").alias("_eid"),
        reference_id("patient_reference").alias("encounter_patient"))
    joined = observations.join(encounters, observations["encounter_id"] == encounters["_eid"])
    return joined.where(~F.col("observation_patient").eqNullSafe(F.col("encounter_patient"))).select(
        "observation_id", "encounter_id", "observation_patient", "encounter_patient")


# --- patients ---------------------------------------------------------------------

def age_band(age: Column) -> Column:
    return (F.when(age.isNull() | (age < 0), "unknown")
            .when(age < 18, "0-17").when(age < 40, "18-39").when(age < 65, "40-64")
            .otherwise("65+"))


def patient_demographics_by_state(spark: SparkSession, data_dir: str,
                                  as_of_date: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current patients by state, gender and age band."""
    snapshot = patient_snapshot(current_versions(Layers(spark, data_dir, rescued=False).history(PATIENT)), as_of_date)
    return (snapshot.withColumn("age_band", age_band(F.col("current_age")))
            .groupBy("state", "gender", "age_band").agg(
                F.count(F.lit(1)).alias("patients"),
                F.count_if(F.col("is_active")).alias("active_patients"),
                F.count_if(F.col("is_deceased")).alias("deceased_patients")))


def patient_version_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The patients with the most history versions (a top-k report)."""
    per_patient = Layers(spark, data_dir, rescued=False).history(PATIENT).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(START).alias("first_update"), F.max(START).alias("last_update"))
    leaders = per_patient.orderBy(F.col("versions").desc(), F.col("patient_id")).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("versions").desc(), F.col("patient_id"))).cast("int"))
    return ranked.select("rank", "patient_id", "versions", "first_update", "last_update")


def patient_address_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of city or postal code between consecutive patient versions."""
    history = Layers(spark, data_dir, rescued=False).history(PATIENT)
    ordered = Window.partitionBy("patient_id").orderBy(START)
    moved = (history.withColumn("from_city", F.lag("city").over(ordered))
             .withColumn("from_postal_code", F.lag("postal_code").over(ordered))
             .withColumn("_has_prev", F.lag(START).over(ordered).isNotNull())
             .where(F.col("_has_prev")
                    & (~F.col("from_city").eqNullSafe(F.col("city"))
                       | ~F.col("from_postal_code").eqNullSafe(F.col("postal_code")))))
    return moved.select("patient_id", F.col(START).alias("moved_at"), "from_city",
                        "from_postal_code", F.col("city").alias("to_city"),
                        F.col("postal_code").alias("to_postal_code"))


def patient_as_of_snapshot(spark: SparkSession, data_dir: str,
                           as_of_ts: str = PATIENT_AS_OF_TS) -> DataFrame:
    """Every patient as recorded at ``as_of_ts`` (UTC)."""
    history = Layers(spark, data_dir, rescued=False).history(PATIENT)
    columns = [c for c in history.columns
               if c not in ("extraction_timestamp", "api_url_or_params", "_rescued_data")]
    return as_of(history, F.lit(as_of_ts).cast("timestamp")).select(*columns)


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current patient: referring encounters, conditions, observations and activity span.

    Each source is aggregated per referenced patient before the join, so the
    join sees one row per patient and source.
    """
    layers = Layers(spark, data_dir, rescued=False)
    patients = current_versions(layers.history(PATIENT)).select("patient_id")

    def per_patient(spec, name: str, moment: str | None) -> DataFrame:
        rows = current_versions(layers.history(spec)).withColumn("_p", reference_id("patient_reference"))
        aggs = [F.count(F.lit(1)).alias(name)]
        if moment:
            aggs += [F.min(moment).alias(f"_{name}_first"), F.max(moment).alias(f"_{name}_last")]
        return rows.where(F.col("_p").isNotNull()).groupBy("_p").agg(*aggs)

    sources = [per_patient(ENCOUNTER, "encounters", "admission_time"),
               per_patient(CONDITION, "conditions", None),
               per_patient(OBSERVATION, "observations", "effective_timestamp")]
    joined = reduce(lambda acc, src: acc.join(src, acc["patient_id"] == src["_p"], "left").drop("_p"),
                    sources, patients)
    return joined.select(
        "patient_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("encounters", "conditions",
                                                                      "observations")],
        F.least("_encounters_first", "_observations_first").alias("first_activity"),
        F.greatest("_encounters_last", "_observations_last").alias("last_activity"))


# --- references and history -------------------------------------------------------

REFERENCE_COLUMNS = (
    ("Encounter", ENCOUNTER, "patient_reference", "Patient"),
    ("Condition", CONDITION, "patient_reference", "Patient"),
    ("Condition", CONDITION, "encounter_reference", "Encounter"),
    ("Observation", OBSERVATION, "patient_reference", "Patient"),
    ("Observation", OBSERVATION, "encounter_reference", "Encounter"),
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from current resources to patients or encounters with no current version."""
    layers = Layers(spark, data_dir, rescued=False)
    targets = {"Patient": current_versions(layers.history(PATIENT)).select(F.col("patient_id").alias("_t")),
               "Encounter": current_versions(layers.history(ENCOUNTER))
               .select(F.col("encounter_id").alias("_t"))}
    frames = []
    for source_type, spec, column, target in REFERENCE_COLUMNS:
        refs = (current_versions(layers.history(spec)).where(F.col(column).isNotNull())
                .select(reference_id(column).alias("_id")))
        flagged = refs.join(targets[target], refs["_id"] == targets[target]["_t"], "left")
        usable = F.col("_id").isNotNull() & (F.col("_id") != "")
        orphan = usable & F.col("_t").isNull()
        frames.append(flagged.agg(
            F.count(F.lit(1)).alias("references"),
            F.count_if(~usable).alias("unusable"),
            F.count_if(usable & F.col("_t").isNotNull()).alias("matched"),
            F.count_if(orphan).alias("orphans"),
            F.countDistinct(F.when(orphan, F.col("_id"))).alias("orphan_targets"),
        ).select(F.lit(source_type).alias("source_type"), F.lit(column).alias("reference_column"),
                 "references", "unusable", "matched", "orphans", "orphan_targets"))
    return reduce(DataFrame.unionByName, frames)


def reference_form(column: Column, expected: str) -> Column:
    """Classify a reference string by form; the first matching form wins."""
    return (F.when(column.rlike(r"^https?://"), "absolute")
            .when(column.startswith("urn:"), "urn")
            .when(column.startswith("#"), "contained")
            .when(column.rlike(rf"^{expected}/[^/]+$"), "relative")
            .when(column.rlike(rf"^{expected}/[^/]+/_history/[0-9]+$"), "versioned")
            .when(column == f"{expected}/", "empty_id")
            .when(column.rlike(r"^\w+/") & ~column.startswith(f"{expected}/"), "other_type")
            .otherwise("other"))


def reference_form_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference string in current versions classified by form."""
    layers = Layers(spark, data_dir, rescued=False)
    frames = []
    for source_type, spec, column, target in REFERENCE_COLUMNS:
        refs = current_versions(layers.history(spec)).where(F.col(column).isNotNull())
        frames.append(refs.groupBy(reference_form(F.col(column), target).alias("form")).agg(
            F.count(F.lit(1)).alias("references"), F.min(column).alias("example"),
        ).select(F.lit(source_type).alias("source_type"), F.lit(column).alias("reference_column"),
                 "form", "references", "example"))
    return reduce(DataFrame.unionByName, frames)


def daily_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions begun, resources changed and resources new per type and UTC day."""
    layers = Layers(spark, data_dir, rescued=False)
    frames = []
    for spec in (PATIENT, ENCOUNTER, CONDITION, OBSERVATION):
        history = layers.history(spec)
        first = F.min(START).over(Window.partitionBy("id"))
        starts = history.select(F.col(spec.key).alias("id"), START).withColumn("_first", first)
        frames.append(starts.groupBy(F.to_date(START).alias("day")).agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("id").alias("resources"),
            F.count_if(F.col(START) == F.col("_first")).alias("new_resources"),
        ).select(F.lit(spec.name).alias("resource_type"), "day", "versions", "resources",
                 "new_resources"))
    return reduce(DataFrame.unionByName, frames)
