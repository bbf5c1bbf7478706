"""Keep type-2 history, and tables derived from it, current from a record stream.

Parquet tables cannot be merged into, and a stream cannot run ``lead`` over
its input, so each micro-batch (in ``foreachBatch``) does:

1. skip file versions that earlier batches read, collapse copies, conform to
   bronze and flatten to the clean change feed;
2. write those changes to a change log, one folder per key bucket and batch
   (``_bucket=<b>/_batch=<id>``), replacing only its own folders;
3. rebuild the history of the keys it touched from the change log and write it to
   the batch's own folder (``history/_batch=<id>``). The files of all other keys stay
   as they are. A reader takes each key's rows from the last batch that wrote it;
4. rebuild each derived table's partial rows for the buckets of those keys.

After some batches their folders are merged into one, which a numbered file puts in
their place (``compact``), so a reader never looks at many folders.

Every step replaces exactly what the batch owns, so a batch replayed after a
crash rewrites the same folders with the same content. A late file lands in
the log like any other, and the rebuild places it by ``updated_at``: no
watermark ever drops a version. The history depends only on the set of
changes, so any batching and arrival order gives the batch result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.operators.history import current_versions, frequent_keys, silver_history
from wardflow.resources import DEFAULT_BASE_URL, ResourceSpec
from wardflow.sources.files import names_in, path_exists
from wardflow.sources.releases import Releases
from wardflow.streaming.ingest import (
    BATCH_COLUMN,
    log_elements,
    new_elements,
    record_stream,
    run_to_completion,
    write_batch_folder,
)

BUCKET_COLUMN = "_bucket"
DEFAULT_BUCKETS = 64
MERGED_BATCHES = 20

# A derived table: (name, function of current versions -> partial rows).
Derived = tuple[str, Callable[[DataFrame], DataFrame]]


def key_bucket(key: Column | str, buckets: int) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))


class HistoryUpkeep:
    """``foreachBatch`` handler maintaining one resource type's history.

    Without ``rescued``, the history has no ``_rescued_data``, which takes longer to find than all else.
    """

    def __init__(self, spark: SparkSession, spec: ResourceSpec, root: str,
                 buckets: int = DEFAULT_BUCKETS, derived: tuple[Derived, ...] = (),
                 merged_batches: int = MERGED_BATCHES, base_url: str = DEFAULT_BASE_URL, load_ts: _dt.datetime | str | None = None,
                 rescued: bool = True):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.derived = derived
        self.merged_batches = merged_batches
        self.merged = Releases(spark, f"{self.root}/merged")
        self.base_url = base_url
        self.load_ts = load_ts
        self.rescued = rescued

    @property
    def versions_path(self) -> str:
        return f"{self.root}/file_versions"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def derived_path(self, name: str) -> str:
        return f"{self.root}/derived/{name}"

    def changes_of(self, rows: DataFrame) -> DataFrame:
        bronze = bronze_rows(rows, self.spec, self.base_url, self.load_ts, dedup=False,
                             keep_parsed=not self.rescued)
        clean = flatten(bronze, self.spec)
        return (clean if self.rescued else clean.drop("_rescued_data")).withColumn(
            BUCKET_COLUMN, key_bucket(self.spec.key, self.buckets))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = new_elements(self.spark, batch, self.versions_path, batch_id).persist()
        try:
            changes = self.changes_of(rows).persist()
            (changes.withColumn(BATCH_COLUMN, F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET_COLUMN, BATCH_COLUMN).parquet(self.changes_path))
            touched = [r[0] for r in changes.select(BUCKET_COLUMN).distinct().collect()]
            if touched:
                self.rebuild(changes.select(self.spec.key).distinct(), touched, batch_id)
            changes.unpersist()
            log_elements(rows, self.versions_path, batch_id)
        finally:
            rows.unpersist()

    def rebuild(self, keys: DataFrame, touched: list[int], batch_id: int) -> None:
        """Write the history of ``keys``, which lie in the ``touched`` buckets, as this batch's."""
        log = (self.spark.read.parquet(self.changes_path)
               .where(F.col(BUCKET_COLUMN).isin(touched)).drop(BUCKET_COLUMN, BATCH_COLUMN)
               .join(keys, self.spec.key, "left_semi"))
        history = silver_history(log, self.spec, frequent=frequent_keys(log, self.spec.key))
        write_batch_folder(history, self.history_path, batch_id)
        if batch_id - self._merged_up_to() >= self.merged_batches:
            self.compact(batch_id)
        if self.derived:
            bucket = key_bucket(self.spec.key, self.buckets)
            current = (current_versions(self._latest(bucket.isin(touched)))
                       .withColumn(BUCKET_COLUMN, bucket))
            for name, build in self.derived:
                self._write_partial(build(current), name, touched)

    def _merged_up_to(self) -> int:
        return int(self.merged.folders().get("last_batch", -1))

    def _latest(self, where: Column | None = None) -> DataFrame:
        """Rows of each key from the last batch that wrote it, with that batch."""
        rows = self.spark.read.parquet(self.history_path).where(F.col(BATCH_COLUMN) > self._merged_up_to())
        if self.merged.numbers():
            rows = self.merged.read("history").unionByName(rows)
        if where is not None:
            rows = rows.where(where)
        last = rows.groupBy(self.spec.key).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        return rows.join(last, [self.spec.key, BATCH_COLUMN], "left_semi")

    def compact(self, batch_id: int) -> None:
        """Merge the folders of all batches up to ``batch_id``, the last one written."""
        folder = self.merged.stage(self._latest(), "history")
        self.merged.switch({"history": folder, "last_batch": str(batch_id)})

    def _write_partial(self, partial: DataFrame, name: str, touched: list[int]) -> None:
        # A touched bucket whose rows all disappeared must still be replaced, so
        # every touched bucket gets a marker row that readers ignore.
        markers = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET_COLUMN} int")
        marked = partial.withColumn("_marker", F.lit(False)).unionByName(
            markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True)
        _overwrite_buckets(marked, self.derived_path(name))

    def history(self) -> DataFrame:
        if not names_in(self.spark, self.history_path):
            raise RuntimeError("the stream has not produced a history yet")
        return self._latest().drop(BATCH_COLUMN)

    def derived_rows(self, name: str) -> DataFrame:
        return (self.spark.read.parquet(self.derived_path(name))
                .where(~F.col("_marker")).drop("_marker", BUCKET_COLUMN))


def run_upkeep(spark: SparkSession, upkeep, feed_dir: str, file_glob: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Consume every record file available in ``feed_dir`` through ``upkeep``."""
    stream = record_stream(spark, feed_dir, file_glob, max_files_per_trigger)
    run_to_completion(stream, upkeep, checkpoint)


# --- derived tables --------------------------------------------------------------

def hourly_partials(current: DataFrame) -> DataFrame:
    """Per bucket, hour of effective time and name: partial aggregates that merge."""
    return (current.where(F.col("effective_timestamp").isNotNull())
            .groupBy(BUCKET_COLUMN, F.date_trunc("hour", "effective_timestamp").alias("window_start"),
                     "observation_name")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count("value_numeric").alias("numeric_values"),
                 F.sum("value_numeric").alias("_sum"),
                 F.min("value_numeric").alias("min_value"),
                 F.max("value_numeric").alias("max_value")))


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Merge bucket partials into the hourly rollup."""
    return (partials.groupBy("window_start", "observation_name")
            .agg(F.sum("observations").alias("observations"),
                 F.sum("numeric_values").alias("numeric_values"),
                 F.sum("_sum").alias("_sum"),
                 F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"))
            .select("window_start", "observation_name",
                    F.col("observations").cast("bigint"), F.col("numeric_values").cast("bigint"),
                    (F.col("_sum") / F.col("numeric_values")).alias("mean_value"),
                    "min_value", "max_value"))


def open_partials(current: DataFrame) -> DataFrame:
    """Per bucket and class: current encounters whose status is exactly in-progress."""
    return (current.where(F.col("status") == "in-progress")
            .groupBy(BUCKET_COLUMN, "encounter_class")
            .agg(F.count(F.lit(1)).alias("open_encounters")))


def merge_open(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("encounter_class")
            .agg(F.sum("open_encounters").cast("bigint").alias("open_encounters")))


# --- first-arrival dedup --------------------------------------------------------------

DEDUP_COLUMNS = ("observation_id", "updated_at", "status", "patient_reference",
                 "encounter_reference", "observation_name", "effective_timestamp",
                 "value_numeric", "value_text", "value_boolean")


class FirstArrivalDedup:
    """``foreachBatch`` handler appending each version once, when it first arrives.

    The output is written one folder per batch and key bucket; a batch compares
    its versions only with earlier batches' output in the buckets it touches,
    so a replayed batch rewrites its own folders and nothing is emitted twice.
    """

    def __init__(self, spark: SparkSession, spec: ResourceSpec, root: str,
                 buckets: int = DEFAULT_BUCKETS, base_url: str = DEFAULT_BASE_URL,
                 columns: tuple[str, ...] = DEDUP_COLUMNS):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.base_url = base_url
        self.columns = columns

    @property
    def output_path(self) -> str:
        return f"{self.root}/output"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/file_versions"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = new_elements(self.spark, batch, self.versions_path, batch_id).persist()
        try:
            key = [self.spec.key, "updated_at"]
            clean = flatten(bronze_rows(rows, self.spec, self.base_url, dedup=False), self.spec)
            arrival = Window.partitionBy(*key).orderBy("_modified_at", "_file_path", "_position")
            first = (clean.where(F.col("updated_at").isNotNull())
                     .withColumn("_n", F.row_number().over(arrival)).where(F.col("_n") == 1)
                     .select(*self.columns, F.col("_modified_at").alias("first_landed"))
                     .withColumn(BUCKET_COLUMN, key_bucket(self.spec.key, self.buckets))).persist()
            touched = [r[0] for r in first.select(BUCKET_COLUMN).distinct().collect()]
            if touched and path_exists(self.spark, self.output_path):
                emitted = (self.spark.read.parquet(self.output_path)
                           .where(F.col(BUCKET_COLUMN).isin(touched) & (F.col(BATCH_COLUMN) < batch_id))
                           .select(*key))
                first = first.join(emitted, key, "left_anti")
            (first.withColumn(BATCH_COLUMN, F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COLUMN, BUCKET_COLUMN).parquet(self.output_path))
            log_elements(rows, self.versions_path, batch_id)
            first.unpersist()
        finally:
            rows.unpersist()

    def output(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop(BATCH_COLUMN, BUCKET_COLUMN)
