"""Type-2 history (SCD2) from a change feed, built from windows partitioned by key.

Rules:

1. Rows with a NULL sequence value are rejected (and can be counted).
2. One row survives per key and sequence value: the one whose file version
   landed last (greatest ``_modified_at``), then the greatest raw record text. Among
   crawled pages fetched at one instant, the greatest response id and position win.
3. With the sequence column tracked (the default) each surviving row is a
   version. With content-only tracking, a row opens a version when any tracked
   column differs null-safely from the previous row; A, B, A is three versions.
4. A version takes its untracked values (and, content-only, its ``updated_at``)
   from the last row of its run.
5. Intervals are ``[__START_AT, __END_AT)``, contiguous, and one per key is open.
6. The result depends only on the set of changes, never on arrival order, so a
   late change simply lands at its sequence value.

The windows are partitioned by the key alone, so the whole build needs one shuffle on
the key. A key that has more changes than an average task would keep one task busy long
after the others; its changes are cut into spans of time that are scanned on their own
(``frequent_keys``, ``time_spans``). What a span has to know of its neighbours, the
content before its first row and the start after its last, fits into one row per span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.bronze import HIDDEN_COLUMNS
from wardflow.resources import ResourceSpec

START, END = "__START_AT", "__END_AT"
SEQUENCE = "updated_at"
SPAN = "_span"
FREQUENT_ROWS = 100_000


def survivor_columns(changes: DataFrame) -> list[str]:
    """What ranks the deliveries of one key and sequence value; the greatest survives."""
    if "_response_id" in changes.columns:
        return ["_modified_at", "_response_id", "_position"]
    return ["_modified_at", "_record"]


def accepted_changes(changes: DataFrame, sequence: str = SEQUENCE) -> DataFrame:
    """Changes with a usable sequence value."""
    return changes.where(F.col(sequence).isNotNull())


def rejected_changes(changes: DataFrame, sequence: str = SEQUENCE) -> DataFrame:
    """Changes rejected for a NULL sequence value."""
    return changes.where(F.col(sequence).isNull())


def _drop_hidden(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in HIDDEN_COLUMNS if c in df.columns])


def latest_per_version(changes: DataFrame, key: str | Sequence[str], sequence: str = SEQUENCE) -> DataFrame:
    """One row per (key, sequence value): the surviving delivery (rule 2)."""
    keys = [key] if isinstance(key, str) else list(key)
    ordered = Window.partitionBy(*keys).orderBy(
        F.col(sequence).asc(), *[F.col(c).desc_nulls_last() for c in survivor_columns(changes)])
    previous = F.lag(sequence).over(ordered)
    return (accepted_changes(changes, sequence)
            .withColumn("_prev_seq", previous)
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(sequence)))
            .drop("_prev_seq"))


# --- keys with very many changes ------------------------------------------------------

def frequent_keys(changes: DataFrame, key: str, tasks: int | None = None,
                  least: int = FREQUENT_ROWS) -> list:
    """Keys with more changes than an average task gets; there are fewer of them than tasks.

    Keys of up to ``least`` changes are no burden to any task. ``changes`` is read an extra time,
    for its key column only, so it should be stored.
    """
    tasks = tasks or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > least))
    share = changes.agg((F.count(F.lit(1)) / tasks).alias("share"))
    return [r[0] for r in counts.join(F.broadcast(share), F.col("rows") > F.col("share"))
            .select(key).collect()]


def time_spans(changes: DataFrame, key: str, keys: Sequence, sequence: str = SEQUENCE,
               tasks: int | None = None) -> DataFrame:
    """The changes of ``keys`` with ``_span``, a number that rises with time.

    The spans of one key hold about equally many changes, and all changes of one instant.
    """
    tasks = tasks or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = accepted_changes(changes, sequence).where(F.col(key).isin(list(keys)))
    cuts = [i / tasks for i in range(1, tasks)] or [0.5]
    found = some.groupBy(F.col(key).alias("_key")).agg(
        F.percentile_approx(F.unix_micros(sequence), cuts, 10_000).alias("_cuts"), F.count(F.lit(1)).alias("_rows"))
    # A key gets spans by its share of the rows, so all keys together have about 2 for each task.
    total = changes.agg(F.count(F.lit(1)).alias("_total"))
    step = F.greatest(F.lit(1), F.floor(F.col("_total") / F.col("_rows") / 2))
    bounds = found.join(F.broadcast(total)).select("_key", F.filter(
        "_cuts", lambda _, i: (i + 1) % step == 0).alias("_bounds"))
    passed = F.size(F.filter("_bounds", lambda bound: bound <= F.unix_micros(sequence)))
    return (some.join(F.broadcast(bounds), F.col(key) == F.col("_key"))
            .withColumn(SPAN, passed).drop("_key", "_bounds"))


def _differs(a: Column, b: Column) -> Column:
    """Whether the content before (NULL when there is no row before) is another one."""
    return a.isNull() | ~a.eqNullSafe(b)


def _span_neighbours(kept: DataFrame, key: str, sequence: str) -> DataFrame:
    """Per key and span: the content before it, the start of its first version, and what follows.

    ``kept`` has ``_content`` and ``_changed``, which is unknown (NULL) for first rows of a span.
    """
    by_key = Window.partitionBy(key).orderBy(SPAN)
    edges = kept.groupBy(key, SPAN).agg(
        F.min_by(F.struct(F.col(sequence).alias("at"), "_content"), sequence).alias("_first"),
        F.max_by("_content", sequence).alias("_last"),
        F.max(F.when(F.col("_changed"), F.col(sequence))).alias("_last_start"))
    edges = edges.withColumn("_before", F.lag("_last").over(by_key))
    edges = edges.withColumn("_opens", _differs(F.col("_before"), F.col("_first._content")))
    started = F.coalesce("_last_start", F.when(F.col("_opens"), F.col("_first.at")))
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    return edges.select(
        F.col(key).alias("_key"), F.col(SPAN).alias("_edge"), F.col("_before"),
        F.last(started, ignorenulls=True).over(earlier).alias("_carried"),
        F.lead("_first.at").over(by_key).alias("_next_at"), F.lead("_opens").over(by_key).alias("_next_opens"))


# --- history ---------------------------------------------------------------------------

def scd2_history(changes: DataFrame, key: str, sequence: str = SEQUENCE,
                 tracked: Sequence[str] | None = None, frequent: Sequence = (),
                 tasks: int | None = None) -> DataFrame:
    """Build the history of a change feed.

    ``tracked`` None tracks every column (the sequence column included), so each
    distinct sequence value is a version. Otherwise only the listed columns open
    versions, and runs of rows with equal tracked values collapse into one. The changes of
    ``frequent`` keys are spread over several tasks; the result is the same.
    """
    if frequent:
        others = changes.where(~F.coalesce(F.col(key).isin(list(frequent)), F.lit(False)))
        spread = _history(time_spans(changes, key, frequent, sequence, tasks), key, sequence, tracked, spans=True)
        return _history(others, key, sequence, tracked).unionByName(spread)
    return _history(changes, key, sequence, tracked)


def _history(changes: DataFrame, key: str, sequence: str, tracked: Sequence[str] | None,
             spans: bool = False) -> DataFrame:
    group = [key, SPAN] if spans else [key]
    in_order = Window.partitionBy(*group).orderBy(F.col(sequence).asc())
    # Content that every row changes opens a version with each row.
    content = F.struct(*(tracked if tracked is not None else [sequence]))
    kept = latest_per_version(changes, group, sequence).withColumn("_content", content)
    before = F.lag("_content").over(in_order)
    if spans:
        kept = kept.withColumn("_changed", F.when(before.isNotNull(), _differs(before, F.col("_content"))))
        edges = F.broadcast(_span_neighbours(kept, key, sequence))
        kept = kept.join(edges, (F.col(key) == F.col("_key")) & (F.col(SPAN) == F.col("_edge")))
        kept = kept.withColumn("_changed", F.coalesce("_changed", _differs(F.col("_before"), F.col("_content"))))
    else:
        none = F.lit(None)
        kept = kept.withColumn("_changed", _differs(before, F.col("_content"))).withColumns(
            {"_carried": none.cast("timestamp"), "_next_at": none.cast("timestamp"),
             "_next_opens": none.cast("boolean")})
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.last(F.when(F.col("_changed"), F.col(sequence)), ignorenulls=True).over(so_far)
    history = (kept.withColumn(START, F.coalesce(started, "_carried"))
               .withColumn(END, F.coalesce(F.lead(sequence).over(in_order), "_next_at"))
               .withColumn("_ends", F.coalesce(F.lead("_changed").over(in_order), "_next_opens", F.lit(True)))
               .where("_ends"))
    return _drop_hidden(history.drop(
        "_content", "_changed", "_carried", "_next_at", "_next_opens", "_ends", "_before", "_key", "_edge", SPAN))


def silver_history(clean: DataFrame, spec: ResourceSpec, content_only: bool = False,
                   frequent: Sequence = ()) -> DataFrame:
    """History of a clean view in the silver column order."""
    tracked = spec.tracked_content if content_only else None
    history = scd2_history(clean, spec.key, SEQUENCE, tracked, frequent)
    ordered = [c for c in clean.columns if c not in HIDDEN_COLUMNS] + [START, END]
    return history.select(*ordered)


def current_versions(history: DataFrame) -> DataFrame:
    """Rows of the open version of each key."""
    return history.where(F.col(END).isNull())


def latest_deliveries(changes: DataFrame, key: str, columns: Sequence[str],
                      sequence: str = SEQUENCE) -> DataFrame:
    """``columns`` of the delivery that each key's open version comes from.

    One aggregate, which combines the deliveries of a frequent key before they are shuffled.
    """
    order = F.struct(sequence, *survivor_columns(changes))
    return (accepted_changes(changes, sequence).groupBy(key)
            .agg(F.max_by(F.struct(*columns), order).alias("_latest")).select(key, "_latest.*"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant``."""
    return history.where((F.col(START) <= instant)
                         & (F.col(END).isNull() | (instant < F.col(END))))


def with_version_at(rows: DataFrame, key: str, instant: str, history: DataFrame, history_key: str,
                    columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` valid at ``instant``; NULL when there is none.

    Rows and version starts are merged in order of time and the latest start is carried on, so no
    row meets every version of its key. Rows without a key or an instant skip the scan.
    """
    starts = history.select(F.col(history_key).alias("_key"), F.col(START).alias("_at"),
                            F.struct(*columns).alias("_version"))
    wanted = rows.select(F.col(key).alias("_key"), F.col(instant).alias("_at"),
                         F.struct("*").alias("_row"))
    datable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    so_far = (Window.partitionBy("_key").orderBy("_at", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (starts.unionByName(wanted.where(datable), allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
             .where(F.col("_row").isNotNull()))
    return (found.unionByName(wanted.where(~datable), allowMissingColumns=True)
            .select("_row.*", *[F.col("_version")[c].alias(c) for c in columns]))
