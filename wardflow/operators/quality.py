"""Landing-quality reports: rejects, drift, file versions, repeats and lateness.

Each function takes one resource type's frames and returns rows tagged with
``resource_type``; the jobs union the four types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.scalars import parse_instant
from wardflow.operators.bronze import HAS_RESCUED
from wardflow.sources.records import ELEMENT_KEY, fetch_date_of


def identities(bronze: DataFrame, with_rescued: bool = False) -> DataFrame:
    """Bronze rows reduced to what identifies a version.

    ``id`` and ``updated_at`` are read as the clean view and history read them.
    Only the bronze expressions a report selects survive column pruning, so
    leaving out ``_rescued_data`` skips the rescue walk over the whole record.
    """
    columns = [F.col("_file_path").alias("file_path"), F.col("_position").alias("position"),
               F.col("_modified_at").alias("modified_at"), F.col("_record").alias("record"),
               F.col("_is_object").alias("is_object"), "id",
               parse_instant(F.col("meta.lastUpdated")).alias("updated_at"), "date"]
    if with_rescued:
        columns.append("_rescued_data")
    return bronze.select(*columns)


def rejected_records(bronze: DataFrame, resource_type: str) -> DataFrame:
    """Rows that cannot enter history, each with its reason."""
    ids = identities(bronze)
    reason = (F.when(~F.col("is_object"), "not_json")
              .when(F.col("id").isNull(), "missing_id")
              .when(F.col("updated_at").isNull(), "missing_updated_at"))
    return (ids.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(resource_type).alias("resource_type"), "file_path", "position",
                    "modified_at", "reason", "record"))


def rescued_paths(bronze: DataFrame, resource_type: str) -> DataFrame:
    """Per rescued path (array indexes as ``[]``): rows, resources and landing span."""
    keys = F.map_keys(F.from_json("_rescued_data", "map<string,string>"))
    paths = F.array_distinct(F.transform(keys, lambda k: F.regexp_replace(k, r"\[\d+\]", "[]")))
    exploded = (bronze.where(F.col("_rescued_data").isNotNull())
                .select("id", F.col("_modified_at").alias("modified_at"),
                        F.explode(paths).alias("path")))
    return exploded.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("resources"),
        F.min("modified_at").alias("first_landed"),
        F.max("modified_at").alias("last_landed"),
    ).select(F.lit(resource_type).alias("resource_type"), "path", "rows", "resources",
             "first_landed", "last_landed")


def file_versions(records: DataFrame, resource_type: str) -> DataFrame:
    """Every landed file version with its size and place among the path's versions."""
    versions = records.groupBy("file_path", "modified_at").agg(
        F.countDistinct("position").cast("int").alias("records"))
    by_path = Window.partitionBy("file_path").orderBy("modified_at")
    return versions.select(
        F.lit(resource_type).alias("resource_type"), "file_path", "modified_at",
        fetch_date_of("file_path").alias("fetch_date"), "records",
        F.row_number().over(by_path).cast("int").alias("version_no"),
        F.lead("modified_at").over(by_path).isNull().alias("is_latest"),
    ).withColumn("days_after_fetch",
                 F.datediff(F.to_date("modified_at"), F.col("fetch_date")).cast("int"))


def delivery_counts(raw_bronze: DataFrame, resource_type: str) -> DataFrame:
    """Landed rows, exact repeats, versions, repeat deliveries and conflicts per fetch day.

    ``raw_bronze`` is bronze built without collapsing copies, so every landed row
    is counted once in ``landed_rows``.
    """
    ids = identities(raw_bronze)
    landed = ids.groupBy("date").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.countDistinct(*ELEMENT_KEY).alias("_elements"))
    elements = ids.dropDuplicates(["date", *ELEMENT_KEY])
    per_version = (elements.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
                   .groupBy("date", "id", "updated_at")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.countDistinct(F.md5("record")).alias("_texts")))
    versions = per_version.groupBy("date").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_deliveries"),
        F.count_if(F.col("_texts") > 1).alias("conflicting_versions"))
    return (landed.join(versions, "date", "left")
            .select(F.lit(resource_type).alias("resource_type"),
                    F.col("date").alias("fetch_date"),
                    F.col("landed_rows").cast("bigint"),
                    (F.col("landed_rows") - F.col("_elements")).cast("bigint").alias("exact_repeats"),
                    F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                    F.coalesce("repeated_deliveries", F.lit(0)).cast("bigint")
                    .alias("repeated_deliveries"),
                    F.coalesce("conflicting_versions", F.lit(0)).cast("bigint")
                    .alias("conflicting_versions")))


def late_versions(bronze: DataFrame, resource_type: str) -> DataFrame:
    """Versions that arrived after a newer version of the same id, by whole days late."""
    ids = identities(bronze).where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    arrivals = ids.groupBy("id", "updated_at").agg(F.min("modified_at").alias("arrival"))
    newer_first = (Window.partitionBy("id").orderBy(F.col("updated_at").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    earliest_newer = F.min("arrival").over(newer_first)
    late = (arrivals.withColumn("_newer", earliest_newer)
            .where(F.col("_newer") < F.col("arrival"))
            .withColumn("days_late", F.floor(
                (F.unix_micros("arrival") - F.unix_micros("_newer")) / F.lit(86_400_000_000))
                .cast("int")))
    return late.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("late_versions"), F.countDistinct("id").alias("ids")
    ).select(F.lit(resource_type).alias("resource_type"), "days_late", "late_versions", "ids")


def conflicting(raw_bronze: DataFrame, resource_type: str) -> DataFrame:
    """Versions delivered with more than one content (compared as parsed JSON)."""
    ids = identities(raw_bronze).where(
        F.col("is_object") & F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    content = F.to_json(F.try_parse_json("record"))
    grouped = ids.withColumn("_content", content).groupBy("id", "updated_at").agg(
        F.countDistinct("_content").cast("int").alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.max_by("record", F.struct("modified_at", "record")).alias("kept_record"))
    return grouped.where(F.col("variants") > 1).select(
        F.lit(resource_type).alias("resource_type"), "id", "updated_at", "variants", "rows",
        "kept_record")


def stage_counts(records: DataFrame, bronze: DataFrame, resource_type: str) -> DataFrame:
    """Row counts at each stage of one type, reconciled by construction.

    bronze_rows = clean_rows + not_json + missing_id and
    history_rows = clean_rows - missing_updated_at - duplicates_removed.
    """
    rescued = F.col(HAS_RESCUED) if HAS_RESCUED in bronze.columns else F.col("_rescued_data").isNotNull()
    # One row per version, and for the rows that are none, so that records are parsed only once.
    versions = bronze.select(
        "id", parse_instant(F.col("meta.lastUpdated")).alias("updated_at"), F.col("_is_object").alias("is_object"),
        rescued.alias("_rescued")).groupBy("id", "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(~F.col("is_object")).alias("_not_json"),
        F.count_if("_rescued").alias("_rescued"))
    tag = F.lit(resource_type).alias("resource_type")
    clean = F.col("id").isNotNull()
    usable = clean & F.col("updated_at").isNotNull()
    totals = versions.groupBy(tag).agg(
        F.sum("_rows").alias("bronze_rows"),
        F.sum("_not_json").alias("not_json"),
        F.sum(F.when(~clean, F.col("_rows") - F.col("_not_json"))).alias("missing_id"),
        F.sum(F.when(clean & ~usable, F.col("_rows"))).alias("missing_updated_at"),
        F.sum("_rescued").alias("rescued_rows"),
        F.sum(F.when(clean, F.col("_rows"))).alias("clean_rows"),
        F.sum(F.when(usable, F.col("_rows"))).alias("_usable"),
        F.count_if(usable).alias("history_rows"),
        F.countDistinct(F.when(usable, F.col("id"))).alias("current_rows"))
    landed = records.groupBy(tag).agg(F.count(F.lit(1)).alias("landed_rows"))
    return (landed.join(totals, "resource_type", "left")
            .fillna(0)
            .select("resource_type",
                    *[F.col(c).cast("bigint") for c in (
                        "landed_rows", "bronze_rows", "not_json", "missing_id",
                        "missing_updated_at", "rescued_rows", "clean_rows")],
                    (F.col("_usable") - F.col("history_rows")).cast("bigint").alias("duplicates_removed"),
                    F.col("history_rows").cast("bigint"), F.col("current_rows").cast("bigint")))


# --- schema inference -----------------------------------------------------------

_NAME = re.compile(r"`((?:[^`]|``)*)`|([^:<>,\s`]+)")


def _parse_type(text: str, i: int = 0):
    """Parse a variant schema string into nested tuples; returns (node, next index)."""
    if text.startswith("OBJECT<", i):
        i += len("OBJECT<")
        fields = []
        while text[i] != ">":
            match = _NAME.match(text, i)
            name = match.group(1).replace("``", "`") if match.group(1) is not None else match.group(2)
            i = match.end()
            assert text[i] == ":", text[i:i + 20]
            i += 1
            while text[i] == " ":
                i += 1
            node, i = _parse_type(text, i)
            fields.append((name, node))
            if text[i] == ",":
                i += 1
                while text[i] == " ":
                    i += 1
        return ("object", fields), i + 1
    if text.startswith("ARRAY<", i):
        node, i = _parse_type(text, i + len("ARRAY<"))
        return ("array", node), i + 1
    match = re.compile(r"[A-Z]+(\(\d+,\s*\d+\))?").match(text, i)
    return ("scalar", match.group(0)), match.end()


def _scalar_kind(name: str) -> str:
    if name in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if name.startswith("DECIMAL"):
        scale = int(re.findall(r"\d+", name)[1])
        return "double" if scale > 0 else "bigint"
    if name in ("DOUBLE", "FLOAT"):
        return "double"
    if name == "BOOLEAN":
        return "boolean"
    return "string"  # STRING, VOID (only nulls seen) and VARIANT (conflicting kinds)


def _kind_name(node) -> str:
    tag, body = node
    if tag == "object":
        return "struct"
    if tag == "array":
        return f"array<{_kind_name(body)}>"
    return _scalar_kind(body)


def schema_node(schema_text: str):
    """A merged variant schema as nested ``(tag, body)`` pairs."""
    return _parse_type(schema_text.strip())[0]


def merge_nodes(a, b):
    """The schema of all records behind two schemas; None stands for no records."""
    if a is None or list(a) == ["scalar", "VOID"]:
        return b
    if b is None or list(b) == ["scalar", "VOID"]:
        return a
    if a[0] == b[0] == "object":
        fields = dict(a[1])
        for name, node in b[1]:
            fields[name] = merge_nodes(fields.get(name), node)
        return "object", list(fields.items())
    if a[0] == b[0] == "array":
        return "array", merge_nodes(a[1], b[1])
    if a[0] == b[0] == "scalar" and "VARIANT" not in (a[1], b[1]):
        kinds = {_scalar_kind(a[1]), _scalar_kind(b[1])}
        if len(kinds) == 1:
            return a
        if kinds == {"bigint", "double"}:
            return "scalar", "DOUBLE"
    return "scalar", "VARIANT"


def schema_paths(schema_text: str) -> list[tuple[str, str]]:
    """Flatten a merged variant schema into ``(path, data_type)`` rows."""
    return node_paths(schema_node(schema_text))


def node_paths(root) -> list[tuple[str, str]]:
    """The ``(path, data_type)`` rows of a parsed schema; none for None.

    Arrays add ``[]`` after their name for element paths; conflicts are already
    merged to VARIANT and show as ``string`` with no deeper paths.
    """
    rows: list[tuple[str, str]] = []

    def walk(node, path: str) -> None:
        tag, body = node
        if tag == "object":
            for name, child in body:
                child_path = f"{path}.{name}" if path else name
                rows.append((child_path, _kind_name(child)))
                walk(child, child_path)
        elif tag == "array":
            walk(body, path + "[]")

    if root and root[0] == "object":
        walk(root, "")
    return rows


HINTED_PATHS = (
    ("valueQuantity", "struct"),
    ("valueQuantity.value", "double"),
    ("component", "array<struct>"),
    ("component[].valueQuantity", "struct"),
    ("component[].valueQuantity.value", "double"),
)


def merged_schema(records: DataFrame) -> DataFrame:
    """One-row frame with the merged schema of every record that is a JSON object."""
    parsed = records.select(F.try_parse_json("record").alias("_v"))
    objects = parsed.where(F.try_variant_get("_v", "$", "map<string,variant>").isNotNull())
    return objects.agg(F.schema_of_variant_agg("_v").alias("schema"))


def apply_hints(paths: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Force the hinted paths' types, adding them when never seen."""
    found = dict(paths)
    for path, kind in HINTED_PATHS:
        found[path] = kind
    return sorted(found.items())
