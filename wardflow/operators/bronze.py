"""Bronze: landed records conformed to the declared schema, drift rescued.

Bronze rows keep hidden lineage columns (``_file_path``, ``_position``,
``_modified_at``, ``_record``, ``_is_object``): the raw record, where and when it
landed, and whether it parsed as a JSON object. Records from crawled pages also keep
``_response_id``, the response that delivered them. Rows that are flattened at once may carry
the parsed record as ``_parsed``, so that only the values asked for are typed. History uses them to settle ties
between deliveries of one version; quality reports use them to explain rejects.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.rescue import conform_record_columns, has_rescued, object_fields, parsed_record
from wardflow.resources import DEFAULT_BASE_URL, ResourceSpec, lineage_url
from wardflow.sources.records import fetch_date_of, one_row_per_element

PARSED = "_parsed"
HAS_RESCUED = "_has_rescued"
HIDDEN_COLUMNS = ("_file_path", "_position", "_modified_at", "_record", "_is_object", "_response_id", PARSED, HAS_RESCUED)


def load_time(load_ts: _dt.datetime | str | None = None):
    """The extraction timestamp: a fixed instant when given, else the query clock."""
    if load_ts is None:
        return F.current_timestamp()
    return F.lit(str(load_ts)).cast("timestamp")


def bronze_rows(records: DataFrame, spec: ResourceSpec, base_url: str = DEFAULT_BASE_URL,
                load_ts: _dt.datetime | str | None = None, dedup: bool = True,
                keep_parsed: bool = False, flag_rescued: bool = False) -> DataFrame:
    """Conform landed records (``file_path, position, modified_at, record``) to bronze.

    Copies of one file version's element are read once when ``dedup`` is set;
    other repeats stay. No row is dropped or fails because of drift. ``keep_parsed`` adds ``_parsed``,
    which is not meant to be stored. ``flag_rescued`` adds ``_has_rescued`` for those who only ask
    whether anything was rescued: it takes a fraction of the time of ``_rescued_data``.
    """
    rows = one_row_per_element(records) if dedup else records
    response = ["response_id"] if "response_id" in records.columns else []
    staged = rows.select("file_path", "position", "modified_at", "record", *response,
                         parsed_record(F.col("record")).alias(PARSED))
    staged = staged.select("*", object_fields(F.col(PARSED)).alias("_obj"))
    staged, columns, rescued = conform_record_columns(staged, "_obj", "record", spec.schema)
    return staged.select(
        *columns,
        fetch_date_of("file_path").alias("date"),
        rescued.alias("_rescued_data"),
        load_time(load_ts).alias("extraction_timestamp"),
        F.lit(lineage_url(spec.name, base_url)).alias("api_url_or_params"),
        F.col("file_path").alias("_file_path"),
        F.col("position").alias("_position"),
        F.col("modified_at").alias("_modified_at"),
        F.col("record").alias("_record"),
        F.col("_obj").isNotNull().alias("_is_object"),
        *[F.col(c).alias("_response_id") for c in response],
        *([PARSED] if keep_parsed else []),
        *([has_rescued("_obj", spec.schema).alias(HAS_RESCUED)] if flag_rescued else []),
    )


def public_columns(df: DataFrame) -> DataFrame:
    """Drop the hidden lineage columns."""
    return df.drop(*[c for c in HIDDEN_COLUMNS if c in df.columns])
