"""Clean views: one typed, flat row per bronze row with an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from wardflow.functions.scalars import nested_field, typed_value
from wardflow.operators.bronze import HAS_RESCUED, HIDDEN_COLUMNS, PARSED
from wardflow.operators.rescue import scalars_at
from wardflow.resources import LINEAGE_COLUMNS, ResourceSpec


def flatten(bronze: DataFrame, spec: ResourceSpec, keep_hidden: bool = True) -> DataFrame:
    """Flatten bronze rows to the type's columns and drop rows with a NULL id.

    Only element 0 of an array counts; an empty string id stays. Instants are
    converted to UTC, text is kept exactly as delivered, and the lineage columns
    pass through. Values come from the parsed record where the rows still carry it.
    """
    if PARSED in bronze.columns:
        kinds = {"boolean": BooleanType(), "double": DoubleType()}
        bronze, values = scalars_at(bronze, PARSED, [(path, kinds.get(kind, StringType()))
                                                     for _, path, kind in spec.columns])
    else:
        values = [nested_field(None, path) for _, path, _ in spec.columns]
    columns = [typed_value(value, kind).alias(name) for value, (name, _, kind) in zip(values, spec.columns)]
    hidden = [c for c in HIDDEN_COLUMNS if keep_hidden and c in bronze.columns and c not in (PARSED, HAS_RESCUED)]
    flat = bronze.select(*columns, *LINEAGE_COLUMNS, *hidden)
    return flat.where(F.col(spec.key).isNotNull())
