"""Column functions shared by every stage. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as delivered: a year, a month, a date, or a date-time with
# optional seconds, fraction and offset.
INSTANT_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?)?)?)?$"
)
# Dates as delivered: a year, a month or a full date.
DATE_PATTERN = r"^\d{4}(-\d{2}(-\d{2})?)?$"

_SEGMENT = re.compile(r"^([^\[\]]+)((?:\[\d+\])*)$")


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_field(root: Column | str | None, path: str) -> Column:
    """Follow a path such as ``name[0].given[0]`` through structs and arrays.

    With ``root`` None the first step names a column. Array steps take the given
    element with ``get``, so an absent or empty array yields NULL instead of
    failing; a NULL parent yields NULL.
    """
    node = None if root is None else col_or_name(root)
    for segment in path.split("."):
        match = _SEGMENT.match(segment)
        if not match:
            raise ValueError(f"bad path segment {segment!r} in {path!r}")
        name = match.group(1)
        node = F.col(name) if node is None else node.getField(name)
        for index in re.findall(r"\[(\d+)\]", match.group(2)):
            node = F.get(node, int(index))
    return node


def parse_instant(c: Column | str) -> Column:
    """Read an ISO-8601 text as a UTC timestamp.

    Offsets convert to UTC, no offset means UTC, a bare date is midnight and
    ``yyyy`` / ``yyyy-MM`` is the first instant of that period; any other text
    gives NULL. Relies on the session zone being UTC.
    """
    c = col_or_name(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """Read ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` as a date (first day of the period)."""
    c = col_or_name(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def typed_value(c: Column | str, kind: str) -> Column:
    """Cast a delivered text or value to one of the flat column kinds."""
    c = col_or_name(c)
    if kind == "string":
        return c.cast("string")
    if kind == "timestamp":
        return parse_instant(c)
    if kind == "date":
        return parse_date(c)
    if kind == "boolean":
        return c.try_cast("boolean")
    if kind == "double":
        return c.try_cast("double")
    raise ValueError(f"unknown kind {kind}")


def reference_id(c: Column | str) -> Column:
    """The second ``/``-separated token of a reference string.

    ``Patient/7`` and ``Group/7/_history/2`` give ``7``; an absolute URL or
    ``Patient/`` gives ``''``; a string without ``/`` or NULL gives NULL.
    The type prefix is deliberately not checked.
    """
    return F.get(F.split(col_or_name(c), "/"), 1)


def usable_id(c: Column) -> Column:
    """NULL for ids that cannot match anything meaningful (NULL or empty)."""
    return F.when(c != "", c)


def length_of_stay_days(admission: Column | str, discharge: Column | str) -> Column:
    """Calendar days between the UTC dates of admission and discharge.

    23:50 to 00:10 the next day is 1; an open stay is NULL; negatives are kept.
    """
    return F.datediff(F.to_date(col_or_name(discharge)),
                      F.to_date(col_or_name(admission))).cast("int")


def age_years(birth_date: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Whole days from birth to ``as_of`` divided by 365.25, as a double."""
    if isinstance(as_of, (str, _dt.date)):
        as_of = F.lit(str(as_of)).cast("date")
    return (F.datediff(as_of, col_or_name(birth_date)).cast("double") / F.lit(365.25))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating NULL as a value of its own."""
    return ~a.eqNullSafe(b)
