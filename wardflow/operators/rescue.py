"""Schema-on-read with drift rescue.

Each record is parsed once into a VARIANT and conformed to a declared schema by
expressions generated from walking that schema. A value that fits its declared
JSON kind becomes a typed column; a value of the wrong kind becomes NULL, and it
is rescued together with every field the schema does not know (case-sensitive,
at any depth) into ``_rescued_data``: a JSON object from path to original
value, keys sorted, NULL when nothing was rescued.

Paths are dotted, with ``[i]`` for array elements (``name[0].use``). A record
that is not a JSON object gets NULL fields and ``{"$": <record text>}``.

Kinds that fit: object for a struct, array for an array, true/false for a
boolean, a number for a double, and any scalar for a string (numbers and
booleans as their JSON text). Absent fields and JSON nulls are NULL and are not
rescued. Everything runs as built-in expressions on executors; nothing is
decoded in Python.

A VARIANT keeps the value of a number but not its spelling: ``1.50`` would come back as
``1.5``, and a 50-digit integer as a double. Records with such numbers are therefore parsed
with each number as a text behind a mark (``with_number_text``), which is taken off where the
value is used or rescued.

The expressions are written as SQL text: a schema needs thousands of them, and handing them to
Spark one by one takes longer than evaluating them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

# An array holding one NULL entry; NULL entries are removed at the end.
NO_ENTRIES = "array(cast(NULL AS struct<k:string,v:variant>))"

# Two private characters in front of a number that is kept as text.
NUMBER_MARK = "\ue000\ue001"
# Numbers in JSON text that a VARIANT would spell anew: many digits, exponents, closing zeros, -0.
RESPELLED = (r"[:\[,]\s*(?:-?(?:\d{16,}[\d.]*|\d+\.\d*0|\d+\.\d{15,}|\d[\d.]*[eE][-+]?\d+)|-0)"
             r"\s*[,\]}]")
# Whatever comes before the next number outside strings, and that number.
NEXT_NUMBER = (r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])")


TASK = "_task"

# A VARIANT with its kind and, for strings, its text.
BOUND_SCALAR = ("struct({0} AS x, schema_of_variant({0}) AS kind, "
                "CASE WHEN schema_of_variant({0}) = 'STRING' THEN variant_get({0}, '$', 'string') END AS text)")


def with_number_text(record: Column) -> Column:
    """JSON text whose numbers are marked strings, if it has numbers that parsing would respell.

    Text that is not JSON stays so: a number is marked only where one may stand.
    """
    return F.when(record.rlike(RESPELLED), F.regexp_replace(
        record, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')).otherwise(record)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Walk:
    """Writes the expressions of one schema; every lambda gets a variable name of its own."""

    def __init__(self):
        self._numbers = count()

    def let(self, value: str, body: Callable[[str], str]) -> str:
        """Evaluate ``value`` once and pass it to ``body``.

        Higher-order functions are evaluated without common-subexpression
        elimination, so binding a value that the body uses several times keeps the
        cost of conforming a record linear in its size. ``reduce`` hands the result on
        as it is, where ``transform`` would copy it at every level of the schema.
        """
        x = f"x{next(self._numbers)}"
        return f"reduce(array(), {value}, (same, e) -> same, {x} -> {body(x)})"

    def unknown(self, obj: str, schema: StructType, path: str | None) -> str:
        """Entries of the fields of ``obj`` that the schema does not know."""
        known = ", ".join(_quoted(f.name) for f in schema.fields)
        key = "e.key" if path is None else f"concat({path}, '.', e.key)"
        return (f"coalesce(transform(map_entries(map_filter({obj}, (name, v) -> name NOT IN ({known}))), "
                f"e -> struct({key} AS k, e.value AS v)), {NO_ENTRIES})")

    def rescued(self, found: str, schema: StructType, first: Sequence[str]) -> str:
        """The entries ``first`` and those of the nodes of a schema's fields, as one array.

        ``found`` is a pattern for the node of field ``i``. The single entries of scalars share an
        array, since joining arrays costs more for each of them than filling one.
        """
        nodes = [(found.format(i=i, name=f.name), isinstance(f.dataType, (StructType, ArrayType)))
                 for i, f in enumerate(schema.fields)]
        single = ", ".join(f"{node}.r" for node, nested in nodes if not nested)
        parts = [*first, *([f"array({single})"] if single else []), *(f"{node}.r" for node, nested in nodes if nested)]
        return f"flatten(array({', '.join(parts)}))"

    def node(self, value: str, dtype: DataType, path: str) -> str:
        """``struct<t, r>`` of a VARIANT: the value as ``dtype``, and the entries rescued from it.

        ``r`` is an array for objects and arrays, and a single entry or NULL for scalars.
        """
        if isinstance(dtype, StructType):
            return self.let(value, lambda x: self.let(
                f"try_variant_get({x}, '$', 'map<string,variant>')", lambda obj: self._object(x, obj, dtype, path)))
        if isinstance(dtype, ArrayType):
            return self.let(value, lambda x: self._array(x, dtype, path))
        return self.let(value, lambda x: self.let(
            BOUND_SCALAR.format(x), lambda n: self.scalar(n, dtype, path)))

    def _object(self, x: str, obj: str, schema: StructType, path: str) -> str:
        children = ", ".join(
            f"{self.node(f'{obj}[{_quoted(f.name)}]', f.dataType, f'concat({path}, {_quoted("." + f.name)})')} "
            f"AS `{f.name}`" for f in schema.fields)

        def combine(c: str) -> str:
            typed = ", ".join(f"{c}.`{f.name}`.t AS `{f.name}`" for f in schema.fields)
            first = [f"array({self._misfit(x, f'{obj} IS NULL', path)})", self.unknown(obj, schema, path)]
            return (f"struct(CASE WHEN {obj} IS NOT NULL THEN struct({typed}) END AS t, "
                    f"{self.rescued(c + '.`{name}`', schema, first)} AS r)")

        return self.let(f"struct({children})", combine)

    def _array(self, x: str, dtype: ArrayType, path: str) -> str:
        elements, e, i = f"try_variant_get({x}, '$', 'array<variant>')", f"e{next(self._numbers)}", f"i{next(self._numbers)}"
        child = self.node(e, dtype.elementType, f"concat({path}, '[', cast({i} AS string), ']')")
        nested = isinstance(dtype.elementType, (StructType, ArrayType))

        def combine(found: str) -> str:
            inner = f"transform({found}, c -> c.r)"
            return (f"struct(transform({found}, c -> c.t) AS t, coalesce({f'flatten({inner})' if nested else inner}, "
                    f"array({self._misfit(x, f'{elements} IS NULL', path)})) AS r)")

        return self.let(f"transform({elements}, ({e}, {i}) -> {child})", combine)

    def _misfit(self, x: str, wrong: str, path: str) -> str:
        """An entry for a value other than null that is ``wrong``, else NULL."""
        return (f"CASE WHEN {x} IS NOT NULL AND NOT is_variant_null({x}) AND {wrong} "
                f"THEN struct({path} AS k, {x} AS v) END")

    def scalar(self, node: str, dtype: DataType, path: str) -> str:
        """``struct<t, r>`` of a value bound by ``BOUND_SCALAR``."""
        x, kind, text = f"{node}.x", f"{node}.kind", f"{node}.text"
        # Kinds that schema_of_variant reports for JSON numbers.
        is_number = f"({kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR {kind} LIKE 'DECIMAL%')"
        is_marked = f"coalesce(startswith({text}, '{NUMBER_MARK}'), false)"
        number = f"substring({text}, {len(NUMBER_MARK) + 1})"
        if isinstance(dtype, StringType):
            typed = (f"CASE WHEN {is_marked} THEN {number} WHEN {kind} = 'STRING' THEN {text} "
                     f"WHEN {is_number} OR {kind} = 'BOOLEAN' THEN to_json({x}) END")
            wrong = f"({kind} LIKE 'OBJECT%' OR {kind} LIKE 'ARRAY%')"
        elif isinstance(dtype, BooleanType):
            typed = f"CASE WHEN {kind} = 'BOOLEAN' THEN variant_get({x}, '$', 'boolean') END"
            wrong = f"{kind} != 'BOOLEAN'"
        elif isinstance(dtype, (DoubleType, LongType)):
            name = dtype.simpleString()
            fits = is_number if isinstance(dtype, DoubleType) else f"{kind} = 'BIGINT'"
            typed = (f"CASE WHEN {fits} THEN variant_get({x}, '$', '{name}') "
                     f"WHEN {is_marked} THEN try_cast({number} AS {name}) END")
            wrong = f"NOT {fits} AND NOT ({is_marked} AND try_cast({number} AS {name}) IS NOT NULL)"
        else:
            raise TypeError(f"unsupported declared type {dtype}")
        return f"struct({typed} AS t, {self._misfit(x, wrong, path)} AS r)"


@cache
def _node_text(value: str, dtype: DataType, path: str) -> str:
    return _Walk().node(value, dtype, _quoted(path))


def conform_node(value: str, dtype: DataType, path: str) -> Column:
    """Conform one VARIANT, named by a column or SQL expression, to ``dtype``.

    Returns ``struct<t: dtype, r: array<struct<k, v>>>``: the typed value and the
    rescued entries (which may hold NULL elements), their paths beginning with ``path``.
    For a scalar ``dtype``, ``r`` is one entry or NULL.
    """
    return F.expr(_node_text(value, dtype, path))


# Sorted JSON object of the non-NULL entries, or NULL when there are none. A literal field name such
# as "a.b" can equal the path of a field b inside a. Their values then share the path as an array,
# in the order in which they were found.
RESCUED_JSON = f"""get(transform(array(array_sort(filter({{entries}}, e -> e IS NOT NULL),
    (a, b) -> CASE WHEN a.k < b.k THEN -1 WHEN a.k > b.k THEN 1 ELSE 0 END)), entries -> CASE
  WHEN size(entries) = 0 THEN NULL
  WHEN size(array_distinct(transform(entries, e -> e.k))) = size(entries) THEN to_json(map_from_entries(entries))
  ELSE concat('{{{{', array_join(transform(array_distinct(transform(entries, e -> e.k)), path -> concat(
    substring(to_json(map(path, 0)), 2, length(to_json(map(path, 0))) - 3),
    get(transform(array(transform(filter(entries, e -> e.k = path), e -> to_json(e.v))), own ->
      CASE WHEN size(own) = 1 THEN own[0] ELSE concat('[', array_join(own, ','), ']') END), 0))), ','), '}}}}')
  END), 0)"""


def conform_record_columns(df: DataFrame, obj_col: str, record_col: str, schema: StructType
                           ) -> tuple[DataFrame, list[Column], Column]:
    """Typed top-level columns and ``_rescued_data`` for a parsed record.

    ``obj_col`` names a ``map<string,variant>`` column (NULL when the record is not
    a JSON object); ``record_col`` names the original text. Each top-level field
    is conformed in its own column of an intermediate projection, and the
    returned expressions only split those columns, so nothing runs twice.
    """
    staged = df.select("*", *[conform_node(f"{obj_col}[{_quoted(f.name)}]", f.dataType, f.name).alias(f"_n_{i}")
                              for i, f in enumerate(schema.fields)])
    columns = [F.expr(f"cast(_n_{i}.t AS {f.dataType.simpleString()})").alias(f.name)
               for i, f in enumerate(schema.fields)]
    walk = _Walk()
    rescued = RESCUED_JSON.format(entries=walk.rescued("_n_{i}", schema, [walk.unknown(obj_col, schema, None)]))
    return staged, columns, F.expr(f"""CASE WHEN {obj_col} IS NULL THEN to_json(map('$', {record_col}))
        ELSE get(transform(array({rescued}), json -> CASE WHEN contains(json, '{NUMBER_MARK}')
            THEN regexp_replace(json, '"{NUMBER_MARK}([^"]*)"', '$1') ELSE json END), 0) END""")


def has_rescued(obj_col: str, schema: StructType) -> Column:
    """Whether ``_rescued_data`` of ``conform_record_columns`` is not NULL.

    One unknown or misfit value settles it, so fields are walked only until one is found.
    """
    known = ", ".join(_quoted(f.name) for f in schema.fields)
    found = [f"{obj_col} IS NULL", f"exists(map_keys({obj_col}), name -> name NOT IN ({known}))"]
    for f in schema.fields:
        rescued = f"{_node_text(f'{obj_col}[{_quoted(f.name)}]', f.dataType, f.name)}.r"
        nested = isinstance(f.dataType, (StructType, ArrayType))
        found.append(f"coalesce(exists({rescued}, e -> e IS NOT NULL), false)" if nested else f"{rescued} IS NOT NULL")
    return F.expr(" OR ".join(found))


def parsed_record(record: Column) -> Column:
    """The VARIANT of a JSON text; NULL for text that is not JSON.

    Its numbers may be marked texts, which ``conform_node`` and ``scalars_at`` understand.
    """
    return F.try_parse_json(with_number_text(record))


def object_fields(parsed: Column) -> Column:
    """``map<string,variant>`` of a parsed JSON object; NULL for anything else."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def parse_object(record: Column) -> Column:
    """``map<string,variant>`` of a JSON object text; NULL for anything else."""
    return object_fields(parsed_record(record))


def scalars_at(df: DataFrame, parsed_col: str, paths: Sequence[tuple[str, DataType]]
               ) -> tuple[DataFrame, list[Column]]:
    """The values at ``paths`` of a ``parsed_record``, each as ``conform_node`` would type it.

    Looking a path up costs a fraction of conforming the fields around it. As with
    ``conform_record_columns``, the columns belong to the frame that is returned.
    """
    found = df.select("*", *[F.try_variant_get(parsed_col, f"$.{path}", "variant").alias(f"_v_{i}")
                             for i, (path, _) in enumerate(paths)])
    # Filters on the values would be moved below the parsing, and parse each record once more for every
    # value they name. They stay above columns that are not deterministic, such as the task's number.
    bound = found.select("*", F.spark_partition_id().alias(TASK),
                         *[F.expr(BOUND_SCALAR.format(f"_v_{i}")).alias(f"_s_{i}") for i in range(len(paths))])
    return bound.where(F.col(TASK) >= 0), [
        F.expr(_Walk().scalar(f"_s_{i}", dtype, _quoted(path))).getField("t")
        for i, (path, dtype) in enumerate(paths)]
