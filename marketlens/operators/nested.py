"""Nested vendor records: flat tables for every list level, and changes of their fields between two fetches."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD, POSITION, PARENT = "_record_id", "_position", "_parent_position"
LINKS = [RECORD, POSITION, PARENT]


def _flat_fields(value: Column, kind: T.StructType, prefix: str = "") -> tuple[list[Column], dict[str, tuple[Column, T.ArrayType]]]:
    """The plain fields of a struct, those of structs in it as ``parent__child``, and its lists by name."""
    plain, lists = [], {}
    for field in kind.fields:
        inner, name = value.getField(field.name), f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            deeper, more = _flat_fields(inner, field.dataType, f"{name}__")
            plain, lists = plain + deeper, lists | more
        elif isinstance(field.dataType, T.ArrayType):
            lists[name] = (inner, field.dataType)
        else:
            plain.append(inner.alias(name))
    return plain, lists


def normalize_nested(records: DataFrame, name: str, record_id: str) -> dict[str, DataFrame]:
    """Flat tables by name: ``name`` for the records, and ``parent__key`` for each list at any depth.

    Every row has ``_record_id`` (the value of the column ``record_id``, as text) and ``_position``, its place in
    each list on the way, from 0, such as "0/2"; a record's own position is "". The parent of a row is the row of
    the parent table with the same ``_record_id`` and the ``_position`` that its ``_parent_position`` names. Lists of
    plain values get the column ``value``, lists in lists are the key ``list`` of their elements. Absent and empty
    lists add no rows. The tables follow from the schema, so the plan has one pass per list level.
    """
    tables: dict[str, DataFrame] = {}

    def walk(table: str, rows: DataFrame, kind: T.StructType) -> None:
        plain, lists = _flat_fields(F.col("_value"), kind)
        tables[table] = rows.select(*LINKS, *plain)
        for key, (values, of) in lists.items():
            inside, item = of.elementType, F.col("_item")
            if not isinstance(inside, T.StructType):
                field = "list" if isinstance(inside, T.ArrayType) else "value"
                item, inside = F.struct(item.alias(field)), T.StructType([T.StructField(field, inside)])
            items = rows.select(RECORD, F.col(POSITION).alias(PARENT), F.posexplode(values).alias("_at", "_item"))
            place = F.concat_ws("/", F.nullif(F.col(PARENT), F.lit("")), F.col("_at").cast("string"))
            walk(f"{table}__{key}", items.select(RECORD, place.alias(POSITION), PARENT, item.alias("_value")), inside)

    value = F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("_value")
    key = F.col(f"`{record_id}`").cast("string").alias(RECORD)
    walk(name, records.select(key, F.lit("").alias(POSITION), F.lit(None).cast("string").alias(PARENT), value), records.schema)
    return tables


def field_values(table: DataFrame, name: str) -> DataFrame:
    """One row per value of a flat table: ``table_name, record_id, position, column_name, value`` (as text)."""
    fields = [c for c in table.columns if c not in LINKS]
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in fields))
    pairs = pairs if fields else F.array().cast("array<struct<column_name:string,value:string>>")
    found = table.select(F.lit(name).alias("table_name"), F.col(RECORD).alias("record_id"), F.col(POSITION).alias("position"), F.inline(pairs))
    return found.where("value IS NOT NULL")


# ---- changed fields --------------------------------------------------------------------------------

_KINDS = {dict: "object", list: "list", str: "string", int: "number", float: "number", bool: "boolean"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def fields_of(text: str | None) -> list[tuple[str, str]]:
    """The distinct (path, type) pairs of a JSON object; none for anything else.

    Keys are joined by "." and "[]" stands for the elements of a list. JSON null has no type.
    """
    try:
        record = json.loads(text or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return []
    if not isinstance(record, dict):
        return []
    found, open_values = set(), list(record.items())
    while open_values:
        path, value = open_values.pop()
        if value is not None:
            found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch of texts, one row per field and type: ``field, type, records``, the last summing up per field."""
    for batch in batches:
        seen: Counter = Counter()
        for text in batch["_text"]:
            before = None
            for field, kind in fields_of(text):
                # A record has a field once, whatever number of types its list elements give it.
                seen[field, kind] += field != before
                before = field
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["field", "type", "records"])


def observed_fields(records: DataFrame, column: str) -> DataFrame:
    """Per field of the JSON objects in ``column``: its types, in order, and how many records have it."""
    found = records.select(F.col(column).alias("_text")).mapInPandas(count_fields, "field string, type string, records long")
    return found.groupBy("field").agg(
        F.array_join(F.sort_array(F.collect_set("type")), ",").alias("types"), F.sum("records").alias("records")
    )


def schema_changes(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """Fields of the JSON objects in ``column``, at any depth, whose types differ between two fetches.

    ``change`` is "added", "removed" or "retyped". Texts that are no JSON object are left out.
    """
    old = observed_fields(before, column).toDF("field", "types_before", "_before")
    new = observed_fields(after, column).toDF("field", "types_after", "_after")
    change = F.when(F.col("types_before").isNull(), "added").when(F.col("types_after").isNull(), "removed").otherwise("retyped")
    return (
        old.join(new, "field", "full")
        .where(~F.col("types_before").eqNullSafe(F.col("types_after")))
        .select(
            "field", change.alias("change"), "types_before", "types_after",
            F.coalesce("_before", F.lit(0)).alias("records_before"), F.coalesce("_after", F.lit(0)).alias("records_after"),
        )
    )
