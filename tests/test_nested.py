"""Flat tables and field changes of nested records. The records are made up."""

from __future__ import annotations

import json

import pandas as pd

from marketlens.operators import nested
from marketlens.session import fresh_workspace

RECORDS = [
    {"id": 7, "a.b": {"c": "x"}, "items": [{"n": 1, "tags": ["p", None]}, {"n": 2, "tags": []}], "grid": [[1, 2], [3]]},
    {"id": 8, "a.b": None, "items": None, "grid": []},
]


def test_every_list_becomes_a_table_that_joins_back_to_its_parent(spark):
    folder = fresh_workspace(spark, "nested-test")
    spark.createDataFrame([(json.dumps(r),) for r in RECORDS], "value string").write.text(folder)
    df = spark.read.json(folder)
    tables = nested.normalize_nested(df, "r", "id")
    assert sorted(tables) == ["r", "r__grid", "r__grid__list", "r__items", "r__items__tags"]
    for name, table in tables.items():
        parent = name.rpartition("__")[0]
        if parent:
            up = tables[parent].select("_record_id", tables[parent]["_position"].alias("_parent_position"))
            assert table.join(up, ["_record_id", "_parent_position"]).count() == table.count() > 0
    values = {(r.position, r.column_name, r.value) for n, t in tables.items() for r in nested.field_values(t, n).collect() if r.record_id == "7"}
    assert values == {
        ("", "id", "7"), ("", "a.b__c", "x"), ("0", "n", "1"), ("1", "n", "2"), ("0/0", "value", "p"),
        ("0/0", "value", "1"), ("0/1", "value", "2"), ("1/0", "value", "3"),
    }


def test_added_removed_and_retyped_fields(spark):
    before = ['{"a": 1, "gone": {"x": true}, "l": [{"k": 1}, {"k": "s"}]}', '{"a": null, "A": 1}', "[1]", "{broken", None]
    after = ['{"a": "1", "l": [{"k": "s"}, {"k": 2, "new": 1.5}], "A": 2}', '{"l": []}']
    first, second = (spark.createDataFrame([(x,) for x in texts], "payload string") for texts in (before, after))
    found = {tuple(r) for r in nested.schema_changes(first, second, "payload").collect()}
    assert found == {
        ("a", "retyped", "number", "string", 1, 1),
        ("gone", "removed", "object", None, 1, 0),
        ("gone.x", "removed", "boolean", None, 1, 0),
        ("l[].new", "added", None, "number", 0, 1),
    }
    assert nested.schema_changes(first, first, "payload").count() == 0


def test_fields_are_counted_within_a_batch():
    texts = pd.DataFrame({"_text": ['{"l": [1, "s"]}'] * 1000})
    (counts,) = nested.count_fields([texts])
    assert {tuple(r) for r in counts.itertuples(index=False)} == {("l", "list", 1000), ("l[]", "number", 1000), ("l[]", "string", 0)}
