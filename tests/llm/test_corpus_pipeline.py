"""Each stage of the corpus preparation on odd rows, an empty table and planted cases. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _dropped string, digest string"
QUESTION = "how many warm rolls does a baker with nine trays sell before noon on a rainy market day"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(900)], k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Documents with copies, a near copy, a quoted question, rude texts and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(1, 31)}
    texts |= {40: texts[1].replace(" ", "  "), 41: texts[2] + " end", 42: f"{prose(42)} {QUESTION} {prose(43)}"}
    texts |= {i: f"{prose(i, 30)} you grobnik {prose(i + 100, 5)} grobnik" for i in range(50, 80)}
    rows = [*texts.items(), (90, None), (91, ""), (92, " \n"), (93, "z " * 40_000), (None, "without an id")]
    spark.createDataFrame([(i, text, "s", None, "d") for i, text in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 50)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_takes_an_empty_table(spark, tables, name, stage):
    empty = spark.createDataFrame([], SCHEMA)
    assert stage(spark, empty, tables).count() == 0


def test_stages_drop_what_they_are_for_and_nothing_else(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        gone[name] = {r.doc_id for r in docs.select("doc_id").collect()} - left
    assert gone == {
        "toxicity": set(range(50, 80)),
        "exact_dedup": {1, 91, 90},  # of equal texts the longest stays
        "ngram_jaccard_join": {40, 41},
        "benchmark_decontamination": {42},
    }


def test_the_whole_run_encodes_what_is_left(spark, tables):
    encoded = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == {*range(2, 31), 40, 92, 93, None}
