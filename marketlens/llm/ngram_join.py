"""Near duplicates by an exact Jaccard join over word n-grams, partitioned vertically.

The global order of n-gram hashes is cut into fragments. The first one alone shows which documents can't
have a partner: a document with more n-grams of its own than two similar sets may differ in is done. For
the others, candidate pairs come from their rarest shared n-grams, the overlap of a pair is counted in each
fragment separately, and the partial counts are summed.

Equal sets are joined as one. Large groups of similar texts are first linked through a few partners per
text; only texts that may still have a partner outside their group are compared further, with all of them.
Before a pair's sets are read, a small sketch of each gives a lower bound of how much they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, rolling_hashes, stored, text_or_empty
from marketlens.llm.components import components

WORDS = 5
PERCENT = 80
FRAGMENTS = 4
_ROUNDS = 1  # rounds with a few partners per text before all remaining pairs are compared
_SKETCH = 16  # 64-bit words of a sketch
_SALTS = 64  # parts that the documents of one group are dealt over


def shingles(text: str) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of five words; a shorter text is one run."""
    words = text.encode("utf-8", "replace").lower().split()  # on bytes: ASCII case and white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(rolling_hashes(hashes, min(WORDS, len(words))))


def sketch(grams: np.ndarray) -> np.ndarray:
    """A bitmap in which each n-gram flips one bit: two sets differ in at least as many n-grams as bits."""
    bits = np.bincount((grams % np.uint64(_SKETCH * 64)).astype(int), minlength=_SKETCH * 64) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _may_differ(n: str) -> str:
    """How many n-grams of a set of ``n`` may be missing from a partner."""
    return f"floor({n} * {100 - PERCENT} / 100)"


def _sets(docs: DataFrame) -> DataFrame:
    """Per document its set's size and hash, and the part of the set in the first fragment."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            first = np.uint64(2**64 // FRAGMENTS)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n": [len(s) for s in found],
                "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in found],
                "first": [s[: np.searchsorted(s, first)].astype(np.int64) for s in found],
            })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInPandas(read, "doc_id long, n long, set_id long, first array<long>")


def _fragments(docs: DataFrame) -> DataFrame:
    """Rows (set_id, n, fragment, grams) of the whole sets; the first fragment's row has the set's sketch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        borders = np.array([2**64 // FRAGMENTS * i for i in range(1, FRAGMENTS)], np.uint64)
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame({
                "set_id": np.repeat(batch["set_id"].to_numpy(), FRAGMENTS),
                "n": np.repeat([len(s) for s in found], FRAGMENTS),
                "fragment": np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(found)),
                "grams": [part.astype(np.int64) for s in found for part in np.split(s, np.searchsorted(s, borders))],
                "sketch": [sketch(s) if i == 0 else None for s in found for i in range(FRAGMENTS)],
            })

    return docs.mapInPandas(cut, "set_id long, n long, fragment int, grams array<long>, sketch array<long>")


def _may_have_partner(sets: DataFrame) -> DataFrame:
    """The sets that the first fragment doesn't rule out, each with the smallest document that has it."""
    owners = sets.select("set_id", F.explode("first").alias("gram")).groupBy("gram")
    alone = (
        owners.agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
        .where("set_id = other")
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    distinct = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    return distinct.join(alone, "set_id", "left").where(f"coalesce(alone, 0) <= {_may_differ('n')}").select("doc_id", "set_id")


def _similar(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the similarity: overlaps counted per fragment, then summed."""
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    common = F.size(F.array_intersect("grams_a", "grams_b")).alias("common")
    return (
        partial.select("a", "b", "n_a", "n_b", common)
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("common").alias("common"))
        .where(f"100 * common >= {PERCENT} * (n_a + n_b - common)")
        .select("a", "b")
    )


def _open_prefixes(fragments: DataFrame, groups: DataFrame) -> DataFrame:
    """The rarest n-grams of every set that may still have a partner outside its group.

    An n-gram within one group can't link to another one. A set needs most of its n-grams in other groups
    too, and of its rarest n-grams, one more than may differ, each partner shares at least one.
    """
    grams = fragments.join(groups, "set_id").select("set_id", "n", "component", F.explode("grams").alias("gram"))
    shared = (
        grams.groupBy("gram")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("sets"))
        .where("low <> high")
        .select("gram", "sets")
    )
    shared = stored(shared, "ngram_join")  # the shuffle for the counts is freed before the one for the join
    whole = Window.partitionBy("set_id")
    sketches = fragments.where("fragment = 0").select("set_id", "sketch")
    rarest = (
        grams.join(shared, "gram")
        .withColumn("own", F.col("n") - F.count(F.lit(1)).over(whole))
        .where(f"own <= {_may_differ('n')}")
        .withColumn("place", F.row_number().over(whole.orderBy("sets", "gram")))
        .where(f"place <= {_may_differ('n')} + 1 - own")
        .select("gram", "set_id", "n", "component")
    )
    return rarest.join(sketches, "set_id")


def _partners(prefixes: DataFrame, few: bool) -> DataFrame:
    """Pairs in different groups that share one of their rarest n-grams and may be similar by size and sketch.

    With ``few``, each n-gram offers one partner to all its sets: the one that a hash puts first.
    """
    other = prefixes.select("gram", F.struct("set_id", "n", "component", "sketch").alias("other"))
    if few:
        other = other.groupBy("gram").agg(F.min_by("other", F.xxhash64("other.set_id", "gram")).alias("other"))
    differing = " + ".join(f"bit_count(sketch[{i}] ^ other.sketch[{i}])" for i in range(_SKETCH))
    fits = f"""component <> other.component {"" if few else "and set_id < other.set_id"}
        and 100 * least(n, other.n) >= {PERCENT} * greatest(n, other.n)
        and {100 + PERCENT} * ({differing}) <= {100 - PERCENT} * (n + other.n)"""
    pairs = prefixes.join(other, "gram").where(fits)
    return pairs.select(F.least("set_id", "other.set_id").alias("a"), F.greatest("set_id", "other.set_id").alias("b")).distinct()


def _links(fragments: DataFrame) -> DataFrame:
    """Rows (set_id, component) of the sets that are linked; all others are groups of their own."""
    groups = fragments.where("fragment = 0").select("set_id", F.col("set_id").alias("component"))
    links = joined = groups.limit(0)
    for step in range(_ROUNDS + 1):
        prefixes = stored(_open_prefixes(fragments, groups), "ngram_join")
        if prefixes.isEmpty():
            break
        # A set without a possible partner now never gets one later, nor is it a partner of others.
        opened = prefixes.select("set_id").distinct()
        fragments = stored(fragments.join(opened, "set_id", "left_semi"), "ngram_join")
        found = stored(_similar(_partners(prefixes, few=step < _ROUNDS), fragments), "ngram_join")
        links = found if step == 0 else links.union(found)
        joined = stored(components(links).withColumnRenamed("node", "set_id"), "ngram_join")
        groups = opened.join(joined, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"))
    return joined


def _told(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``members`` with what ``groups`` says about their ``key``, NULL where it says nothing.

    A group may hold a large share of all documents, so each of its salts gets a copy of the group's row.
    """
    salted = members.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    copies = salted.select(key, "_salt").distinct().join(groups, key)
    return salted.join(copies, [key, "_salt"], "left").drop("_salt")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest doc_id it is linked to.

    Two documents are linked when their sets of five-word runs have a Jaccard similarity of 0.8 or more,
    and through other documents. Texts without words, NULL among them, are linked with nothing.
    """
    sets = stored(_sets(docs), "ngram_join")
    chosen = _may_have_partner(sets).withColumnRenamed("doc_id", "_chosen")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    fragments = stored(_fragments(texts.join(chosen, F.col("doc_id") == F.col("_chosen")).select("set_id", "text")), "ngram_join")
    members = _told(sets.select("doc_id", "n", "set_id"), _links(fragments), "set_id")
    component = F.when(F.col("n") > 0, F.coalesce("component", "set_id"))
    members = stored(members.select("doc_id", "n", component.alias("component")), "ngram_join")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return _told(members, smallest, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of the whole documents table."""
    return near_duplicates(read_documents(spark, tables_dir))
