"""Benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units and names become typed placeholders. Windows of template
words are hash-joined between documents and benchmark, and each candidate is aligned word by word. A
question counts as found if one stretch of the document holds nearly all of it, in order, and its slots are
filled consistently: what was one number or name in the question is one in the document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, read_documents, rolling_hashes, stored, text_or_empty

WINDOW = 6  # template words compared at once
_SLOTS = 2**26  # bits that tell which windows the benchmark may have: 8 MB, however large it is
_BLOCK = 64  # words of a document whose windows are looked up together
COVERED = 0.8  # share of a question's words that must stand in the document
_NUMBER, _UNIT, _NAME = 1, 2, 3
#: Units of measure and money, which become placeholders like the numbers that they go with.
_UNITS = frozenset("mm cm m km in ft mi mg g kg lb oz ml l s min h hours minutes days years usd eur dollars euros %".split())
_TRIM = re.compile(r"^\W+|\W+$")


def _template_word(raw: str) -> int:
    """A word's template value, above two bits: whether it could be a name, and whether it ends a sentence."""
    word = _TRIM.sub("", raw)
    if any(map(str.isdigit, word)):
        value = _NUMBER
    elif word.lower() in _UNITS or raw == "%":
        value = _UNIT
    else:
        low = word.lower().encode("utf-8", "replace")
        value = 4 + (zlib.crc32(low) | (zlib.crc32(low, 1) & 0xFFFFFF) << 32)
    return value << 2 | (word.istitle() and len(word) > 1) << 1 | raw.rstrip("\"')").endswith((".", "!", "?", ":"))


def template(text: str | None, known: dict[str, int]) -> np.ndarray:
    """The template of a text, one number for each word. A title-case word inside a sentence is a name."""
    raw = (text or "").split()
    marked = np.fromiter(map(known.__getitem__, raw), np.int64, len(raw))
    inside = np.zeros(len(raw), bool)
    inside[1:] = (marked[:-1] & 1) == 0
    value = marked >> 2
    return np.where(inside & (marked & 2 > 0) & (value > _NAME), _NAME, value)


def _benchmark_slots(asked: DataFrame) -> np.ndarray:
    """A bit for each slot of window hashes, set where the benchmark has a window."""
    slot = F.col("hash").bitwiseAND(_SLOTS - 1) + 1  # Spark counts the places of its bitmaps from 1
    parts = asked.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(_SLOTS // 8, np.uint8)
    for part, held in parts.collect():
        bits[(part - 1) * len(held) : part * len(held)] = np.frombuffer(held, np.uint8)
    return bits


def _once(hashes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a window hash and a block."""
    order = np.lexsort((hashes, blocks))
    hashes, blocks = hashes[order], blocks[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (blocks[1:] != blocks[:-1])
    return hashes[new], blocks[new]


def _keys(table: DataFrame, key: str, slots: np.ndarray | None = None) -> DataFrame:
    """Rows (id, window hash, block of the text) of all windows, or of those whose slot is set.

    Windows of placeholders alone are left out: every table of numbers is full of them. A window that a block
    repeats is given once.
    """

    def emitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Remembered(_template_word)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, found = batch.iloc[first : first + 500], []
                for text in part["text"]:
                    words = template(text, known)
                    hashes = rolling_hashes(words, WINDOW)
                    ordinary = np.concatenate([[0], np.cumsum(words > _NAME)])
                    places = np.flatnonzero(ordinary[WINDOW:] > ordinary[:-WINDOW]) if len(hashes) else np.arange(0)
                    if slots is not None:
                        slot = (hashes[places] & np.uint64(_SLOTS - 1)).astype(np.int64)
                        places = places[(slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1) > 0]
                    found.append(_once(hashes[places].astype(np.int64), places // _BLOCK))
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), [len(b) for _, b in found]),
                    "hash": np.concatenate([h for h, _ in found]),
                    "block": np.concatenate([b for _, b in found]).astype(np.int32),
                })

    texts = table.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), text_or_empty().alias("text"))
    return texts.mapInPandas(emitted, "id long, hash long, block int")


def _aligned(asked: list[int], held: list[int]) -> list[tuple[int, int]]:
    """(question place, text place) of a longest common subsequence, found with one integer per text word."""
    places: dict[int, int] = {}
    for i, word in enumerate(asked):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(asked)) - 1
    rows = [everything]  # a bit is 0 where the question's word lengthens the common subsequence
    for word in held:
        row = rows[-1]
        same = row & places.get(word, 0)
        rows.append((row + same | row - same) & everything)
    pairs, i, j = [], len(asked), len(held)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if j == 0 or rows[j] >> i - 1 & 1:
                i -= 1
                pairs.append((i, j))
    return pairs[::-1]


def _consistent(slots: list[tuple[str, str] | None]) -> int:
    """The length of the longest part of an alignment in which each slot value of the question has one value in the text."""
    last: dict[str, tuple[str, int]] = {}
    start = longest = 0
    for at, slot in enumerate(slots):
        if slot:
            value, at_before = last.get(slot[0], (slot[1], -1))
            if value != slot[1]:
                start = max(start, at_before + 1)
            last[slot[0]] = (slot[1], at)
        longest = max(longest, at + 1 - start)
    return longest


def coverage(question: str, text: str, blocks: list[int] | None = None, template_of: Callable[[str], np.ndarray] | None = None) -> float:
    """The share of the question's words that one stretch of the text holds, in order and with consistent slots.

    The stretch is at most a quarter longer than the question. Where slots disagree, the longest part of the
    question without a contradiction counts. ``blocks`` names the blocks of the text to search; None means all of it.
    """
    template_of = template_of or (lambda words: template(words, Remembered(_template_word)))
    asked, held = template_of(question), template_of(text)
    n, reach = len(asked), int(len(asked) / COVERED)
    if not n or not len(held):
        return 0.0
    near = np.full(len(held), blocks is None)
    for block in blocks or []:
        near[max(0, block * _BLOCK - reach) : (block + 1) * _BLOCK] = True
    shared = np.isin(held, asked)
    before = np.concatenate([[0], np.cumsum(shared)])
    bound = before[np.minimum(np.arange(len(held)) + reach, len(held))] - before[:-1]  # no stretch can hold more of the question
    starts = np.flatnonzero(near & shared & (bound >= COVERED * n))
    words, others, asked_list, best = question.split(), text.split(), asked.tolist(), 0
    for start in starts[np.argsort(-bound[starts], kind="stable")].tolist():
        if min(n, bound[start]) <= best:
            break
        pairs = _aligned(asked_list, held[start : start + reach].tolist())
        if len(pairs) > max(best, COVERED * n - 1):
            best = max(best, _consistent([(_TRIM.sub("", words[i]), _TRIM.sub("", others[start + j])) if asked[i] <= _NAME else None for i, j in pairs]))
    return best / n


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, covered) for every benchmark question that a document contains.

    At least six template words in a row must be unchanged, one of them an ordinary word, so questions under 6
    words are never found; chance alone repeats those. NULL ids and texts match nothing. Of documents or questions
    that share an id, the best match counts.
    """
    asked = stored(_keys(benchmark, "item_id").select(F.col("id").alias("item_id"), "hash").distinct(), "questions")
    seeds = _keys(docs, "doc_id", _benchmark_slots(asked)).withColumnRenamed("id", "doc_id")
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("question"))
    pairs = seeds.join(asked, "hash").groupBy("doc_id", "item_id").agg(F.collect_set("block").alias("blocks"))
    # Written first, the candidates have a known size: while they are few, no text is shuffled to meet them.
    candidates = stored(pairs.join(questions, "item_id"), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))

    @F.pandas_udf("double")
    def covered(question: pd.Series, text: pd.Series, blocks: pd.Series) -> pd.Series:
        known = Remembered(_template_word)
        templates = Remembered(lambda words: template(words, known), 100)
        rows = zip(question, text, blocks, strict=True)
        return pd.Series([coverage(q, t, list(b), templates.__getitem__) for q, t, b in rows], dtype="float64")

    return (
        texts.join(candidates, "doc_id")
        .select("doc_id", "item_id", covered("question", "text", "blocks").alias("covered"))
        .where(F.col("covered") >= COVERED)
        .groupBy("doc_id", "item_id")
        .agg(F.max("covered").alias("covered"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark question, with the question."""
    return contaminated(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
