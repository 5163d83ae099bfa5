"""Stretches of text that repeat the same words over and over, and texts without the repetitions.

A run is a stretch of words with a period q (words q apart are the same) that is at least twice as long as
q and can't be extended. Every run of period q has a multiple of q from which the same words follow q
places further on, so looking at the multiples of every period finds all runs. How far two places agree is
read from suffixes that start at a few residues only (a difference cover): a few words are compared until
both places are at such a residue, and a range minimum over the sorted suffixes gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
#: For any two places some distance below 7 leads both to these residues.
_CYCLE, _COVER = 7, np.array([0, 1, 3])
_SLOT = np.array([np.flatnonzero(r == _COVER)[0] if r in _COVER else -1 for r in range(_CYCLE)])
_STEPS = np.array(
    [[next(d for d in range(_CYCLE) if _SLOT[(i + d) % _CYCLE] >= 0 and _SLOT[(j + d) % _CYCLE] >= 0) for j in range(_CYCLE)] for i in range(_CYCLE)]
)
_WORDS_AT_ONCE, _PAIRS_AT_ONCE = 400_000, 1_000_000


class CommonExtensions:
    """For two different places of a sequence of numbers, how many equal numbers follow from them."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._values = np.append(values, np.full(2 * _CYCLE, -1)).astype(np.int64)
        starts = (np.arange(0, self._size, _CYCLE)[:, None] + _COVER).ravel()
        self._starts = starts[starts < self._size]
        order, levels = self._sorted_suffixes()
        self._rank = levels[-1]
        self._shared = [self._neighbours(order, levels)]

    def _sorted_suffixes(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The suffixes in order, and their ranks by the first 7, 14, 28, ... numbers."""
        distinct = int(self._values.max(initial=0)) + 2
        together = max(1, int(62 / np.log2(distinct)))  # so many numbers fit into one sorting key
        order, rank = np.arange(len(self._starts)), np.zeros(len(self._starts), np.int64)
        for first in range(0, _CYCLE, together):
            key = np.zeros(len(rank), np.int64)
            for k in range(first, min(first + together, _CYCLE)):
                key = key * distinct + self._values[self._starts + k] + 1
            rank, _ = _split_ties(order, rank, key)
        levels, step, tied = [rank], len(_COVER), True
        while tied:
            after = np.full(len(rank), -1)
            after[: max(0, len(rank) - step)] = rank[step:]
            rank, tied = _split_ties(order, rank, after)
            levels.append(rank)
            step *= 2
        return order, levels

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """How many numbers each suffix shares with the one before it in the order."""
        left, right = order[:-1], order[1:]
        blocks = np.zeros(len(left), np.int64)
        some = np.flatnonzero(levels[0][left] == levels[0][right])
        for level in reversed(range(len(levels))):
            a, b = (side[some] + len(_COVER) * blocks[some] for side in (left, right))
            inside = np.maximum(a, b) < len(order)
            same = some[inside][levels[level][a[inside]] == levels[level][b[inside]]]
            blocks[same] += 1 << level
        shared = blocks * _CYCLE
        a, b = self._starts[left] + shared, self._starts[right] + shared
        return np.append(0, shared + self._compared(a, b, np.full(len(a), _CYCLE)))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal numbers from ``a`` and ``b``, compared one by one, up to ``most``."""
        length, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(_CYCLE):
            going = going[most[going] > k]
            going = going[self._values[a[going] + k] == self._values[b[going] + k]]
            length[going] = k + 1
        return length

    def _least_shared(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The minimum of the shared lengths over ``low`` to ``high``, both included."""
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        while len(self._shared) <= level.max(initial=0):
            half, last = 1 << (len(self._shared) - 1), self._shared[-1]
            self._shared.append(np.minimum(last[:-half], last[half:]))
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._shared[k][low[at]], self._shared[k][high[at] - (1 << k) + 1])
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = _STEPS[a % _CYCLE, b % _CYCLE]
        length = self._compared(a, b, steps)
        further = np.flatnonzero((length == steps) & (np.maximum(a, b) + steps < self._size))
        places = [side[further] + steps[further] for side in (a, b)]
        ranks = [self._rank[len(_COVER) * (p // _CYCLE) + _SLOT[p % _CYCLE]] for p in places]
        length[further] += self._least_shared(np.minimum(*ranks) + 1, np.maximum(*ranks))
        return length


def _split_ties(order: np.ndarray, rank: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, bool]:
    """Sort members of equal rank by ``key`` within ``order``; their new ranks, and whether any still tie."""
    ranked = rank[order]
    same = ranked[1:] == ranked[:-1]
    places = np.flatnonzero(np.append(same, False) | np.append(False, same))
    if not len(places):
        return rank, False
    members = order[places]
    members = members[np.lexsort((key[members], rank[members]))]
    order[places] = members
    new = np.append(True, (np.diff(rank[members]) != 0) | (np.diff(key[members]) != 0))
    rank = rank.copy()
    rank[members] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    return rank, not new.all()


def _agreeing_places(words: np.ndarray, longest_period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (multiples of a period) with the same word one period further on, and the periods, in portions."""
    places, periods, held = [], [], 0
    for period in range(1, longest_period + 1):
        found = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            held += len(found)
        if held and (held > _PAIRS_AT_ONCE or period == longest_period):
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest_period: int | None = None, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of ``least`` words or more as rows (start, length, smallest period), by start, then period.

    ``words`` numbers equal words alike, from 0.
    """
    size = len(words)
    longest_period = size // 2 if longest_period is None else longest_period
    runs = np.empty((0, 3), np.int64)
    ahead = behind = None
    for place, period in _agreeing_places(words, longest_period):
        ahead, behind = ahead or CommonExtensions(words), behind or CommonExtensions(words[::-1])
        start = place - behind(size - place, size - place - period)
        length = place + period + ahead(place, place + period) - start
        long = length >= np.maximum(least, 2 * period)
        runs = np.concatenate([runs, np.stack([start, length, period], axis=1)[long]])
        # The periods rise, so the first of equal stretches has the smallest one.
        runs = runs[np.unique(runs[:, 0] * (size + 1) + runs[:, 1], return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """Per text, given as its words, the runs and the text without their repetitions."""
    numbers, next_number = [], 0
    for words in texts:  # texts share no numbers, so no run reaches from one into the next
        number = dict(zip(dict.fromkeys(words), count(next_number)))
        next_number += len(number)
        numbers.extend(map(number.__getitem__, words))
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    runs = find_runs(np.array(numbers, np.int64), int(sizes.max(initial=0)) // 2)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    borders = np.searchsorted(runs[:, 0], np.append(0, ends))
    found, collapsed = [], []
    for i, words in enumerate(texts):
        own = runs[borders[i] : borders[i + 1]] - [ends[i] - sizes[i], 0, 0]
        found.append(own)
        dropped = repeated[ends[i] - sizes[i] : ends[i]]
        collapsed.append(b" ".join([w for w, d in zip(words, dropped.tolist()) if not d] if len(own) else words))
    return found, collapsed


def _run_lists(runs: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, runs)], dtype=np.int32)
    columns = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(map(pa.array, columns), ["start", "length", "period"]))


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, all runs of 12 words or more by start and period, and ``collapsed``, the text's
    words with one space between them and without those after the first period of any run.

    Words are divided by ASCII white space and numbered from 0. NULL and empty texts have no runs and collapse
    to the empty text. Columns named ``runs`` or ``collapsed`` that are there already are replaced. Rows are
    worked on by themselves, so ids may repeat or be NULL. A task holds one text and its suffixes at least.
    """
    docs = docs.drop("runs", "collapsed")
    at = docs.columns.index("text")
    schema = docs.withColumn("runs", F.lit(None).cast("array<struct<start:long,length:long,period:long>>")).withColumn(
        "collapsed", F.lit(None).cast("string")
    ).schema

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held = [], 0, 0
            for i, text in enumerate(batch.column(at)):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held > _WORDS_AT_ONCE or i + 1 == batch.num_rows:
                    runs, short = _runs_of_texts(texts)
                    columns = [*batch.slice(first, len(texts)).columns, _run_lists(runs), pa.array(short, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    texts, first, held = [], i + 1, 0

    return docs.mapInArrow(collapsed, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run (then the first, then the one of least period), how often
    that repeats its period (in thousandths), and digests of all runs and of the collapsed text."""
    found = collapse_repetitions(docs.select("doc_id", "text")).drop("text")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
