"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers as they are usually written. The
random field scores whole candidate spans by features of the span (digits, groups, separators, check
digits, spelled-out signs) and chooses boundaries and types together, so it also finds addresses written
as "name at host dot org" or numbers in unusual groups. Its spans are added where no pattern matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, text_or_empty

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points

#: Documents whose candidate regions the random field is fitted on, and how many of the regions at most.
TRAINING_DOCUMENTS, TRAINING_REGIONS = 4000, 400
_SEGMENT_WORDS = 12  # the longest entity, in words and groups of digits; signs and spaces don't count
_SEGMENT_CHARS = 254  # and in characters, as mail addresses are limited
_EPOCHS, _RATE = 14, 0.3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = r"(?:@| at |\(at\)|\[at\])", r"(?:\.| dot |\(dot\)|\[dot\]|\[\.\])"
_REGION = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]+ ?{_AT} ?[\w-]+(?: ?{_DOT} ?[\w-]+)+"
    r"|(?<![0-9])\+?\(?[0-9](?:(?:[ ().\-/]|\[\.\]){0,3}[0-9]){5,}"
)
_TOKENS = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, leftmost and without overlap within each kind."""
    found = list(_emails(text))
    for run in _DOTTED.finditer(text):  # within a run of digits and dots, to stay linear on long runs
        if run[0].count(".") >= 3:
            matches = _IP.finditer(text, run.start(), run.end())
            found += [("ip", *m.span()) for m in matches if all(map(_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _features(span: str, before: str, after: str) -> list[str]:
    """What the random field sees of a candidate span as a whole."""
    digits, groups = re.sub(r"\D", "", span), re.findall("[0-9]+", span)
    octets = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    at, dots = len(re.findall(_AT, span)), len(re.findall(_DOT, span))
    letters = bool(re.search(r"[^\W\d_]", span))
    names = [
        f"digits={min(len(digits), 20)}" if not letters else "letters",
        f"signs={min(at, 2)}{min(dots, 4)}{octets}{letters}",
        f"card={len(digits) >= 13 and not letters and luhn(digits)}{16 <= len(digits) <= 19}",
        f"plus={span[0] == '+'}{'(' in span}{8 <= len(digits) <= 15}",
        f"groups={min(len(groups), 6)}{letters}",
        f"edges={span[0].isalnum() or span[0] in '+('}{span[-1].isalnum()}",
        f"cut={before.isalnum() and span[0].isalnum()}{after.isalnum() and span[-1].isalnum()}",
        f"host={bool(re.search(_DOT + r' ?[^\W\d_]{2,}$', span))}{at == 1}",
    ]
    return [*names, " ".join(names[1:4]), "any"]


def _borders(text: str) -> list[int]:
    """Where the tokens of a region end, with 0 in front."""
    return [0, *(m.end() for m in _TOKENS.finditer(text))]


@dataclass
class SpanField:
    """A semi-Markov random field over the tokens of a region; a token outside all spans scores 0."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)  # feature: a weight for each kind

    def _segments(self, text: str, borders: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """Every candidate as (first token, end token, features), in the order of their ends."""
        for end in range(1, len(borders)):
            b, words = borders[end], 0
            if not text[b - 1].isalnum():
                continue
            for start in range(end - 1, -1, -1):
                a = borders[start]
                words += text[a].isalnum()
                if words > _SEGMENT_WORDS or b - a > _SEGMENT_CHARS:
                    break
                if b - a >= 7 and (text[a].isalnum() or text[a] in "+("):
                    yield start, end, _features(text[a:b], text[max(0, a - 1) : a], text[b : b + 1])

    def _score(self, features: list[str]) -> np.ndarray:
        """The score of a candidate for each kind."""
        none = np.zeros(len(KINDS))
        return sum((self.weights.get(f, none) for f in features), none)

    def spans(self, text: str) -> list[Span]:
        """The best-scoring set of spans that do not overlap.

        Candidates are scored as they come, so a region of any length is read as a whole.
        """
        if not self.weights:
            return []
        borders = _borders(text)
        best, choice, done = [0.0] * len(borders), [None] * len(borders), 0
        for start, end, features in self._segments(text, borders):
            while done < end:  # a token outside all spans adds nothing
                done += 1
                best[done] = best[done - 1]
            scores = self._score(features)
            kind = int(scores.argmax())
            if (total := best[start] + scores[kind]) > best[end]:
                best[end], choice[end] = total, (start, kind)
        found, end = [], len(borders) - 1
        while end:
            if choice[end] is None:
                end -= 1
            else:
                start, kind = choice[end]
                found.append((KINDS[kind], borders[start], borders[end]))
                end = start
        return found[::-1]

    def learn(self, regions: list[tuple[str, list[Span]]]) -> SpanField:
        """Raise the likelihood of the given spans: observed minus expected features, region by region."""
        prepared = []
        for text, spans in regions:
            borders = _borders(text)
            segments = list(self._segments(text, borders))
            truth = {(a, b): KINDS.index(kind) for kind, a, b in spans}
            prepared.append((len(borders), segments, [truth.get((borders[s], borders[e])) for s, e, _ in segments]))
        for epoch in range(_EPOCHS):
            for size, segments, truth in prepared:
                scores = np.array([self._score(features) for _, _, features in segments]).reshape(-1, len(KINDS))
                ahead, behind = np.zeros(size), np.zeros(size)  # log sums over all ways up to and from a border
                by_end: dict[int, list[int]] = {}
                by_start: dict[int, list[int]] = {}
                for i, (start, end, _) in enumerate(segments):
                    by_end.setdefault(end, []).append(i)
                    by_start.setdefault(start, []).append(i)
                total = np.logaddexp.reduce(scores, axis=1) if len(segments) else np.zeros(0)
                for at in range(1, size):
                    ways = [ahead[at - 1], *(ahead[segments[i][0]] + total[i] for i in by_end.get(at, ()))]
                    ahead[at] = np.logaddexp.reduce(ways)
                for at in range(size - 2, -1, -1):
                    ways = [behind[at + 1], *(behind[segments[i][1]] + total[i] for i in by_start.get(at, ()))]
                    behind[at] = np.logaddexp.reduce(ways)
                for i, (start, end, features) in enumerate(segments):
                    step = -np.exp(np.minimum(0, ahead[start] + scores[i] + behind[end] - ahead[-1]))
                    if truth[i] is not None:
                        step[truth[i]] += 1
                    if np.abs(step).max() > 1e-3:
                        for name in features:
                            known = self.weights.get(name)
                            change = _RATE / (1 + epoch) * step
                            self.weights[name] = change if known is None else known + change
        return self


def candidate_regions(text: str) -> list[tuple[int, int]]:
    """Where personal data could stand: number-like runs and runs around an at sign, also spelled out."""
    return [m.span() for m in _REGION.finditer(text)]


def _variants(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The region itself, and the same data written in ways that the patterns miss."""
    yield text, spans
    if len(spans) == 1:
        kind, start, end = spans[0]
        span = text[start:end]
        other = {
            "email": [span.replace("@", " at ").replace(".", " dot "), span.replace("@", "(at)")],
            "ip": [span.replace(".", "[.]")],
            "card": [".".join(span[i : i + 4] for i in range(0, len(span), 4))],
            "phone": [re.sub(r"^\+[0-9]+ ?", "", span)],
        }[kind]
        for new in other:
            yield text[:start] + new + text[end:], [(kind, start, start + len(new))]


def fit_field(docs: DataFrame) -> SpanField:
    """Fit on candidate regions of a bounded sample of documents, labelled by the fixed patterns.

    A table without personal data gives a field that adds nothing.
    """
    chosen = docs.select(F.col("doc_id").alias("_chosen")).orderBy(F.xxhash64("_chosen"), "_chosen").limit(TRAINING_DOCUMENTS)

    @F.pandas_udf("array<string>")
    def regions(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [text[a:b] for a, b in candidate_regions(text) if b - a <= 80])

    found = (
        docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_chosen"))
        .select(F.explode(regions(text_or_empty())).alias("region"))
        .distinct()
        .orderBy(F.xxhash64("region"), "region")
        .limit(TRAINING_REGIONS)
        .collect()
    )
    examples = []
    for (text,) in found:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        if all(a[2] <= b[1] for a, b in zip(spans, spans[1:], strict=False)):
            examples += _variants(text, spans)
    return SpanField().learn(examples)


def _uncovered(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a region that lie outside all spans."""
    for a, b in sorted((a, b) for _, a, b in spans if a < end and start < b):
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_spans(text: str, extra: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: the field's join them where they touch none of the patterns'."""
    base = pattern_spans(text)
    added = []
    for start, end in candidate_regions(text):
        for left, right in _uncovered(start, end, base):
            added += [(kind, left + a, left + b) for kind, a, b in extra.spans(text[left:right])]
    order = lambda span: (KINDS.index(span[0]), span[1])
    return sorted(base, key=order), sorted(base + added, key=order)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def tag_personal_data(docs: DataFrame, extra: SpanField) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, each "kind:start:end" joined by commas.

    Positions count code points. NULL and empty texts have no spans. Columns of these names are replaced.
    """

    @F.pandas_udf("base_spans string, spans string")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        found = [tuple(map(_written, find_spans(text, extra))) for text in texts]
        return pd.DataFrame(found, columns=["base_spans", "spans"], dtype="object")

    docs = docs.drop("base_spans", "spans")
    return docs.withColumn("_tagged", tagged(text_or_empty())).select(*docs.columns, "_tagged.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    count = lambda kind: F.regexp_count("base_spans", F.lit(kind + ":")).cast("long").alias(f"n_{kind}")
    return tag_personal_data(docs, fit_field(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
