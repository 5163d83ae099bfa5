"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A sequence of tokens is what BPE produces exactly when every neighbouring pair of it is what BPE
produces for the pair's joined bytes. So each prefix of a piece of text has one valid last token, and
storing that token for every prefix is enough: following it backwards gives the encoding of any prefix,
appended bytes only extend the table, and an edit changes it only near the edited place.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import Remembered, read_documents, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut into pieces before the merges. White space is the Unicode property, since Python's
#: own class also holds the separators U+001C to U+001F.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_TOKENS_PER_BATCH = 500_000
#: What a worker remembers: so many pieces of at most so many characters, and so many pairs of tokens.
_PIECES_KEPT, _LONGEST_KEPT, _PAIRS_KEPT = 200_000, 40, 400_000


class ByteVocabulary:
    """Tokens by rank, with the test of which tokens may stand beside each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._endings = ahocorasick.Automaton()  # finds the tokens that end at each byte, the longest first
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._beside = Remembered(self._may_stand_beside, limit=_PAIRS_KEPT)
        self._edges = Remembered(self._edge_symbols, limit=len(ranks))

    def _halves(self, token: bytes) -> list[bytes]:
        """The two symbols whose merge completes ``token``; more if the merges never reach it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(joined)
            if best == len(self.ranks):
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge_symbols(self, token: int) -> tuple[list, list] | None:
        """The symbols at the token's left and right edge as its merges proceed, each with the rank of the
        merge that absorbs it; None for a token that the merges never reach."""
        edges = []
        for side in (0, -1):
            symbol, absorbed, found = self.tokens[token], float("inf"), []
            while len(symbol) > 1:
                found.append((symbol, absorbed))
                halves = self._halves(symbol)
                if len(halves) > 2:
                    return None
                absorbed, symbol = self.ranks[symbol], halves[side]
            edges.append([*found, (symbol, absorbed)][::-1])
        return edges[0], edges[1]

    def _may_stand_beside(self, pair: int) -> bool:
        """Whether BPE keeps the border between two tokens, given as left << 32 | right.

        Merges happen in the order of their ranks, so the border goes only if the symbols at its two sides
        form a token of lower rank than the merges that absorb them; of equal ranks the left one is first.
        """
        left, right = self._edges[pair >> 32], self._edges[pair & 0xFFFFFFFF]
        if left is None or right is None:
            return False
        a = b = 0
        while True:
            (before, before_goes), (after, after_goes) = left[1][a], right[0][b]
            across = self.ranks.get(before + after)
            if across is not None and across < before_goes and across <= after_goes:
                return False
            if before_goes == after_goes == float("inf"):
                return True
            if before_goes <= after_goes:
                a += 1
            else:
                b += 1

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """For each prefix of ``data`` the last token of its encoding; ``last`` holds the first ones if known."""
        last, beside = list(last or ()), self._beside
        known = len(last)
        for end, (token, size) in self._endings.iter(data.decode("latin-1"), max(0, known + 1 - self.longest)):
            if end == known and (beside[last[end - size] << 32 | token] if size <= end else self._edges[token]):
                last.append(token)
                known += 1
        if known < len(data):
            raise ValueError("the vocabulary lacks a token for some byte")
        return last

    def replace(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """The text and its table after ``data[start:end]`` becomes ``new``.

        Beyond the edit the table is rebuilt only until as many prefixes in a row keep their last token
        as the longest token has bytes; from there on nothing can differ.
        """
        edited, shift = data[:start] + new + data[end:], len(new) - (end - start)
        table, same = self.last_tokens(edited[: start + len(new)], last[:start]), 0
        while len(table) < len(edited) and same < self.longest:
            table = self.last_tokens(edited[: len(table) + 1], table)
            same = same + 1 if table[-1] == last[len(table) - 1 - shift] else 0
        return edited, table + last[len(table) - shift :]

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one piece; a piece that is a token as a whole is that token."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else tuple(self.ids(self.last_tokens(data)))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteVocabulary:
    """The rank file at ``path``: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteVocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> Remembered:
    return Remembered(vocabulary(path).encode_piece, limit=_PIECES_KEPT)


def encode_text(text: str, path: str) -> list[int]:
    """The ids of a whole text by the rank file at ``path``."""
    known, encode_long = _known_pieces(path), vocabulary(path).encode_piece
    pieces = PIECES.findall(text)
    return list(chain.from_iterable([known[p] if len(p) <= _LONGEST_KEPT else encode_long(p) for p in pieces]))


def _id_lists(rows: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(offsets[-1]))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _decoded(ids: list[int], path: str) -> bytes:
    return b"".join(map(vocabulary(path).tokens.__getitem__, ids))


def encode(docs: DataFrame, vocabulary_file: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with the column ``ids`` (array<int>): the token ids of the whole text.

    NULL and empty texts have no tokens. Special tokens are ordinary text. With ``decoded`` there is also the
    column ``decoded``, the bytes that the ids stand for, worked out in the same pass. Columns of these names
    that are there already are replaced. The file is read on the executors and must exist there.
    """
    added = [T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.BinaryType())] * decoded
    docs = docs.drop(*(field.name for field in added))
    schema, at = T.StructType([*docs.schema.fields, *added]), docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file(vocabulary_file or VOCABULARY)
        for batch in batches:
            rows, first, tokens = [], 0, 0
            for i, text in enumerate(batch.column(at)):
                rows.append(encode_text(text.as_py() or "", path))
                tokens += len(rows[-1])
                if tokens > _TOKENS_PER_BATCH or i + 1 == batch.num_rows:
                    columns = [*batch.slice(first, len(rows)).columns, _id_lists(rows)]
                    if decoded:
                        columns.append(pa.array([_decoded(row, path) for row in rows], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    rows, first, tokens = [], i + 1, 0

    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded`` (binary): the bytes that ``ids`` stands for; NULL gives none."""

    @F.pandas_udf(T.BinaryType())
    def joined(ids):
        path = tokenizer_file(vocabulary_file or VOCABULARY)
        return ids.map(lambda row: b"" if row is None else _decoded(row.tolist(), path))

    return encoded.withColumn("decoded", joined("ids"))


def encoded_texts(docs: DataFrame) -> DataFrame:
    """Per document its token ids, their number, and digests of the ids and of the text decoded from them."""
    return encode(docs.select("doc_id", "text"), decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and report counts and digests of both."""
    return encoded_texts(read_documents(spark, tables_dir)).drop("ids")
