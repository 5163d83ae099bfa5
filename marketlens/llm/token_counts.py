"""Token counts of whole texts without producing the tokens.

No piece of the vocabulary reaches across the start of a run of spaces, so a text's token count is the
sum over its pre-tokens (a run of spaces with the word after it). Each distinct pre-token is counted
once by the tokenizer library and joined to the frequencies of the pre-tokens in each document. The join
runs inside the tasks, over a dictionary of bounded size: sending every document's frequencies through a
shuffle would write several times the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, read_documents, text_or_empty, tokenizer_file

MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
_MARK = "▁"  # how the vocabulary writes a space
_PRE_TOKENS = re.compile(f"[ {_MARK}]*[^ {_MARK}]+|[ {_MARK}]+")


class PieceCounts:
    """The number of pieces of each pre-token, as the library at ``path`` cuts it."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(re.search(f"[^{_MARK}]{_MARK}", name) for name in names):
            raise ValueError("this vocabulary has pieces that span words; its texts can't be counted by pre-token")
        self._counts = Remembered(self._pieces)

    def _pieces(self, pre_token: str) -> int:
        # The library itself puts one space before a text, so the pre-token's first one is left out.
        return len(self._model.encode(pre_token[1:])) if len(pre_token) > 1 else 1

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        frequencies = Counter(_PRE_TOKENS.findall(" " + text))
        counts = self._counts
        return sum([n * counts[pre_token] for pre_token, n in frequencies.items()])


@lru_cache(maxsize=2)
def _piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), without begin, end or added special tokens.

    NULL and empty texts have no tokens. An ``n_tokens`` column that is there already is replaced. The
    model file is read on the executors and must exist there.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _piece_counts(tokenizer_file(model_file or MODEL))
        for texts in batches:
            yield texts.map(counts.tokens).astype("int64")

    return docs.withColumn("n_tokens", counted(text_or_empty()))


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    return count_tokens(read_documents(spark, tables_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
