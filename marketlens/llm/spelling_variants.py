"""Groups spelling variants: each word points to the far more frequent word that is one letter away.

Two words differ by one letter exactly when they agree once that letter is skipped. Every word, closed by a
mark, is rotated so that each of its letters comes last in turn: the rest of a rotation is the prefix that all
words with another letter in that place share, and a word without the letter has it as a whole rotation. So
neighbours lie side by side in the sorted rotations, in groups of at most one word for each letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored, text_or_empty

WORDS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word's form is its most frequent neighbour if that occurs so many times as often.
FORM_TIMES = 5
_END = "\u0000"  # closes a word before it is rotated; no word contains it


def _lower_ascii(word: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    upper = "".join(map(chr, range(65, 91)))
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every word of every text, in lower case; NULL and empty texts have none."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(text_or_empty(), F.lit(WORDS), 0)).alias("word"))
    return found.withColumn("word", _lower_ascii(F.col("word")))


def _rotations(words: DataFrame) -> DataFrame:
    """Rows (rest, word, m, whole, opens): the rotations of each word without their last letter, and whole.

    ``m`` is the negative count, so that frequent words sort first. ``opens`` marks a letter that differs from
    the one before it: skipping any letter of "ll" leaves the same word, which must count once.
    """
    word, length, k = F.col("word"), F.length("word"), F.col("k")

    def turned(skipped: int) -> Column:
        return F.concat(F.substr(word, k + 1 + skipped), F.lit(_END), F.substr(word, F.lit(1), k))

    places = words.select("word", (-F.col("n")).alias("m"), F.explode(F.sequence(F.lit(0), length)).alias("k"))
    opens = (k == 0) | (F.substr(word, k + 1, F.lit(1)) != F.substr(word, k, F.lit(1)))
    whole = places.select(turned(0).alias("rest"), "word", "m", F.lit(True).alias("whole"), F.lit(False).alias("opens"))
    return whole.union(places.where(k < length).select(turned(1), "word", "m", F.lit(False), opens))


def _neighbours(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, best): for each group of rotations a word is in, its neighbours there and the best one."""
    member = F.struct("m", "word", "whole", "opens")
    groups = _rotations(words).groupBy("rest").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    lists = groups.select("all", F.filter("all", lambda x: ~x.whole).alias("cut"), F.filter("all", lambda x: x.opens).alias("opening"))

    def seen_from(x: Column) -> Column:
        # A whole word is not in its own list, the others are.
        others = F.when(x.whole, F.col("opening")).when(x.opens, F.col("all")).otherwise(F.col("cut"))
        first = F.when(F.get(others, F.lit(0)).word == x.word, F.get(others, F.lit(1))).otherwise(F.get(others, F.lit(0)))
        near = F.size(others) - F.when(x.whole, 0).otherwise(1)
        best = F.when(first.isNotNull(), F.struct(first.m.alias("m"), first.word.alias("word")))
        return F.struct(x.word.alias("word"), near.cast("long").alias("n_near"), best.alias("best"))

    return lists.select(F.explode(F.transform("all", seen_from)).alias("x")).select("x.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the end of each chain of forms; a chain halves with every pass."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if chains.join(further, "root", "left_semi").isEmpty():
            return chains
        step = chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        chains = stored(step, "spelling_roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the words of ``words`` (one row per occurrence in the column ``word``) by spelling.

    Per word of at least 6 letters that occurs 5 times or more: ``n``, its count; ``n_near``, how many others
    differ by one inserted, deleted or replaced letter; ``form``, the most frequent of them (then the first in
    code-point order) if it occurs 5 times as often, with its count ``form_n``; and ``root``, the end of the
    chain of forms. Words that are NULL are left out; further columns are ignored. A group of rotations has as
    many members as the alphabet has letters, which bounds it for alphabetic scripts.
    """
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= LEAST_COUNT), "spelling_words")
    near = _neighbours(counts).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best")
    alone = counts.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast(near.schema["best"].dataType))
    found = near.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    formed = F.col("best.m") <= -FORM_TIMES * F.col("n")
    found = stored(
        found.select(
            "word",
            F.when(formed, F.col("best.word")).alias("form"),
            "n",
            "n_near",
            F.when(formed, -F.col("best.m")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
