"""Periodic runs, spelling variants and page texts against brute force and worked pages. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import page_text, periodic_runs, spelling_variants


def runs_by_trying(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        same = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, agrees in enumerate(same):
            if not agrees:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_those_found_by_trying_every_period(least):
    draw = random.Random(least)
    for _ in range(400):
        words = draw.choices(range(draw.choice([1, 2, 3, 6])), k=draw.randrange(100))
        if words and draw.random() < 0.5:
            start = draw.randrange(len(words))
            period = draw.randrange(1, len(words) - start + 1)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        found = periodic_runs.find_runs(np.array(words, np.int64), least=least)
        assert sorted(map(tuple, found.tolist())) == runs_by_trying(words, least)


def test_common_extensions_equal_comparing_word_by_word():
    draw = random.Random(5)
    words = np.array(draw.choices([0, 1], weights=[9, 1], k=300))
    ahead = periodic_runs.CommonExtensions(words)
    a, b = np.array([(i, j) for i in range(300) for j in range(i + 1, 300, 7)]).T
    expected = [next((k for k in range(300 - j) if words[i + k] != words[j + k]), 300 - j) for i, j in zip(a, b)]
    assert ahead(a, b).tolist() == expected


DOCS = "doc_id long, text string, runs string, collapsed int"


def test_repetitions_collapse_to_their_first_period(spark):
    texts = [(1, "so " + "a b  c\n" * 5 + "end"), (2, None), (3, ""), (3, "x " * 50000), (None, "a b " * 5), (5, "é a " * 12)]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in texts], DOCS)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_repetitions(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, [(1, 15, 3)], "so a b c end"), (2, [], ""), (3, [], ""), (3, [(0, 50000, 1)], "x"), (None, [], "a b a b a b a b a b"), (5, [(0, 12, 1)], "é a")],
        key=str,
    )
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "q " + "c " * 12), (2, "none")], "doc_id long, text string")
    first, second = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 12, 2, 6000)
    assert second[1:6] == (0, None, None, None, None)


def near_words(words: Counter, word: str) -> set[str]:
    letters = {letter for other in words for letter in other}
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edited = {a + b[1:] for a, b in cut if b}
    edited |= {a + c + b[skip:] for a, b in cut for c in letters for skip in (0, 1) if skip <= len(b)}
    return {other for other in edited - {word} if other in words}


def test_variants_equal_trying_every_edit(spark):
    draw = random.Random(4)
    stems = ["".join(draw.choices("aabçll", k=draw.randrange(5, 9))) for _ in range(60)]
    drawn = Counter()
    for stem in stems:
        for word in [stem, stem[:3] + stem[2:], stem[:2] + "é" + stem[3:], stem[:4] + stem[5:]]:
            drawn[word] += draw.choice([2, 5, 6, 30, 160])
    rows = spark.createDataFrame(list(drawn.items()), "word string, copies int").withColumn("form", F.explode(F.sequence(F.lit(1), "copies")))
    words = Counter({word: n for word, n in drawn.items() if len(word) >= 6 and n >= 5})
    forms = {}
    for word, n in words.items():
        best = min(near_words(words, word), key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
    expected = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected[word] = (forms[word], root, n, len(near_words(words, word)), words.get(forms[word]))
    found = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(rows).collect()}
    assert found == expected
    assert any(form and forms[form] for form in forms.values() if form)  # some chains have two steps


def test_words_are_runs_of_letters_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ-Naïve x1Y"), (2, None), (3, ""), (None, "Ω a")], "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling_variants.word_occurrences(docs).collect()]
    assert found == [(1, "don"), (1, "t"), (1, "ÉtÉ"), (1, "naïve"), (1, "x"), (1, "y"), (None, "a")]
    assert spelling_variants.spelling_variants(spelling_variants.word_occurrences(docs)).count() == 0


LONG = "The river rose slowly through the night and by the morning it had reached the old mill. "
AROUND = f"""<body class="has-sidebar"><div id="cookie-notice"><p>{LONG * 2}</p></div><header><h1>Daily</h1>
<ul class=menu><li><a href=/>Home</a><li><a href=/n>News</a></ul></header>{{}}<div class="sidebar"><p>{LONG}</p></div>
<section class="comments"><p>{LONG * 4}</p></section><form><p>{LONG}<input></form><footer>&copy; 1999</footer></body>"""


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div id=text>{}</div>", "<main><div class='post-body'>{}</div></main>"])
def test_article_is_found_without_what_surrounds_it(holder):
    article = f"<h1>High <i>water</i> &amp; mud</h1><p>{LONG}<br>{LONG}<p>Short.</p><script>p()</script><!-- x --><ul><li>one<li>two</ul><p>{LONG * 3}"
    text = page_text.main_text(AROUND.format(holder.format(article)))
    assert text == "\n\n".join(["High water & mud", (LONG * 2).strip(), "Short.", "one", "two", (LONG * 3).strip()])


@pytest.mark.parametrize(
    ("html", "text"),
    [(None, ""), ("", ""), ("plain", "plain"), ("<p>a &lt; b < c<p>&nbsp;d", "a < b < c\n\nd"), ("<nav>x</nav>", ""), ("<p>a</p><a href='", "a"), ("<![if x]>b", "b")],
)
def test_odd_pages(html, text):
    assert page_text.main_text(html) == text


def test_broken_markup_never_fails_and_long_pages_stay_fast():
    draw = random.Random(2)
    parts = ["<", ">", "<!", "<!--", "<![", "]]>", "<?", "p", '"', "=", "&#", "x;", "</", "<p>", "</p>", "<script>", "<td>", "<![foo["]
    for _ in range(3000):
        page_text.main_text("".join(draw.choices(parts, k=draw.randrange(30))))
    for part in ("<!--", "<a ", '<a href="', "<div>"):
        page_text.main_text(part * 50_000)


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>ab</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in page_text.extract_main_text(pages).collect()] == [(1, "<p>ab</p>", "ab"), (2, None, "")]
