"""The text operators against brute force, the tokenizer libraries and odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    licences,
    ngram_join,
    personal_data,
    sharding,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, digest string, component string, ids string, score double"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts):
    """Documents with further columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None, "y", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark):
    return table(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "ab\n"), (5, "ab\n"), (6, "z " * 40000), (None, "lone")])


@pytest.fixture(scope="module")
def no_rows(spark):
    return table(spark, [])


OPERATORS = [
    byte_bpe.encoded_texts,
    token_counts.count_tokens,
    exact_dedup.duplicate_report,
    licences.find_licences,
    ngram_join.near_duplicates,
    lambda docs: toxicity.score_toxicity(docs, toxicity.fit([], [])),
    lambda docs: personal_data.tag_personal_data(docs, personal_data.SpanField()),
    lambda docs: sharding.assign_shards(docs, "doc_id", [1.0, 2.0]),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_and_empty_tables_give_one_row_each(odd_rows, no_rows, operator):
    assert operator(odd_rows).count() == 8
    assert operator(no_rows).count() == 0


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    docs = table(spark, [(3, "a b"), (1, "ab"), (2, "a  b"), (4, "a\n b"), (9, None), (8, " ")])
    report = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_report(docs).collect()}
    assert report[1] == (2, 4, False) and report[2] == (2, 4, True)
    assert report[9] == (8, 2, False)
    assert {r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()} == {2, 8}


def test_a_repeated_record_stays_once(spark):
    docs = table(spark, [(1, "ab"), (1, "ab")])
    assert exact_dedup.drop_duplicates(docs).collect() == docs.limit(1).collect()


def test_near_duplicates_match_brute_force(spark):
    texts = []
    for group in range(12):
        words = prose(group, 60 + 10 * group)
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[random.Random(group * 10 + copy).randrange(len(words))] = f"new{copy}"
            texts.append((group * 10 + copy, " ".join(changed)))
    sets = {i: set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for i, t in texts}
    expected = {i: i for i in sets}
    for _ in sets:  # repeated until every label has spread
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    expected[a] = expected[b] = min(expected[a], expected[b])
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(table(spark, texts)).collect()}
    assert found == expected


def test_reparameterised_question_is_found_only_with_consistent_slots(spark):
    question = "a farmer sells 12 crates of ripe plums and packs 12 more crates before the market closes at noon"
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = table(spark, [(1, "so " + question.replace("12", "40")), (2, "so " + question.replace("12", "40", 1)), (3, " ".join(prose(1, 50)))])
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, 7)]


def test_short_questions_with_a_word_replaced_are_all_found(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # words with digits would count as numbers
    questions = [[f"q{i}x{k}".translate(letters) for k in range(16)] for i in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(q)) for i, q in enumerate(questions)], "item_id long, text string")
    docs = table(spark, [(i, " ".join([*prose(i, 60), *q[:8], "other", *q[9:], *prose(i + 50, 60)])) for i, q in enumerate(questions)])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()) == [(i, i) for i in range(40)]


QUESTION = "a baker has 12 trays with warm rolls and later sells 12 of them for cash"


@pytest.mark.parametrize(
    "text, covered",
    [
        (QUESTION.replace("12", "40"), 1.0),
        (QUESTION.replace("12", "40", 1).replace("12", "55").replace("warm", "very warm"), 12 / 16),  # what follows the first number
        (QUESTION.replace("12", "40", 1), 12 / 16),
        (" ".join([*QUESTION.split()[:8], *["x"] * 300, *QUESTION.split()[8:]]), 0.0),  # two halves, far apart
        (" ".join(reversed(QUESTION.split())), 0.0),
    ],
)
def test_a_question_stands_in_one_stretch_with_consistent_slots(text, covered):
    assert decontamination.coverage(QUESTION, f"so {text} then") == covered


def common_words(a, b):
    """The length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_found_questions_equal_comparing_every_stretch(spark):
    chance = random.Random(5)
    words = ["ash", "birch", "cedar", "elm", "fir", "holly", "larch", "maple", "oak", "pine", "rowan", "yew"]
    questions = [chance.choices(words, k=chance.randint(12, 20)) for _ in range(12)]
    texts = []
    for _ in range(60):
        copy = list(chance.choice(questions))
        for _ in range(chance.randint(0, 5)):
            at = chance.randrange(len(copy))
            copy[at : at + chance.randint(0, 1)] = chance.choices(words, k=chance.randint(0, 1))
        texts.append(chance.choices(words, k=30) + copy + chance.choices(words, k=30))
    expected = {}
    for d, text in enumerate(texts):
        for q, question in enumerate(questions):
            share = max(common_words(question, text[s : s + int(len(question) / 0.8)]) for s in range(len(text))) / len(question)
            windows = [{tuple(x[i : i + 6]) for i in range(len(x) - 5)} for x in (question, text)]
            if share >= 0.8 and windows[0] & windows[1]:
                expected[d, q] = share
    benchmark = spark.createDataFrame([(q, " ".join(x)) for q, x in enumerate(questions)], "item_id long, text string")
    found = decontamination.contaminated(table(spark, [(d, " ".join(x)) for d, x in enumerate(texts)]), benchmark).collect()
    assert len(expected) > 20 and {(r.doc_id, r.item_id): r.covered for r in found} == pytest.approx(expected)


def test_tables_of_numbers_are_no_candidates(spark):
    benchmark = spark.createDataFrame([(1, "add 1 2 3 4 5 6 7 8 and name the sum")], "item_id long, text string")
    numbers = " ".join(map(str, range(100_000)))
    docs = table(spark, [(1, numbers), (2, f"{numbers} add 9 8 7 6 5 4 3 2 and name the sum")])
    assert [(r.doc_id, r.covered) for r in decontamination.contaminated(docs, benchmark).collect()] == [(2, 1.0)]


def test_new_shard_takes_records_only_into_itself(spark):
    keys = spark.range(5000).withColumnRenamed("id", "key")
    moved = keys.select(
        sharding.rendezvous_shard(F.col("key"), [1.0] * 4).alias("old"), sharding.rendezvous_shard(F.col("key"), [1.0] * 5).alias("new")
    ).where("old <> new")
    assert 800 < moved.count() < 1200 and moved.where("new <> 4").count() == 0
    slots = sharding.assign_shards(keys, "key", [1.0, 3.0]).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("top"), F.count_distinct("slot").alias("slots"))
    assert all(r.n == r.slots == r.top + 1 for r in slots.collect())


ODD_TEXTS = ["", " ", "   ", "a  b ", "▁ ▁a", "<s></s>", "\x1c\x1d a", "a" * 900, " " * 90, "don't\r\n\n stop", "日本語 한글 😀", "́x ½ 12٣"]


def test_encoding_equals_the_library_and_decodes_to_the_text():
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.vocabulary(byte_bpe.tokenizer_file(byte_bpe.VOCABULARY))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for text in [*ODD_TEXTS, " ".join(prose(5, 300))]:
        ids = [i for piece in byte_bpe.PIECES.findall(text) for i in vocabulary.encode_piece(piece)]
        assert ids == library.encode_ordinary(text)
        assert b"".join(vocabulary.tokens[i] for i in ids).decode() == text


def test_odd_rows_decode_to_their_texts(odd_rows):
    rows = byte_bpe.encode(odd_rows, decoded=True).collect()
    assert all(r.decoded.decode() == (r.text or "") for r in rows)


def test_edits_and_appends_equal_encoding_anew():
    vocabulary = byte_bpe.vocabulary(byte_bpe.tokenizer_file(byte_bpe.VOCABULARY))
    draw = random.Random(1)
    for _ in range(100):
        data = "".join(draw.choices("the anonly ß", k=60)).encode()
        start = draw.randrange(50)
        table_before = vocabulary.last_tokens(data)
        edited, changed = vocabulary.replace(data, table_before, start, start + 4, b"xthe")
        assert changed == vocabulary.last_tokens(edited)
        assert vocabulary.last_tokens(data + b" end", table_before) == vocabulary.last_tokens(data + b" end")


def test_token_counts_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = token_counts.tokenizer_file(token_counts.MODEL)
    library, counts = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.PieceCounts(path)
    for text in ODD_TEXTS:
        assert counts.tokens(text) == len(library.encode(text))


def test_personal_data_patterns_and_learned_spans():
    text = "mail a.b@x.org, ip 10.0.0.255 not 10.0.0.256, card 4539 1488 0343 6467, call +1 (017) 555-7713"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@x.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")]
    examples = []
    for i in range(30):
        number = f"({i + 100}) 555-77{i + 10}"
        examples += [(number, [("phone", 0, len(number))]), (f"{i + 1000}-{i}-12 {i}", [])]
    field = personal_data.SpanField().learn(examples)
    base, spans = personal_data.find_spans("call (917) 555-1234 now", field)
    assert base == [] and spans == [("phone", 5, 19)]


def test_a_number_beside_an_address_is_still_found():
    """The numbers are made up."""
    examples = []
    for i in range(30):
        number = f"+1 ({i + 100}) 555-77{i + 10}"
        examples += [(number, [("phone", 0, len(number))]), (f"{i + 1000}-{i}-12 {i}", [])]
    field = personal_data.SpanField().learn(examples)
    text = "+1 (826) 555-4081 190.137.223.204 +1 (917) 555-1234"
    base, spans = personal_data.find_spans(text, field)
    assert base == [("ip", 18, 33), ("phone", 34, 51)]
    assert spans == [("ip", 18, 33), ("phone", 0, 17), ("phone", 34, 51)]


@pytest.fixture(scope="module")
def number_field():
    """Learned from made-up phone numbers and addresses that are spelled out."""
    examples = []
    for i in range(30):
        host = " dot ".join(["mail", f"host{i}", "co", "org", "uk"][i % 4 :])
        number, address = f"({i + 100}) 555-77{i + 10}", f"ann.lee{i} at {host}"
        examples += [(number, [("phone", 0, len(number))]), (address, [("email", 0, len(address))]), (f"{i + 1000}-{i}-12 {i}", [])]
    return personal_data.SpanField().learn(examples)


@pytest.mark.parametrize("front", ["", "999 ", "1 22 333 ", "7 " * 300])
def test_numbers_of_a_long_list_are_found_behind_any_text(number_field, front):
    numbers = [f"({200 + i}) 555-{4000 + i}" for i in range(200)]
    text = front + " ".join(numbers)
    _, spans = personal_data.find_spans(text, number_field)
    assert [text[a:b] for _, a, b in spans if a >= len(front)] == numbers


def test_spelled_out_addresses_are_found_whole(number_field):
    address = "jane.doe at mail dot example dot co dot uk"
    assert personal_data.find_spans(f"({address})", number_field)[1] == [("email", 1, 1 + len(address))]


@pytest.mark.parametrize("text", ["(917) 555-1234 22", "1 (917) 555-1234", "555-1234 917-555-1234", "a at b dot org", "12 34 56 78 90"])
def test_best_spans_equal_trying_all_sets_of_spans(number_field, text):
    borders = personal_data._borders(text)
    scores = {(a, b): number_field._score(features).max() for a, b, features in number_field._segments(text, borders)}

    def best(at):
        ways = [scores[a, b] + best(b) for a, b in scores if a == at]
        return max([best(at + 1), *ways]) if at < len(borders) - 1 else 0.0

    place = {border: i for i, border in enumerate(borders)}
    chosen = number_field.spans(text)
    assert sum(scores[place[a], place[b]] for _, a, b in chosen) == pytest.approx(best(0))


def test_licences_are_found_at_word_positions(spark):
    docs = table(spark, [(1, "Mit dem Wort. Released under the MIT-License; GNU General Public License."), (2, "mit ohne"), (3, "CC BY-NC, cc by")])
    found = {r.doc_id: r for r in licences.find_licences(docs.select("doc_id", "text")).collect()}
    assert sorted((p.start, p.label) for p in found[1].named) == [(6, "mit"), (8, "gpl")]
    assert not found[2].named and found[2].n_words == 2
    assert sorted(p.start for p in found[3].named) == [0, 3]


@pytest.mark.parametrize("edit", ["none", "changed", "added", "missing"])
def test_licence_texts_are_told_by_their_passages(spark, edit):
    chance, texts, labels = random.Random(3), [], {}
    for i, (label, passage, _) in enumerate(licences.PASSAGES * 4):
        words = passage.split()
        at = chance.randrange(1, len(words) - 1)
        if edit != "none":
            words[at : at + (edit != "added")] = [] if edit == "missing" else ["other"]
        texts.append((i, " ".join([*prose(i, 30), *words, *prose(i + 90, 30)])))
        labels[i] = [(30, label)]
    texts.append((1000, " ".join(sorted(" ".join(p for _, p, _ in licences.PASSAGES).split()))))  # the words alone tell nothing
    labels[1000] = []
    found = {r.doc_id: r for r in licences.find_licences(table(spark, texts)).collect()}
    assert {i: [p.label for p in r.implied] for i, r in found.items()} == {i: [x for _, x in p] for i, p in labels.items()}
    assert all(abs(p.start - 30) <= 2 for r in found.values() for p in r.implied)  # "and/or" is two words


def test_named_licences_equal_looking_at_every_word(spark):
    chance, words = random.Random(8), ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "MIT", "x"]
    texts = [(i, "".join(w + chance.choice(" -\n.") for w in chance.choices(words, k=200)) + "GNU General-Public License") for i in range(60)]
    found = {r.doc_id: r for r in licences.find_licences(table(spark, texts)).collect()}
    for i, text in texts:
        cut = text.lower().replace("-", " ").replace(".", " ").split()
        expected = [(k, label) for phrase, label in licences.NAMED.items() for k in range(len(cut)) if cut[k : k + len(phrase.split())] == phrase.split()]
        assert sorted((p.start, p.label) for p in found[i].named) == sorted(expected) and found[i].n_words == len(cut)


def test_toxicity_generalises_to_unseen_forms():
    rude = ["vordakel", "vordakin", "vordakos", "vordaken", "vordakum"]
    texts = [" ".join(prose(i, 60) + ([rude[i % 4]] * 2 if i % 4 == 0 or i % 5 == 0 else [])) for i in range(300)]
    model = toxicity.fit(texts, [int(i % 4 == 0 or i % 5 == 0) for i in range(300)])
    pulls = toxicity.Remembered(model.word_pull)
    clean = [model.score(" ".join(prose(1000 + i, 60)), pulls) for i in range(40)]
    unseen = [model.score(" ".join([*prose(2000 + i, 60), rude[4], rude[4]]), pulls) for i in range(40)]
    assert np.mean(np.array(clean) < 0.3) > 0.9 and np.mean(np.array(unseen) >= 0.3) > 0.9
