"""Operators that compare documents with each other or a benchmark, against brute force on small rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from runcost.llm.decontamination import Items, allowed_edits, best_match, find_passages
from runcost.llm.line_dedup import deduplicate_lines, signed_lines, similar_lines
from runcost.llm.mixing import mix_sources
from runcost.llm.similarity_join import join_similar
from runcost.llm.tables import Workspace

SCHEMA = "doc_id long, text string, source string, copy string, row string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Copies with a few changed words, exact copies, and odd texts; words are random letters."""
    rng, texts = random.Random(5), [None, "", "  \n ", "one two", "One, two!"]
    for _ in range(8):
        base = _words(rng, 60)
        for edits in (0, 0, 1, 1, 2, 5):
            copy = list(base)
            for at in rng.sample(range(60), edits):
                copy[at] = _words(rng, 1)[0]
            texts.append("\n".join(" ".join(copy[i : i + 20]) for i in (0, 20, 40)))
    return texts


@pytest.fixture(scope="module")
def docs(spark, corpus):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "x", "y") for i, t in enumerate(corpus)]
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def test_similar_documents_equal_brute_force(docs, corpus):
    sets = [_shingles(t) for t in corpus]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(sets))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in join_similar(docs).collect()}
    assert found == {i: (classes[i], len(links[i])) for i in range(len(sets))}
    assert join_similar(docs.limit(0)).count() == 0


def test_repeated_lines_stay_once(docs, corpus):
    found = {r.doc_id: r for r in deduplicate_lines(docs).collect()}
    assert [found[i].text for i in range(5)] == corpus[:5]
    assert found[5].text == corpus[5] and found[6].text == "" and found[6].lines_removed == 3
    left = [line for r in found.values() for line in (r.text or "").split("\n") if len(line.split()) >= 5]
    assert len(left) == len(set(left)) and found[5].copy == "x"
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_lines_with_changed_words_stay_once(spark):
    """Lines of made-up words with a fifth of their letters changed at most."""
    rng, rows = random.Random(8), []
    for i in range(300):
        line = _words(rng, 10 + i % 11)
        copy = list(line)
        for at in rng.sample(range(len(line)), 1 + (len(line) >= 15)):
            copy[at] = _words(rng, 1)[0]
        rows += [(i, " ".join(line)), (1000 + i, " ".join(copy))]
    found = {r.doc_id: r.lines_removed for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[i] for i in range(300))
    assert sum(found[1000 + i] for i in range(300)) >= 0.95 * 300


def test_a_chain_of_similar_lines_stays_once(spark):
    """Made-up lines that begin alike, each like the next one only, so that no line is like many others."""
    rng, rows = random.Random(3), []
    start = " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(10))
    end = ["".join(rng.choices("abcdefgh", k=2)) for _ in range(36)]
    for i in range(150):
        rows.append((i, f"{start} {' '.join(end)}"))
        for at in range(12):
            end[(12 * i + at) % 36] = "".join(rng.choices("abcdefgh", k=2))
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 0").collect()
    assert [r.doc_id for r in found] == [0]


def test_lines_with_typos_in_several_words_stay_once(spark):
    """Lines of twelve made-up words, and copies with one letter replaced in three of them."""
    rng, rows = random.Random(11), []
    for i in range(300):
        line = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(12)]
        copy = list(line)
        for at in rng.sample(range(12), 3):
            letter = rng.randrange(6)
            copy[at] = copy[at][:letter] + "x" + copy[at][letter + 1 :]
        rows += [(i, " ".join(line)), (1000 + i, " ".join(copy))]
    found = {r.doc_id: r.lines_removed for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[i] for i in range(300))
    assert sum(found[1000 + i] for i in range(300)) >= 0.98 * 300


def test_similar_lines_meet_beside_a_frequent_unlike_one(spark):
    """Two similar lines of made-up words share their long words with a third one that occurs more often."""
    rng, rows = random.Random(9), []
    for i in range(200):
        long = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(15)]
        changed = ["".join(rng.choices("abcdefgh", k=8)), *long[1:]]
        short, others = " ".join(rng.choices("abcdefghijklm", k=60)), " ".join(rng.choices("nopqrstuvwxyz", k=60))
        first, second, frequent = (" ".join([*words, end]) for words, end in ((long, short), (changed, short), (long, others)))
        rows += [(i, first), (1000 + i, second), (2000 + i, f"{frequent}\n{frequent}")]
    found = {r.doc_id: r.lines_removed for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[1000 + i] for i in range(200)) >= 0.98 * 200
    assert all(found[2000 + i] == 1 for i in range(200))


def test_unlike_lines_with_a_common_passage_store_no_pairs(spark):
    """Long lines of made-up words that quote one passage; every tenth has a copy with one word changed."""
    rng, rows = random.Random(12), []
    passage = [f"{a}{b}" for a, b in zip(_words(rng, 30), _words(rng, 30), strict=True)]
    for i in range(400):
        line = [*_words(rng, 40), *passage, *_words(rng, 30)]
        rows.append((i, " ".join(line)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*line[:-1], "changed"])))
    docs = spark.createDataFrame(rows, "key long, text string").selectExpr("key", "xxhash64(text) as body", "text")
    sizes = []

    class Counted(Workspace):
        def store(self, rows):
            table = super().store(rows)
            sizes.append(table.count())
            return table

    links = similar_lines(signed_lines(docs), docs, Counted(spark, "lines")).distinct()
    assert links.count() == 40
    assert max(sizes) <= 8 * len(rows)


def test_edited_passages_are_found(spark, docs):
    rng = random.Random(6)
    items = [(i, " ".join(_words(rng, 15 + i))) for i in range(20)] + [(20, None), (21, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for i, text in items[:20]:
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        rows.append((1000 + i, " ".join([*_words(rng, 30), *own, *_words(rng, 30)]).upper(), "s", "x", "y"))
    found = find_passages(docs.union(spark.createDataFrame(rows, SCHEMA)), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + i, i) for i in range(20)}
    assert all(r.first_word in range(26, 35) and r.similarity < 1 for r in found)
    assert find_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["insert", "delete"])
def test_passages_with_words_more_or_fewer_are_found(kind):
    rng = random.Random(10)
    items, texts = [_words(rng, n) for n in (5, 10, 20, 40, 100) for _ in range(20)], []
    for item in items:
        own = list(item)
        for _ in range(allowed_edits(len(item))):
            at = rng.randrange(2, len(own) - 1)
            own[at : at + (kind == "delete")] = _words(rng, 1) if kind == "insert" else []
        texts.append(" ".join([*_words(rng, 30), *own, *_words(rng, 30)]).encode())
    found = Items.of(list(range(100)), [" ".join(item).encode() for item in items]).find(texts)
    assert [(text, item) for text, item, *_ in found] == [(i, i) for i in range(100)]


def test_best_match_is_the_edit_distance_to_a_part():
    rng = random.Random(7)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(low, 12))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert best_match(item, text) == min(row)
    assert allowed_edits(15) == 3


def test_mixing_reaches_the_weights(spark, docs):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 18_000, "big").when(F.col("id") < 19_990, "mid").otherwise("rare").alias("source"))
    mixed = mix_sources(rows, {"big": 1, "mid": 2, "rare": 1}, key="id")
    shares = {r["source"]: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["big"] - 0.25) < 0.02 and abs(shares["mid"] - 0.5) < 0.03 and abs(shares["rare"] - 0.25) < 0.03
    assert mixed.exceptAll(mix_sources(rows, {"big": 1, "mid": 2, "rare": 1}, key="id")).isEmpty()
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "row", "copy"]
    assert mix_sources(docs, {"none": 1.0}).count() == 0 and mix_sources(docs.limit(0)).count() == 0
