"""Operators that judge texts one by one, against plain Python versions on small rows."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runcost.llm import context_trees
from runcost.llm.language import fit_languages, identify_language
from runcost.llm.quality import LineLabeller, count_rules, fit_line_labeller, judge_quality, line_features
from runcost.llm.secret_scan import checksum62, find_secrets, scan_secrets
from runcost.llm.tables import labelled_texts
from runcost.llm.token_counts import count_tokens
from runcost.llm.toxicity import fit_examples, score_toxicity
from runcost.llm.url_filter import filter_urls

ENGLISH = "the ship went over the water with the wind and the men were singing"
GERMAN = "das schiff fuhr über das wasser und der wind sang mit den männern"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, short, repeated and long texts, beside columns with clashing names."""
    texts = [None, "", " \n\t", "é", ENGLISH, ENGLISH, (GERMAN + "\n") * 3000, "123 456"]
    rows = [(i, t, None if i == 4 else "x", 0.5, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, __body string")


def test_language_follows_the_statistics(spark, odd_docs):
    rng = random.Random(1)
    rows = [(" ".join(rng.sample(t.split(), 8)), lang) for t, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs)
    found = identify_language(docs, model, keep=["lang"]).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in found)
    odd = {r.doc_id: r.lang_pred for r in identify_language(odd_docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2, 4, 6, 7)] == ["und", "und", "und", "en", "de", "und"]
    assert fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_language(odd_docs, None).collect()} == {"und"}


def _expected_secrets(text):
    """The base kinds by whole-text expressions."""
    assign = re.compile(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[0], ("assign", "access", "hex").index(s[2])))


def test_secrets_equal_a_full_search(spark, odd_docs):
    # All credentials here are made up for the test.
    rng = random.Random(2)
    parts = ["token", "Password", "api_key", "APIKEY", " = ", ":", '"', "'", "AKIA", "ABCD1234EFGH5678", "é", " ", "\n", "deadbeef", "0123456789", "DEAD", "x", "="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert find_secrets(text.encode()) == _expected_secrets(text), text
    body = b"a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    assert find_secrets(b"see ghp_" + body + checksum62(body)) == [(4, 44, "github")]
    assert find_secrets(b"see ghp_" + body + b"000000") == []
    assert scan_secrets(odd_docs).where("spans = ''").count() == 8


def _expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark, odd_docs):
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(["a", "é", "#", " ", "\n", "b c ", " ", "\x1c"], k=rng.randrange(40)))
        assert count_rules(text.encode()) == _expected_counts(text), text
    good = [("\n".join(" ".join(rng.sample(ENGLISH.split(), 9)) for _ in range(4)), 1) for _ in range(30)]
    bad = [("\n".join("### ".join(rng.sample(ENGLISH.split(), 9)) for _ in range(4)), 0) for _ in range(30)]
    docs = spark.createDataFrame(good + bad, "text string, quality int")
    found = judge_quality(docs, fit_line_labeller(docs), keep=["quality"]).collect()
    assert all(r.kept == bool(r.quality) for r in found if not r.base_failed)
    odd = {r.doc_id: r.kept for r in judge_quality(odd_docs, None).collect()}
    assert odd == {0: False, 1: False, 2: False, 3: False, 4: True, 5: True, 6: False, 7: False}


def test_labels_of_lines_are_the_likeliest_of_all():
    rng = np.random.default_rng(5)
    for _ in range(50):
        labeller = LineLabeller(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
        sizes = rng.integers(1, 7, size=4)
        features = rng.normal(size=(sizes.sum(), 3))
        expected = []
        for own in np.split(features @ labeller.emit, np.cumsum(sizes)[:-1]):
            score = lambda path, own=own: own[range(len(path)), path].sum() + sum(labeller.move[a, b] for a, b in zip(path, path[1:]))
            expected += max(itertools.product((0, 1), repeat=len(own)), key=score)
        assert labeller.decode(features, sizes).tolist() == expected


def test_one_document_holds_content_and_boilerplate(spark):
    rng = random.Random(6)
    line = lambda mark: mark.join(rng.sample(ENGLISH.split(), 9))
    good = [("\n".join([line(" ") for _ in range(6)] + [line(" ### ")]), 1) for _ in range(40)]
    bad = [("\n".join([line(" ")] + [line(" ### ") for _ in range(6)]), 0) for _ in range(40)]
    model = fit_line_labeller(spark.createDataFrame(good + bad, "text string, quality int"))
    marks = [" ", " ", " ### ", " ### ", " ### ", " ", " "]
    features = line_features("\n".join(map(line, marks)).encode())
    assert model.decode(features, np.array([7])).tolist() == [int(m == " ") for m in marks]


def test_token_counts_equal_the_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(90, "a<|endoftext|>b  c"), (91, "x꟎ ՘ 9"), (92, "don't\r\n  stop ١٢")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in count_tokens(docs, path).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False)), r.doc_id
        assert r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 1024)


def test_toxicity_learns_from_examples(spark, odd_docs):
    rng = random.Random(4)
    rows = [(" ".join(rng.sample(ENGLISH.split(), 9) + (["blorg", "fnarg"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    index = fit_examples(docs)
    assert all(r.predicted == r.toxic for r in score_toxicity(docs, index, keep=["toxic"]).collect())
    assert score_toxicity(odd_docs, index).where("predicted = 0 and score between 0 and 1").count() == 8
    assert fit_examples(docs.where("toxic = 0")) is None and score_toxicity(odd_docs, None).count() == 8


def test_rare_bytes_keep_their_own_costs(spark):
    """Two made-up classes share all frequent characters and differ in one rare sign."""
    common = "".join(map(chr, range(32, 127))) * 3
    trees = context_trees.fit(spark.createDataFrame([("x", common + "§"), ("y", common + "¶")], "label string, text string"), "text", "label")
    bits = trees.code_lengths(["§".encode(), "¶".encode()])
    assert bits[0, 0] < bits[0, 1] and bits[1, 1] < bits[1, 0]


def test_urls_follow_rules_then_models(spark):
    urls = ["http://Spam.net/es/1", "https://good.com?x", "https://good.com/a#b", "x", None, "http://evilnet/es/", "http://a.org/es/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert [found[i].rule for i in range(7)] == ["net/es/", None, "com/", None, None, None, None]
    assert (found[0].host, found[0].path, found[1].path) == ("spam.net", "/es/1", "")
    assert found[0].verdict == "block" and found[2].verdict == "allow" and found[4].verdict == "block"
    assert filter_urls(pages, {}).where(F.col("verdict") == "allow").count() == 6


def test_labelled_texts_are_drawn_before_texts_are_read(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit(7).alias("toxic"))
    labels = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, F.col("id") % 2).alias("toxic"))
    found = labelled_texts(docs, labels, "toxic", 500)
    assert 400 < found.count() < 600 and found.where("toxic <> substring(text, 6) % 2").isEmpty()
    assert labelled_texts(docs, labels, "toxic", 3000).count() == 3000
    assert labelled_texts(docs, labels.limit(0), "toxic", 10).count() == 0
