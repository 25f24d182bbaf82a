"""Score toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over the terms that tell toxic examples from others. The
nearest examples by exact cosine come from an inverted index with block maxima, which skips blocks
that cannot hold one of them. Their labels, weighted by similarity, give the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField

from runcost.llm.text_columns import BODY, annotate, map_batches, slices

#: Labelled rows that the index is fitted on at most, give or take a few.
MAX_EXAMPLES = 20_000
#: Terms in the index at most.
MAX_TERMS = 5_000
#: A term joins the index if it is this many times as frequent in toxic examples as in others, and
#: the difference is this unlikely to be chance (log-likelihood ratio).
MIN_LIFT, MIN_RATIO = 3.0, 15.0
#: Weight of the overall toxic share beside a vector's own examples.
PRIOR = 0.2
NEIGHBOURS = 16
BLOCK = 64

#: Bytes at the start of a longer word that make a term of their own.
STEM_BYTES = (4, 6)

_PUNCTUATION = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))


def terms_of(text: bytes, known: Set[bytes] | None = None) -> Counter:
    """The terms of a lower-case UTF-8 text with their counts; only those in ``known``, if given.

    Terms are its words (runs of letters and digits; bytes beyond ASCII count as letters) and the
    beginnings that longer words share. A beginning that occurs 2 or 4 times makes a term of its own
    for each, so that a text full of such words differs from one that has a single one.
    """
    words = text.translate(_PUNCTUATION).split()
    found = Counter(words if known is None else filter(known.__contains__, words))
    for size in STEM_BYTES:
        stems = Counter([w[:size] + b"*" for w in words if len(w) > size])
        for stem in stems if known is None else stems.keys() & known:
            found[stem] = 1
            for level in (2, 4):
                if stems[stem] >= level:
                    found[stem + b"%d" % level] = 1
    return found


class ExampleIndex:
    """Distinct example vectors with their label counts, searchable by cosine."""

    def __init__(self, terms: list[bytes], rows: list[tuple[list[int], list[int], int, int]]) -> None:
        """``rows`` holds, per distinct vector, its term ids, their counts, its examples and its toxic ones."""
        self.terms = {t: i for i, t in enumerate(terms)}
        n = np.array([r[2] for r in rows], dtype=float)
        toxic = np.array([r[3] for r in rows], dtype=float)
        self.base = (toxic.sum() + 1) / (n.sum() + 2)
        blank = np.array([not r[0] for r in rows], dtype=bool)
        self.blank = (toxic[blank].sum() + self.base) / (n[blank].sum() + 1)
        self.votes = (toxic + PRIOR * self.base) / (n + PRIOR)
        frequency = np.zeros(len(terms))
        for ids, _, size, _ in rows:
            frequency[ids] += size
        self.idf = 1 + np.log((1 + n.sum()) / (1 + frequency))
        self.blocks = -(-len(rows) // BLOCK)
        lists: list[list[tuple[int, float]]] = [[] for _ in terms]
        for row, (ids, counts, _, _) in enumerate(rows):
            for i, w in zip(ids, self._weights(ids, counts), strict=True):
                lists[i].append((row, w))
        self.postings = [(np.array([r for r, _ in p], dtype=np.int64), np.array([w for _, w in p])) for p in lists]
        self.maxima = np.zeros((len(terms), self.blocks), dtype=np.float32)
        for i, (at, weights) in enumerate(self.postings):
            np.maximum.at(self.maxima[i], at // BLOCK, np.nextafter(weights.astype(np.float32), np.float32(2)))

    def _weights(self, ids: Sequence[int], counts: Sequence[int]) -> np.ndarray:
        weights = (1 + np.log(np.asarray(counts, dtype=float))) * self.idf[list(ids)]
        return weights / max(np.linalg.norm(weights), 1e-12)

    def nearest(self, ids: Sequence[int], counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the NEIGHBOURS nearest vectors that share a term, nearest first; ties by row."""
        weights = self._weights(ids, counts)
        bound = weights @ self.maxima[list(ids)]
        order = np.argsort(-bound, kind="stable")
        cosines = np.zeros(self.blocks * BLOCK)
        done, floor = np.zeros(self.blocks, dtype=bool), 0.0
        for start, stop in ((0, 4), (4, None)):
            chosen = np.zeros(self.blocks, dtype=bool)
            chosen[order[start:stop]] = True
            chosen &= (bound >= floor) & (bound > 0) & ~done
            for i, w in zip(ids, weights, strict=True):
                at, own = self.postings[i]
                inside = chosen[at // BLOCK]
                cosines[at[inside]] += w * own[inside]
            done |= chosen
            floor = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0.0
        found = np.flatnonzero((cosines > 0) & (cosines >= floor))
        found = found[np.lexsort((found, -cosines[found]))][:NEIGHBOURS]
        return found, cosines[found]

    def vector(self, text: bytes) -> tuple[tuple[int, ...], tuple[int, ...]]:
        pairs = sorted((self.terms[t], n) for t, n in terms_of(text, self.terms.keys()).items() if t in self.terms)
        return tuple(i for i, _ in pairs), tuple(n for _, n in pairs)

    def score(self, ids: tuple[int, ...], counts: tuple[int, ...]) -> float:
        if not ids:
            return float(self.blank)
        rows, cosines = self.nearest(ids, counts)
        weights = cosines**2
        return float((weights @ self.votes[rows] + 0.1 * self.base) / (weights.sum() + 0.1))


def _ratio(a: np.ndarray, b: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """Log-likelihood ratio of the counts a of toxic and b of clean examples against equal rates."""
    rate = (a + b) / (toxic + clean)
    part = lambda k, e: np.where(k > 0, k * np.log(np.maximum(k, 1e-12) / np.maximum(e, 1e-12)), 0)
    return 2 * (part(a, toxic * rate) + part(b, clean * rate))


def fit_examples(docs: DataFrame, text: str = "text", toxic: str = "toxic") -> ExampleIndex | None:
    """Index labelled rows (1 toxic, 0 not); null labels are left out, a null text counts as empty.

    Beyond MAX_EXAMPLES rows, a pseudo-random share of them is used. Without both labels there is no
    index and the result is None.
    """
    rows = docs.where(F.col(toxic).isin(0, 1)).select(F.coalesce(F.lower(text), F.lit("")).alias("text"), F.col(toxic).cast("int").alias("y"))
    sizes = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    if len(sizes) < 2:
        return None
    share = min(1.0, MAX_EXAMPLES / sum(sizes.values()))
    rows = rows.where(F.pmod(F.xxhash64("text", "y"), F.lit(1 << 20)) < share * (1 << 20))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[Counter] = [Counter(), Counter()]
        for batch in batches:
            for part in slices(batch, BODY):
                for y, body in zip(part.column("y").to_pylist(), part.column(BODY).to_pylist(), strict=True):
                    found[y].update(terms_of(body).keys())
        words = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), *(pa.array([found[y][w] for w in words], pa.int64()) for y in (1, 0))], names=["term", "a", "b"]
        )

    sums = (
        map_batches(rows.select("y", F.col("text").cast("binary").alias(BODY)), tally, "term binary, a long, b long")
        .groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a >= 3").toArrow()
    )
    toxic_n, clean_n = sizes[1] * share, sizes[0] * share
    a, b = (sums.column(c).to_numpy().astype(float) for c in "ab")
    ratio = _ratio(a, b, toxic_n, clean_n)
    fits = np.flatnonzero((ratio >= MIN_RATIO) & (a / toxic_n >= MIN_LIFT * b / clean_n))
    words = sums.column("term").to_pylist()
    chosen = sorted(fits, key=lambda i: (-ratio[i], words[i]))[:MAX_TERMS]
    terms = sorted({words[i] for i in chosen} | {words[i].partition(b"*")[0] + b"*" for i in chosen if b"*" in words[i]})
    place = {t: i for i, t in enumerate(terms)}

    def vectors(texts: list[bytes | None]):
        found = [sorted((place[t], n) for t, n in terms_of(body, place.keys()).items() if t in place) for body in texts]
        return [[i for i, _ in f] for f in found], [[n for _, n in f] for f in found]

    added = [StructField("ids", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))]
    distinct = annotate(rows, "text", ["y"], added, vectors).groupBy("ids", "counts").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    found = distinct.orderBy("ids", "counts").toArrow().to_pylist()
    return ExampleIndex(terms, [(r["ids"], r["counts"], r["n"], r["y"]) for r in found])


def score_toxicity(docs: DataFrame, index: ExampleIndex | None, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``score``, ``predicted`` and ``evidence``, one row per row of ``docs``.

    ``predicted`` is 1 for a score of 0.5 or more. ``evidence`` lists the terms that the text shares
    with toxic examples. A text without such terms, an empty one or null included, gets the toxic
    share of examples like it. Without an index, scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(texts: list[bytes | None]):
        if shared.value is None:
            return [0.0] * len(texts), [0] * len(texts), [""] * len(texts)
        examples = shared.value
        names = list(examples.terms)
        found = [examples.vector(t or b"") for t in texts]
        known = {v: examples.score(*v) for v in set(found)}
        scores = [known[v] for v in found]
        return scores, [int(s >= 0.5) for s in scores], [",".join(names[i].decode("utf-8", "replace") for i in ids) for ids, _ in found]

    lowered = docs.select(*keep, F.lower(text).alias("__lower"))
    added = [StructField("score", DoubleType()), StructField("predicted", IntegerType()), StructField("evidence", StringType())]
    return annotate(lowered, "__lower", keep, added, judge)
