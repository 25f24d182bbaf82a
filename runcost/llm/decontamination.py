"""Find passages of a benchmark in documents, edited ones included.

An edit breaks two of an item's pairs of neighbouring words at most. So of any 2 e + 1 pairs, one is left after
e edits: the rarest ones of each item are looked up in the documents, and the words around each place are
checked by exact edit distance if they hold enough pairs. No passage within the allowed edits is missed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from runcost.llm.shingles import mixed, word_hashes
from runcost.llm.text_columns import BODY, map_batches, slices

#: Share of an item's words that must remain after edits.
SIMILARITY = 0.8
#: Shorter items say too little to be told from common phrases; they are left out.
MIN_WORDS = 5
#: Items that are searched for in one pass over the documents.
ITEMS_A_PASS = 20_000


def allowed_edits(words: int) -> int:
    return math.floor((1 - SIMILARITY) * words + 1e-9)


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the next one."""
    return mixed(words[:-1]) ^ words[1:]


def window_hashes(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of windows by content and length, from running sums, so that repeats are checked once."""
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), base, np.uint64)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(words), pow(base, -1, 1 << 64), np.uint64)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64)]
    return mixed((sums[stops] - sums[starts]) * inverse[starts] + mixed((stops - starts).astype(np.uint64)))


def best_match(item: list[int], text: list[int]) -> int:
    """The least edit distance of ``item`` to any part of ``text``.

    Word by word, with a column of the distance table held in the bits of two integers.
    """
    high, mask = 1 << (len(item) - 1), (1 << len(item)) - 1
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    up, down, score = mask, 0, len(item)
    best = score
    for word in text:
        equal = where.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        right_up, right_down = down | ~(across | up) & mask, up & across
        score += bool(right_up & high) - bool(right_down & high)
        right_up, right_down = right_up << 1 & mask, right_down << 1 & mask
        vertical = equal | down
        up, down = right_down | ~(vertical | right_up) & mask, right_up & vertical
        best = min(best, score)
    return best


def match_start(item: list[int], text: list[int], distance: int) -> int:
    """The last place from which ``text`` still holds ``item`` at its least edit distance, ``distance``."""
    return bisect_left(range(1, len(text) + 1), True, key=lambda start: best_match(item, text[start:]) > distance)


@dataclass
class Items:
    """Benchmark items as word hashes, with their pairs of neighbouring words."""

    names: list
    words: list[np.ndarray]
    known: np.ndarray  # sorted hashes of all pairs
    pairs: np.ndarray  # the pairs of all items, one item after the other, as places in ``known``

    @classmethod
    def of(cls, names: list, texts: list[bytes]) -> Items | None:
        hashes, counts = word_hashes(texts)
        parts = np.split(hashes, np.cumsum(counts)[:-1]) if texts else []
        kept = [i for i, n in enumerate(counts) if n >= MIN_WORDS]
        if not kept:
            return None
        words = [parts[i] for i in kept]
        known, pairs = np.unique(np.concatenate([word_pairs(w) for w in words]), return_inverse=True)
        return cls([names[i] for i in kept], words, known, pairs)

    def stretches(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and the stretches (start, stop) of ``words`` that may hold them, in order.

        ``begins`` and ``ends`` give the bounds of each word's document.
        """
        sizes = np.array([len(w) for w in self.words])
        edits = np.array([allowed_edits(n) for n in sizes.tolist()])
        pairs = word_pairs(words)
        place = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        at = np.flatnonzero((self.known[place] == pairs) & (ends[:-1] - np.arange(len(pairs)) > 1))
        at = at[np.argsort(place[at], kind="stable")]
        edges = np.searchsorted(place[at], np.arange(len(self.known) + 1))
        seen = np.diff(edges)
        # The rarest pairs of each item, by how often these documents have them.
        first = np.cumsum(sizes - 1) - (sizes - 1)
        of = np.repeat(np.arange(len(sizes)), sizes - 1)
        order = np.lexsort((seen[self.pairs], of))
        rare = order[np.arange(len(order)) - first[of] <= 2 * edits[of]]
        times = seen[self.pairs[rare]]
        pair = np.repeat(rare, times)
        rank = np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        where, item = at[edges[self.pairs[pair]] + rank], of[pair]
        start = where - (pair - first[item])
        starts = np.maximum(start - edits[item], begins[where])
        stops = np.minimum(start + sizes[item] + edits[item], ends[where])
        item, starts, stops = np.unique(np.stack([item, starts, stops], axis=1), axis=0).T
        # Enough pairs of any item must be there, then enough of items of this length.
        met = np.sort(at)
        held = lambda places, a, b: np.searchsorted(places, b - 1) - np.searchsorted(places, a)
        enough = held(met, starts, stops) >= (sizes - 1 - 2 * edits)[item]
        item, starts, stops = item[enough], starts[enough], stops[enough]
        enough = np.zeros(len(item), dtype=bool)
        for n in np.unique(sizes[item]).tolist():
            owned = np.zeros(len(self.known), dtype=bool)
            owned[self.pairs[sizes[of] == n]] = True
            own = np.flatnonzero(sizes[item] == n)
            enough[own] = held(met[owned[place[met]]], starts[own], stops[own]) >= n - 1 - 2 * allowed_edits(n)
        return item[enough], starts[enough], stops[enough]

    def find(self, texts: list[bytes]) -> list[tuple[int, int, float, int]]:
        """Rows (text, item, similarity, first word) of each text's items, by their best places."""
        words, counts = word_hashes(texts)
        if not len(words):
            return []
        ends = np.cumsum(counts)
        items, starts, stops = self.stretches(words, np.repeat(ends - counts, counts), np.repeat(ends, counts))
        if not len(items):
            return []
        # Repeated passages are checked once.
        contents = np.stack([items.astype(np.uint64), window_hashes(words, starts, stops)], axis=1)
        _, first, same = np.unique(contents, axis=0, return_index=True, return_inverse=True)
        by_content = np.argsort(same, kind="stable")
        edges = np.searchsorted(same[by_content], np.arange(len(first) + 1))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for content, at in enumerate(first.tolist()):
            item = int(items[at])
            own, stretch = self.words[item].tolist(), words[starts[at] : stops[at]].tolist()
            distance = best_match(own, stretch)
            if distance > allowed_edits(len(own)):
                continue
            places = starts[by_content[edges[content] : edges[content + 1]]] + match_start(own, stretch, distance)
            texts_of = np.searchsorted(ends, places, side="right")
            for text, place in zip(texts_of.tolist(), (places - ends[texts_of] + counts[texts_of]).tolist(), strict=True):
                found = (1 - distance / len(own), -place)
                best[text, item] = max(found, best.get((text, item), found))
        return [(text, item, similarity, -place) for (text, item), (similarity, place) in sorted(best.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item``, ``similarity``, ``first_word``.

    ``similarity`` is one less the edits per word of the item (words replaced, inserted or left out) in the
    passage that fits best, and at least 0.8; ``first_word`` is where that passage starts. Case and punctuation don't count. Null texts and items of fewer than five words match nothing. Repeated rows
    give repeated results. Large benchmarks take several passes.
    """
    schema = StructType(
        [StructField("key", docs.schema[key].dataType), StructField("item", benchmark.schema[item].dataType)]
        + [StructField("similarity", DoubleType()), StructField("first_word", LongType())]
    )
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.lower(text).cast("binary").alias(BODY))
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.lower(item_text).cast("binary").alias("text")).distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_A_PASS))
    found = docs.sparkSession.createDataFrame([], schema)
    for turn in range(passes):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).orderBy("item", "text").toArrow()
        known = Items.of(table.column("item").to_pylist(), table.column("text").to_pylist())
        if known is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            form = to_arrow_schema(schema)
            for batch in batches:
                for part in slices(batch, BODY):
                    hits = shared.value.find(part.column(BODY).to_pylist())
                    keys = part.column("key").take(pa.array([h[0] for h in hits], pa.int64()))
                    columns = [keys, [shared.value.names[h[1]] for h in hits], [h[2] for h in hits], [h[3] for h in hits]]
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, form, strict=True)], names=form.names
                    )

        found = found.union(map_batches(rows, search, schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "similarity", "first_word")
