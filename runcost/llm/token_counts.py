"""Count the tokens of whole texts under a byte-level BPE tokenizer.

Texts are cut into pre-tokens, which the tokenizer encodes one by one. A compact table of the most
frequent pre-tokens' lengths goes to every worker; pre-tokens outside it are encoded once and kept
in the worker's own cache. No pre-token is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from runcost.llm.text_columns import BODY, annotate, map_batches, slices

#: The split pattern of byte-level BPE tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in the shared table, and those that each task proposes for it.
TABLE_SIZE = 50_000
#: Pre-tokens that a worker remembers; a full cache starts afresh.
CACHE_SIZE = 1_000_000
#: Longer pre-tokens are encoded each time instead of being remembered.
CACHED_CHARS = 64


@cache
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _length(tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False))


def frequent_words(docs: DataFrame, text: str = "text", size: int = TABLE_SIZE) -> list[str]:
    """The most frequent words that follow a space, over all texts, with that space.

    Each task counts its own texts and proposes its ``size`` most frequent words, so a word is
    missed only if no task has it among these; that costs time, never a wrong count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch, BODY):
                for body in part.column(BODY).to_pylist():
                    found.update(body.split(b" ")[1:])
                if len(found) > 20 * size:
                    found = Counter(dict(found.most_common(10 * size)))
        top = [(w.decode(), n) for w, n in found.most_common(size) if len(w) <= CACHED_CHARS]
        top = [(w, n) for w, n in top if w.isalpha()]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    rows = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary").alias(BODY))
    totals = map_batches(rows, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), "word").limit(size).toArrow()
    return [" " + w for w in top.column("word").to_pylist()]


def _unsettled(tokenizer) -> frozenset[str]:
    """Characters that the tokenizer's Unicode tables class otherwise than this pattern's.

    Texts with one of them are encoded whole. Planes above the third hold no letters or digits.
    """
    import regex

    found, split = set(), regex.compile(PATTERN)
    for plane in range(0, 0x40000, 0x10000):
        points = [c for c in range(plane, plane + 0x10000) if not 0xD800 <= c < 0xE000]
        probe = "".join(f"a{chr(c)}1 {chr(c)} b;" for c in points)
        ours = {m.span() for m in split.finditer(probe)}
        theirs = {span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(probe)}
        found |= {chr(points[start // 8]) for start, _ in ours ^ theirs}
    return frozenset(found)


class _Lengths(dict):
    """Token counts by pre-token; unknown ones are encoded and remembered."""

    def __init__(self, known: dict[str, int], tokenizer) -> None:
        super().__init__(known)
        self.known, self.tokenizer = known, tokenizer

    def __missing__(self, piece: str) -> int:
        n = _length(self.tokenizer, piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHE_SIZE:
                self.clear()
                self.update(self.known)
            self[piece] = n
        return n


_caches: dict[str, _Lengths] = {}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", keep: Sequence[str] = ("doc_id",), limit: int = 1024
) -> DataFrame:
    """Columns ``keep`` with ``n_bytes``, ``n_tokens`` and ``over_limit``, one row per row of ``docs``.

    ``tokenizer_file`` is a definition with byte-level pre-tokenization, read on the driver. Counts
    are those of its library without begin, end or padding tokens; strings of special tokens inside
    a text count as the library encodes them. A null text counts as empty.
    """
    import regex
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known = {w: _length(tokenizer, w) for w in frequent_words(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((definition, special, _unsettled(tokenizer), known))

    def count(texts: list[bytes | None]):
        definition, special, unsettled, known = shared.value
        tokenizer = _tokenizer(definition)
        lengths = _caches.get(definition)
        if lengths is None:
            lengths = _caches[definition] = _Lengths(known, tokenizer)
        split = regex.compile(PATTERN).findall
        sizes, counts = [], []
        for body in texts:
            sizes.append(len(body or b""))
            string = (body or b"").decode("utf-8", "replace")
            if any(t in string for t in special) or not (string.isascii() or unsettled.isdisjoint(string)):
                counts.append(_length(tokenizer, string))
            else:
                counts.append(sum(map(lengths.__getitem__, split(string))))
        return sizes, counts, [n > limit for n in counts]

    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return annotate(docs, text, keep, added, count)
