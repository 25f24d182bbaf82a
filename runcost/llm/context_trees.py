"""Variable-order byte context trees, one per class, that score exact code lengths.

Each tree predicts a byte from the longest of its last three, two, one or no bytes that the class
has shown (prediction by partial matching, escape method C, no exclusions). The statistics are
frozen after counting, so the cost of a byte depends on itself and its context alone. The costs of all
sequences seen are therefore tabulated once, however rare, and a text is scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcost.llm.text_columns import BODY, map_batches, slices

ORDER = 3
#: Stands before each text as its first context, and after it as its end.
EDGE = b"\n" * ORDER
_STEP = 1 << 21


def _tally(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.add.reduceat(counts, first)


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct four-byte sequences of ``data`` and their counts."""
    wide = data.astype(np.uint32)
    codes = np.sort(wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:])
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.diff(np.r_[first, len(codes)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class, the four-byte sequences of a task's texts, summed before they are shuffled."""
    held: dict[str, list] = {}

    def flush(label: str) -> pa.RecordBatch:
        codes, counts = _tally(*map(np.concatenate, zip(*held.pop(label), strict=True)))
        return pa.RecordBatch.from_arrays(
            [pa.array([label] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))],
            names=["label", "gram", "n"],
        )

    for batch in batches:
        for part in slices(batch, BODY):
            texts: dict[str, list[bytes]] = {}
            for label, body in zip(part.column("label").to_pylist(), part.column(BODY).to_pylist(), strict=True):
                texts.setdefault(label, []).append(body)
            for label, bodies in texts.items():
                data = np.frombuffer(EDGE + EDGE.join(bodies) + EDGE, dtype=np.uint8)
                parts = held.setdefault(label, [])
                for start in range(0, len(data) - ORDER, _STEP):
                    parts.append(_grams(data[start : start + _STEP + ORDER]))
                if sum(len(codes) for codes, _ in parts) > 2_000_000:
                    parts[:] = [_tally(*map(np.concatenate, zip(*parts, strict=True)))]
                    if len(parts[0][0]) > 1_000_000:
                        yield flush(label)
    for label in list(held):
        yield flush(label)


@dataclass
class ContextTrees:
    """Costs in bits, with one column per class.

    The lists hold sequences of one, two, three and four bytes: those seen, in order, with the cost of their
    last byte, and the contexts before it with that of turning to a shorter one for a byte not seen there.
    """

    classes: list[str]
    seen: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    new_byte: float

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each class needs for each text, as an array of texts by classes."""
        out = np.zeros((len(texts), len(self.classes)))
        start = 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) + ORDER <= _STEP:
                size += len(texts[stop]) + ORDER
                stop += 1
            data = np.frombuffer(EDGE + EDGE.join(texts[start:stop]), dtype=np.uint8)
            if stop == start + 1:
                for at in range(0, len(data) - ORDER, _STEP):
                    out[start] += self._costs(data[at : at + _STEP + ORDER]).sum(axis=0, dtype=np.float64)
            else:
                sizes = np.array([len(t) for t in texts[start:stop]])
                full = np.flatnonzero(sizes)
                if len(full):
                    begins = (np.cumsum(sizes + ORDER) - sizes - ORDER)[full]
                    edges = np.stack([begins, begins + sizes[full]], axis=1).ravel()
                    costs = self._costs(data)
                    ends_last = edges[-1] == len(costs)
                    sums = np.add.reduceat(costs, edges[:-1] if ends_last else edges, axis=0, dtype=np.float64)
                    out[start + full] = sums[::2]
            start = stop
        return out

    def _costs(self, data: np.ndarray) -> np.ndarray:
        wide = data.astype(np.uint32)
        codes = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
        at, found = _find(self.seen[-1], codes)
        bits = self.costs[-1].take(at, axis=0)
        left = np.flatnonzero(~found)
        bits[left] = 0
        for length in range(ORDER, -1, -1):
            codes = codes[~found]
            at, known = _find(self.contexts[length], codes >> 8)
            bits[left[known]] += self.escapes[length][at[known]]
            if not length:
                bits[left] += np.float32(self.new_byte)
                break
            codes = codes & np.uint32((1 << 8 * length) - 1)
            at, found = _find(self.seen[length - 1], codes)
            bits[left[found]] += self.costs[length - 1][at[found]]
            left = left[~found]
        return bits


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``codes`` in the ascending ``table``, and whether they are there."""
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


def build(labels: list[str], grams: np.ndarray, counts: np.ndarray, of: np.ndarray) -> ContextTrees:
    """Trees from four-byte sequences: ``of`` gives each one's class as an index into ``labels``."""
    k, own = len(labels), len(np.unique(grams & 255))
    tables: tuple[list, list, list, list] = ([], [], [], [])
    chance = np.full((1, k), 1 / (own + 1))
    for length in range(1, ORDER + 2):
        seen, at = np.unique(grams & ((1 << 8 * length) - 1), return_inverse=True)
        n = np.bincount(at * k + of, weights=counts, minlength=len(seen) * k).reshape(-1, k)
        contexts, first, context = np.unique(seen >> 8, return_index=True, return_inverse=True)
        total, distinct = np.add.reduceat(n, first, axis=0), np.add.reduceat((n > 0).astype(float), first, axis=0)
        scale = np.maximum(total + distinct, 1)
        escape = np.where(total == 0, 1, distinct / scale)
        shorter = np.searchsorted(tables[0][-1], seen & ((1 << 8 * (length - 1)) - 1)) if length > 1 else np.zeros(len(seen), dtype=int)
        chance = np.where(n > 0, n / scale[context], escape[context] * chance[shorter])
        for table, part in zip(tables, (seen.astype(np.uint32), -np.log2(chance).astype(np.float32), contexts.astype(np.uint32), -np.log2(escape).astype(np.float32)), strict=True):
            table.append(part)
    return ContextTrees(labels, *tables, new_byte=float(np.log2(own + 1) + np.log2(max(256 - own, 1))))


def fit(docs: DataFrame, text: str, label: str) -> ContextTrees | None:
    """Trees for each non-null value of ``label``, counted over every row that has one.

    Null texts count as empty. Without rows there is no model and the result is None. The trees hold every
    sequence of four bytes; their number depends on the alphabets in use and hardly on the number of rows.
    """
    rows = docs.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("label"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias(BODY)
    )
    grams = (
        map_batches(rows, _count, "label string, gram long, n long")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not grams.num_rows:
        return None
    names = grams.column("label").combine_chunks().dictionary_encode()
    labels = names.dictionary.to_pylist()
    rank = {v: i for i, v in enumerate(sorted(labels))}
    of = np.array([rank[v] for v in labels])[names.indices.to_numpy()]
    return build(sorted(labels), grams.column("gram").to_numpy(), grams.column("n").to_numpy().astype(float), of)
