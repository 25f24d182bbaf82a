"""Quality rules for documents, with a line labeller that tells content from boilerplate.

Fixed rules reject texts that are too short or repeat themselves. The rest is judged line by line:
a linear-chain conditional random field labels each line by its own make-up and its neighbours'
labels (Viterbi decoding), and a document is kept if most of its characters are content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType, StructField

from runcost.llm.text_columns import annotate

#: Words in the windows that are searched for repeats.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Labelled documents that the line labeller is fitted on at most, give or take a few, each of at
#: most MAX_FIT_LINES lines.
MAX_FIT_DOCS = 4000
MAX_FIT_LINES = 200
#: Steps of a feature between 0 and 1 that tell kinds of lines apart.
KIND_STEPS = 4

_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
N_FEATURES = 8


def count_rules(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated windows.

    A word is a run of bytes other than ASCII white space. A line counts as repeated if it has a
    word and equals an earlier line. A word counts as repeated if it lies in a window of WINDOW
    words that occurs at least twice in the text; the first occurrence counts too.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    windows = list(map(hash, zip(*(words[i:] for i in range(WINDOW)), strict=False)))
    if len(set(windows)) < len(windows):
        _, which, counts = np.unique(np.array(windows), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + WINDOW, -1)
        repeated = int((np.cumsum(cover) > 0).sum())
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def line_features(text: bytes) -> np.ndarray:
    """One row per line: constant, empty, short, and shares of symbols, ``!``, capitals, digits and repeated words."""
    rows = []
    for line in text.split(b"\n"):
        words = line.split()
        n = len(line)
        if not words:
            rows.append((1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
            continue
        share = lambda chars, n=n, line=line: min(1.0, 5 * (n - len(line.translate(None, chars))) / n)
        rows.append(
            (1.0, 0.0, float(len(words) < 4), share(_SYMBOLS), share(b"!"), share(_UPPER), share(_DIGITS), 1 - len(set(words)) / len(words))
        )
    return np.array(rows, dtype=np.float32)


def _packed(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences side by side, longest first, step by step.

    Returns how many sequences reach each step, where each step starts, and each element's place.
    """
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    begins = np.r_[0, np.cumsum(active)]
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return active, begins, begins[steps] + np.repeat(rank, sizes)


@dataclass
class LineLabeller:
    """A linear-chain conditional random field over lines; label 1 is content."""

    emit: np.ndarray  # features by labels
    move: np.ndarray  # label to next label

    def decode(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The likeliest label of each line; ``sizes`` gives each text's number of lines."""
        active, begins, place = _packed(sizes)
        scores = np.empty((len(features), 2))
        scores[place] = features @ self.emit
        best = np.zeros((len(sizes), 2))
        back = np.zeros((len(features), 2), dtype=np.int8)
        for t, n in enumerate(active):
            own = scores[begins[t] : begins[t + 1]]
            if t:
                ways = best[:n, :, None] + self.move
                back[begins[t] : begins[t + 1]] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1) + own
            else:
                best[:n] = own
        path = np.empty(len(features), dtype=np.int8)
        state = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n, at = active[t], slice(begins[t], begins[t + 1])
            path[at] = state[:n]
            state[:n] = back[at][np.arange(n), state[:n]]
        return path[place]


def train(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineLabeller:
    """Fit by gradient ascent on the regularised log-likelihood; ``labels`` has one per line."""
    active, begins, place = _packed(sizes)
    x = np.empty_like(features, dtype=np.float64)
    x[place] = features
    y = np.empty(len(labels), dtype=np.int64)
    y[place] = labels
    steps = [(slice(begins[t - 1], begins[t - 1] + n), slice(begins[t], begins[t + 1])) for t, n in enumerate(active) if t]
    seen_emit = x.T @ np.eye(2)[y]
    seen_move = np.zeros((2, 2))
    for a, b in steps:
        np.add.at(seen_move, (y[a], y[b]), 1)
    weights = np.zeros((features.shape[1] + 2, 2))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, rounds + 1):
        emit, move = weights[:-2], weights[-2:]
        scores = x @ emit
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for a, b in steps:
            ahead[b] += np.logaddexp(*(ahead[a][:, k, None] + move[k] for k in (0, 1)))
        for a, b in reversed(steps):
            rest = scores[b] + behind[b]
            behind[a] = np.logaddexp(*(move[:, k] + rest[:, k, None] for k in (0, 1)))
        joint = ahead + behind
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        moved = np.zeros((2, 2))
        for a, b in steps:
            pair = ahead[a][:, :, None] + move + (scores[b] + behind[b])[:, None, :] - total[b][:, None, None]
            moved += np.exp(pair).sum(axis=0)
        slope = np.concatenate([seen_emit - x.T @ np.exp(joint - total[:, None]), seen_move - moved]) / len(x) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return LineLabeller(weights[:-2], weights[-2:])


def line_labels(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """A label for each line, from ``good``, the labels of the documents they stand in.

    Lines of the same make-up, by rounded features, get one label: content (1) if they are at least as frequent among
    the lines of good documents as among those of bad ones, else boilerplate (0). So a document can hold both.
    """
    kinds, of = np.unique(np.round(features * KIND_STEPS), axis=0, return_inverse=True)
    of = of.ravel()
    shares = [np.bincount(of[good == label], minlength=len(kinds)) / max(1, (good == label).sum()) for label in (0, 1)]
    return (shares[1] >= shares[0]).astype(np.int64)[of]


def fit_line_labeller(docs: DataFrame, text: str = "text", quality: str = "quality") -> LineLabeller | None:
    """Learn from documents labelled 1 (good) or 0, whose lines get labels of their own by :func:`line_labels`.

    Null labels and texts are left out. Without both labels there is no model and the result is None.
    """
    rows = docs.where(F.col(quality).isin(0, 1) & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(quality).cast("int").alias("y"))
    share = min(1.0, MAX_FIT_DOCS / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text", "y"), F.lit(1 << 20)) < share * (1 << 20))

    def lines(texts: list[bytes]):
        found = [line_features(t) if t.count(b"\n") < MAX_FIT_LINES else np.empty((0, N_FEATURES), np.float32) for t in texts]
        return [f.ravel() for f in found], [len(f) for f in found]

    added = [StructField("features", ArrayType(FloatType())), StructField("lines", IntegerType())]
    found = annotate(rows, "text", ["y"], added, lines).where("lines > 0").toArrow().combine_chunks()
    y, sizes = found.column("y").to_numpy(), found.column("lines").to_numpy().astype(np.int64)
    if len(set(y.tolist())) < 2:
        return None
    features = found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    return train(features, sizes, line_labels(features, np.repeat(y, sizes)))


def judge_quality(docs: DataFrame, model: LineLabeller | None, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the rule counts and the verdict, one row per row of ``docs``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``content_share`` and ``kept``. A null text counts as empty and fails. Without a
    model, every line counts as content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[bytes | None]):
        bodies = [t or b"" for t in texts]
        counts = np.array([count_rules(t) for t in bodies], dtype=np.int64)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        share = np.ones(len(bodies))
        if shared.value is not None:
            found = [line_features(t) for t in bodies]
            sizes = np.array([len(f) for f in found])
            labels = shared.value.decode(np.concatenate(found), sizes)
            lengths = np.array([len(line) for t in bodies for line in t.split(b"\n")])
            begins = np.cumsum(sizes) - sizes
            share = np.add.reduceat(lengths * labels, begins) / np.maximum(np.add.reduceat(lengths, begins), 1)
        return [*counts.T, failed, share, ~failed & (share >= MIN_CONTENT_SHARE)]

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    added = [StructField(n, LongType()) for n in names]
    added += [StructField("base_failed", BooleanType()), StructField("content_share", DoubleType()), StructField("kept", BooleanType())]
    return annotate(docs, text, keep, added, judge)
