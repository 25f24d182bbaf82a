"""Language identification by prediction by partial matching.

One byte context tree per language gives the exact number of bits that the language's statistics
need for a text; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from runcost.llm import context_trees
from runcost.llm.context_trees import ContextTrees
from runcost.llm.text_columns import annotate

UNKNOWN = "und"


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> ContextTrees | None:
    """Learn a context tree per language from all rows that name one; case is ignored."""
    return context_trees.fit(docs.select(F.lower(text).alias("text"), F.col(language).alias("language")), "text", "language")


def identify_language(
    docs: DataFrame, model: ContextTrees | None, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score``, one row per row of ``docs``.

    ``score`` is the posterior probability of the language under equal priors. A null text, a text
    without a letter and an empty model give ``und`` and 0. Ties go to the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.select(*keep, F.when(F.col(text).rlike(r"\p{L}"), F.lower(text)).alias("__letters"))

    def predict(texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        trees = shared.value
        if trees is None:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = trees.code_lengths([t or b"" for t in texts])
        best = bits.argmin(axis=1)
        excess = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        score = 1 / np.exp2(-excess).sum(axis=1)
        known = np.array([t is not None for t in texts], dtype=bool)
        names = [trees.classes[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0)

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return annotate(lettered, "__letters", keep, added, predict)
