"""Judge URLs by host rules, and by character language models where no rule fits.

The URLs that rules allow or block teach two variable-order Markov models. Any other URL goes to the
model that explains it better, by the difference of log-likelihoods per character; the threshold is
calibrated on the judged URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from runcost.llm import context_trees
from runcost.llm.text_columns import annotate

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Columns ``keep`` with ``host``, ``path``, ``rule``, ``verdict`` and ``margin``, one row per row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. ``margin`` is the models' difference in bits
    per character above the threshold; it is null where a rule decides. A null or empty URL names no
    page and is blocked. If the rules leave only one verdict to learn from, it holds for all others;
    without any, URLs are allowed.
    """
    address = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", "")
    parts = pages.select(*keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), address.alias("__address"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    ruled = ruled.withColumn("__judged", by_rule)
    trees = context_trees.fit(ruled, "__address", "__judged")
    classes = trees.classes if trees else [ALLOW]
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def difference(texts: list[bytes]) -> list[np.ndarray]:
        if len(classes) < 2:
            return [np.zeros(len(texts))]
        bits = shared.value.code_lengths(texts)
        return [(bits[:, 1] - bits[:, 0]) / np.maximum([len(t) for t in texts], 1)]

    columns = [*keep, "host", "path", "rule", "__judged"]
    scored = annotate(ruled.withColumn("__empty", F.col("__address") == ""), "__address", [*columns, "__empty"], [StructField("__bits", DoubleType())], difference)
    threshold = calibrate(scored) if len(classes) == 2 else 0.0
    margin = F.col("__bits") - threshold
    guess = F.when(F.col("__empty"), BLOCK).when(F.lit(len(classes) < 2), classes[0]).when(margin >= 0, ALLOW).otherwise(BLOCK)
    return scored.select(
        *keep, "host", "path", "rule",
        F.coalesce("__judged", guess).alias("verdict"),
        F.when(F.col("__judged").isNull(), margin).alias("margin"),
    )


def calibrate(scored: DataFrame) -> float:
    """The threshold with the best balanced accuracy on judged URLs, from a histogram of fixed size."""
    place = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "__bits")), 2)
    bars = scored.where(F.col("__judged").isNotNull()).groupBy(place.alias("at"), (F.col("__judged") == ALLOW).alias("good")).count()
    rows = sorted((r["at"], r["good"], r["count"]) for r in bars.collect())
    at = np.array([r[0] for r in rows])
    good, n = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], dtype=float)
    edges = np.unique(at)
    kept = np.array([(n[(at >= e) & good].sum() / n[good].sum()) + n[(at < e) & ~good].sum() / n[~good].sum() for e in edges])
    best = int(kept.argmax())
    return float((edges[best] + edges[max(best - 1, 0)]) / 2)
