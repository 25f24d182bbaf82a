"""The corpus jobs: one function of (spark, table folder) per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcost.llm.decontamination import find_passages
from runcost.llm.language import fit_languages, identify_language
from runcost.llm.line_dedup import deduplicate_lines
from runcost.llm.mixing import mix_sources
from runcost.llm.quality import MAX_FIT_DOCS, fit_line_labeller, judge_quality
from runcost.llm.secret_scan import scan_secrets
from runcost.llm.similarity_join import join_similar
from runcost.llm.tables import labelled_texts, stored
from runcost.llm.token_counts import count_tokens
from runcost.llm.toxicity import MAX_EXAMPLES, fit_examples, score_toxicity
from runcost.llm.url_filter import ALLOW, BLOCK, filter_urls
from runcost.llm.whitening import fit_whitening, is_finite_vector, vector_size, whiten

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

#: Steps per unit, and the offset, of the whole numbers that embeddings are rounded down to.
EMBEDDING_STEPS, EMBEDDING_OFFSET = 64, 1_000_000
#: Rounded entries stay within this, far beyond any embedding's, so that they are whole numbers of 64 bits.
LARGEST_STEP = float(1 << 52)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; the model learns from three folds in four."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = fit_languages(docs.where("not held_out"))
    return identify_language(docs, model, keep=["doc_id", "held_out"])


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with their places."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; examples come from four folds in five."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(5) == 0)
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    examples = labelled_texts(docs, labels, "toxic", MAX_EXAMPLES)
    return score_toxicity(docs, fit_examples(examples), keep=["doc_id", "held_out"])


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the keep-or-drop verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    examples = labelled_texts(docs, _table(spark, data_dir, "labels"), "quality", MAX_FIT_DOCS)
    return judge_quality(docs, fit_line_labeller(examples))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; TOKENIZER_DIR names the folder of the definition."""
    return count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that every source has the same share, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return join_similar(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, edited ones included."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occurred before."""
    return deduplicate_lines(_table(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, one row each.

    Embeddings are rounded down to steps of 1/64, and the components are fitted to the distinct
    ones. Left out are embeddings that are null, hold a null or no finite number, or have another
    length than most. ``whitened`` is null for components without variance, ``deviation`` where
    the exact sum of squares exceeds 64 bits.
    """
    table = _table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(is_finite_vector(F.col("embedding")))
    size = vector_size(table, "embedding")

    def step(entry: Column) -> Column:
        whole = F.floor(F.least(F.greatest(entry.cast("double") * EMBEDDING_STEPS, F.lit(-LARGEST_STEP)), F.lit(LARGEST_STEP)))
        return whole + F.lit(EMBEDDING_OFFSET).cast("long")

    rows = table.where(F.size("embedding") == size).select("vec_id", F.transform("embedding", step).alias("x"))
    model = fit_whitening(stored(rows.select("x").distinct(), "whitening"), "x", 16)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(model.rows).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    gaps = F.zip_with("x", sums, lambda x, s: n * x - s)
    square_sum = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    shares = F.array(*[F.lit(float(v / model.total_variance) if model.total_variance else 0.0) for v in model.variances])
    white = whiten(rows.select("vec_id", "x", square_sum.alias("deviation")), model, "x", ["vec_id", "deviation"])
    white = white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return white.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
