"""DataFrame helpers for jobs of several steps: stored tables, semi-join filters and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcost.session import new_run_dir

#: Bits of the filter that :func:`likely_in` broadcasts; one megabyte, whatever the input.
FILTER_BITS = 1 << 23


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to the session's shared folder and read them back, which cuts their lineage."""
    spark = rows.sparkSession
    path = new_run_dir(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Stored tables of one job that make room once a later table replaces them."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.job = spark, job
        self._paths: list[tuple[DataFrame, str]] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a folder of their own and read them back."""
        path = new_run_dir(self.spark, self.job)
        rows.write.parquet(path)
        table = self.spark.read.schema(rows.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace stored; none given means all."""
        gone = [(t, path) for t, path in self._paths if not tables or any(t is other for other in tables)]
        self._paths = [entry for entry in self._paths if entry not in gone]
        for _, path in gone:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of about ``most`` labelled documents, with ``label``, stored.

    ``labels`` has a row per labelled document. Beyond ``most`` labels of 0 or 1, a pseudo-random share of
    them is drawn before any text is read; only the drawn keys are broadcast, so no text is shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), label)
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("__key"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(key).alias("__own"), text)
    return stored(texts.join(F.broadcast(drawn), F.col("__own") == F.col("__key")).select(text, label), "labelled_texts")


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The ``rows`` whose key may be among the wanted ones; never loses one, may keep others.

    A bitmap of hashed keys of fixed size is broadcast, so that a join after it shuffles fewer rows.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bits = (
        wanted.select(place(wanted_key).alias("__at"))
        .groupBy(F.bitmap_bucket_number("__at").alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("__at")).alias("__bits"))
    )
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("__bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("__bucket", "__bits")


def components(links: DataFrame, job: str) -> DataFrame:
    """The connected components of ``links`` (columns ``a`` and ``b``) as rows (``node``, ``root``).

    Each round moves every node to the neighbour, or itself, that comes first in a pseudo-random
    order of that round, and merges what meets. The number of nodes with links left falls by a
    constant factor a round, whatever the shape of the graph.
    """
    links = stored(links.where("a <> b").distinct(), job)
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        order = lambda c, turn=turn: F.xxhash64(F.col(c), F.lit(turn))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("o"), F.col("b").alias("to"))).alias("best"))
        moves = stored(first.where(F.col("best.o") < order("a")).select(F.col("a").alias("__from"), F.col("best.to").alias("__to")), job)
        labels = labels.join(moves, labels["root"] == moves["__from"], "left").select("node", F.coalesce("__to", "root").alias("root"))
        for end in ("a", "b"):
            links = links.join(moves, links[end] == moves["__from"], "left").withColumn(end, F.coalesce("__to", end)).drop("__from", "__to")
        links = stored(links.where("a <> b").distinct(), job)
    return stored(labels, job)
