"""Find documents that share most of their five-word shingles (chosen-path join).

Every document follows paths of its own shingles: at each step it goes on with those that a hash of
the path so far picks, about 1.25 of them. Similar documents pick the same shingles and often end in
the same bucket; the number of runs makes that as likely as asked. Buckets are compared by brute
force on small sketches, which groups documents into families. Within a family, exact Jaccard
similarities give the links. Large buckets and families are cut into blocks whose pairs are spread
over tasks, so that no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from runcost.llm.shingles import mixed, shingle_sets
from runcost.llm.tables import components, likely_in, stored
from runcost.llm.text_columns import annotate, map_batches

THRESHOLD = 0.8
TARGET_RECALL = 0.95
#: Bytes of a sketch, and the share of equal ones from which documents join a family. A pair at the
#: threshold falls short of it once in a thousand times.
SKETCH, SKETCH_SHARE = 48, 0.6
#: Documents in a block, where sketches are compared and where texts are.
SKETCH_BLOCK, TEXT_BLOCK = 1024, 256


def path_depth(documents: int) -> int:
    """Steps of a path; unrelated documents must part, so more documents need more steps."""
    return max(2, round(math.log2(max(documents, 2)) / 6))


def runs_needed(depth: int, recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair at the threshold has shared a whole path with this probability.

    Each step has one shared choice on average, so a shared path is a critical branching process.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def chosen_paths(shingles: np.ndarray, counts: np.ndarray, depth: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all paths of one run: hashes, and the index of the set that each belongs to."""
    begins = np.cumsum(counts) - counts
    of = np.flatnonzero(counts)
    path = np.full(len(of), run, dtype=np.uint64)
    limit = np.minimum(1.0, 1 / (THRESHOLD * np.maximum(counts, 1)))
    for step in range(depth):
        sizes = counts[of]
        parent = np.repeat(np.arange(len(of)), sizes)
        at = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[of][parent]
        next_path = mixed(shingles[at] ^ path[parent], step + 1)
        taken = (next_path >> np.uint64(11)) * 2.0**-53 < limit[of][parent]
        of, path = of[parent[taken]], mixed(next_path[taken], 99)
    return path, of


def sketches(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A byte of the least hash under each of SKETCH functions, per non-empty set."""
    full = counts[counts > 0]
    begins = np.cumsum(full) - full
    odd = mixed(np.arange(SKETCH, dtype=np.uint64)) | np.uint64(1)
    rows = [mixed(np.minimum.reduceat(shingles * factor, begins)) for factor in odd]
    return np.stack(rows, axis=1).astype(np.uint8)


def _grouped(function: Callable[[tuple, pa.RecordBatch], list[tuple]], names: list[str], keys: int) -> Callable:
    """Apply ``function`` to each run of equal first ``keys`` columns of sorted batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(table: pa.Table, last: bool) -> tuple[list[tuple], list[pa.RecordBatch]]:
            batch = table.combine_chunks().to_batches()[0]
            new = np.zeros(batch.num_rows, dtype=bool)
            new[0] = True
            for column in batch.columns[:keys]:
                values = column.to_numpy(zero_copy_only=False)
                new[1:] |= values[1:] != values[:-1]
            edges = np.r_[np.flatnonzero(new), batch.num_rows]
            stop = len(edges) - 1 if last else len(edges) - 2
            rows: list[tuple] = []
            for a, b in zip(edges[:stop], edges[1 : stop + 1], strict=True):
                if b - a > 1:
                    rows.extend(function(tuple(c[int(a)].as_py() for c in batch.columns[:keys]), batch.slice(a, b - a)))
            return rows, [] if last else [batch.slice(edges[stop])]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])

        for batch in batches:
            if batch.num_rows:
                rows, held = results(pa.Table.from_batches([*held, batch]), last=False)
                if rows:
                    yield out(rows)
        if held:
            rows, _ = results(pa.Table.from_batches(held), last=True)
            if rows:
                yield out(rows)

    return run


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    root = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        low = np.where(near, root, len(near)).min(axis=1)
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _block_pairs(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Rows dealt to the pairs of blocks of their group, as columns ``g``, ``i``, ``j`` and ``own``.

    Groups have their size in column ``size``. Each pair of members meets in one block pair; members of
    the same block meet in (i, i).
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(7)), blocks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("g", F.col(group)).withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))


def _bucket_families(sets: DataFrame) -> DataFrame:
    """Links (a, b) between sets whose sketches agree in a common bucket; a tree per group of them."""
    ends = sets.select("digest", F.explode(F.array_distinct("paths")).alias("path"))
    sizes = ends.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
    shared = ends.join(sizes, "path").join(sets.select("digest", "sketch"), "digest")
    dealt = _block_pairs(shared, "path", "digest", SKETCH_BLOCK).select("g", "i", "j", "digest", "sketch")

    def compare(key: tuple, rows: pa.RecordBatch) -> list[tuple]:
        digests = rows.column("digest").to_pylist()
        own = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)
        equal = np.zeros((len(own), len(own)), dtype=np.uint8)
        for column in own.T:
            equal += column[:, None] == column
        roots = _roots(equal >= SKETCH_SHARE * SKETCH)
        return [(digests[i], digests[r]) for i, r in enumerate(roots) if i != r]

    ordered = dealt.repartition("g", "i", "j").sortWithinPartitions("g", "i", "j")
    return map_batches(ordered, _grouped(compare, ["a", "b"], 3), "a binary, b binary")


def _family_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison within families: rows (a, b, links).

    ``links`` sums the copies of the texts similar to ``a`` in one block pair; ``b`` is a text connected
    to ``a`` there, chosen so that the rows connect all that is similar.
    """
    dealt = _block_pairs(texts, "family", "digest", TEXT_BLOCK).select("g", "i", "j", "own", "digest", "copies", "text")

    def compare(key: tuple, rows: pa.RecordBatch) -> list[tuple]:
        _, i, j = key
        digests, copies = rows.column("digest").to_pylist(), rows.column("copies").to_numpy()
        shingles, counts = shingle_sets(rows.column("text").to_pylist())
        names, at = np.unique(shingles, return_inverse=True)
        of = np.repeat(np.arange(len(counts)), counts)
        common = np.zeros((len(counts), len(counts)), dtype=np.float32)
        shared = np.bincount(at) > 1
        order = np.flatnonzero(shared[at])
        order = order[np.argsort(at[order], kind="stable")]
        place = np.cumsum(shared) - 1
        for start in range(0, int(shared.sum()), 8192):
            a, b = np.searchsorted(place[at[order]], (start, start + 8192))
            table = np.zeros((len(counts), 8192), dtype=np.float32)
            table[of[order[a:b]], place[at[order[a:b]]] - start] = 1
            common += table @ table.T
        near = common >= threshold * (counts[:, None] + counts - common) - 1e-6
        np.fill_diagonal(near, False)
        roots = _roots(near)
        if i != j:
            own = rows.column("own").to_numpy()
            near &= own[:, None] != own
        links = near @ copies
        return [(d, digests[r], int(n)) for d, r, n in zip(digests, roots, links, strict=True) if n or digests[r] != d]

    ordered = dealt.repartition("g", "i", "j").sortWithinPartitions("g", "i", "j")
    return map_batches(ordered, _grouped(compare, ["a", "b", "links"], 3), "a binary, b binary, links long")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row (``key``, ``class_id``, ``n_links``) per row of ``docs``.

    Documents with a Jaccard similarity of ``threshold`` (0.8 or more) or above are linked. Case and
    punctuation don't count. ``class_id`` is the least key among the documents connected by links, and
    ``n_links`` the number of other rows that a document is linked to, exact copies included. A text
    without words, or null, is linked to none. Null keys are allowed; they come before others.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"the number of runs is set for similarities of {THRESHOLD} or more")
    depth = path_depth(docs.count())
    runs = runs_needed(depth)

    def describe(texts: list[bytes | None]):
        shingles, counts = shingle_sets([t or b"" for t in texts])
        ends = np.r_[0, np.cumsum(counts)]
        digests = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() if b > a else None for a, b in zip(ends[:-1], ends[1:], strict=True)]
        found = [chosen_paths(shingles, counts, depth, run) for run in range(runs)]
        path, of = (np.concatenate(x) for x in zip(*found, strict=True))
        path, sizes = path[np.argsort(of, kind="stable")].astype(np.int64), np.bincount(of, minlength=len(counts))
        paths = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(path))
        own = iter(sketches(shingles, counts)) if len(shingles) else iter(())
        return digests, paths, [next(own).tobytes() if n else None for n in counts]

    lowered = docs.select(F.col(key).alias("key"), F.lower(text).alias("text")).withColumn("body", F.xxhash64("text"))
    added = [StructField("digest", BinaryType()), StructField("paths", ArrayType(LongType())), StructField("sketch", BinaryType())]
    described = stored(annotate(lowered, "text", ["key", "body"], added, describe), "similarity")
    sets = described.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("key", "body", "paths", "sketch")).alias("first"), F.count("*").alias("copies")
    )
    sets = stored(sets.select("digest", F.col("first.key").alias("first"), F.col("first.body").alias("first_body"), "copies", "first.paths", "first.sketch"), "similarity")
    families = components(_bucket_families(sets), "similarity")
    sizes = families.groupBy("root").agg(F.count("*").alias("size"))
    members = families.join(sizes, "root").join(sets.select("digest", "first", "first_body", "copies"), F.col("node") == F.col("digest"))
    members = stored(members.select("digest", F.col("root").alias("family"), "size", "first", "first_body", "copies"), "similarity")
    texts = likely_in(lowered, "key", members, "first").join(members, F.col("key").eqNullSafe(F.col("first")) & (F.col("body") == F.col("first_body")))
    texts = texts.select("family", "size", "digest", "copies", F.col("text").cast("binary").alias("text"))
    links = stored(_family_links(texts.dropDuplicates(["digest"]), threshold), "similarity")
    classes = components(links.select("a", "b"), "similarity")
    totals = links.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        sets.select("digest", "first", "copies")
        .join(classes, F.col("digest") == F.col("node"), "left")
        .join(totals, F.col("digest") == F.col("a"), "left")
        .select("digest", F.coalesce("root", "digest").alias("root"), "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    least = named.groupBy("root").agg(F.min(F.struct(F.col("first"))).alias("least"))
    result = named.join(least, "root").select(F.col("digest").alias("__digest"), F.col("least.first").alias("class_id"), "n_links")
    return described.join(result, F.col("digest") == F.col("__digest"), "left").select(
        F.col("key").alias(key),
        F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
