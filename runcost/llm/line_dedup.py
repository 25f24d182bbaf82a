"""Keep one copy of each line that recurs, slightly changed ones included.

Equal lines meet by a hash of their normalised words. Different ones are compared if they share one of a few runs
of words, in places that fit. Each line is checked by edit distance against two of those that share a run, then
against all of them that are not in its group by then. What is linked forms a group, and the group's first line stays.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcost.llm.tables import Workspace, components, likely_in, stored

#: Shorter lines recur by chance and always stay.
MIN_WORDS = 5
SIMILARITY = 0.8
#: Words in a row that two lines must share to be compared. Unlike lines rarely do, however many there are.
RUN = 3
#: How many of a line's runs are looked up. A changed word changes up to RUN runs, so lines that differ in one or
#: two words always meet.
KEYS = 8
#: Lines of a bucket that one task compares with all others there.
BLOCK = 1024
#: The edit distance of lines with more characters counts words: its cost is quadratic.
LONG_LINE = 400
#: Columns of 64 bits each that say of which classes a long line has an odd number of words.
_BITS = [f"bits_{i}" for i in range(8)]


def normalised(line: Column) -> Column:
    """The line's words in lower case, with one space between them."""
    # Single spaces, the most frequent separators, are no match: they stay as they are.
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N} ][^\p{L}\p{N}]*| [^\p{L}\p{N}]+", " "))


def _run_key(words: list[Column]) -> Column:
    """A hash of words in a row that sorts by their letters first, the most before the others."""
    letters = F.least(sum((F.length(w) for w in words[1:]), F.length(words[0])), F.lit(63)).cast("long")
    return F.xxhash64(*words).bitwiseAND(F.lit((1 << 57) - 1)) - letters * F.lit(1 << 57)


def _runs(words: Column) -> Column:
    """The keys of all runs of a line, in its order."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: _run_key([F.get(words, i + k) for k in range(RUN)]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _signed(line: Column) -> Column:
    """The hash ``line`` of a line's words, its length and its ``keys``; null if it has fewer than MIN_WORDS.

    ``words`` and ``letters`` count what stands before each key's run.
    """

    def placed(norm: Column, words: Column, runs: Column, keys: Column) -> Column:
        before = F.transform(keys, lambda key: F.array_position(runs, key).cast("int") - 1)
        letters = F.transform(before, lambda n: F.length(F.call_function("substring_index", norm, F.lit(" "), n)))
        whole = F.length(norm).alias("all_letters"), F.size(words).alias("all_words")
        return F.struct(F.xxhash64(words).alias("line"), *whole, keys.alias("keys"), before.alias("words"), letters.alias("letters"))

    def signature(norm: Column, words: Column) -> Column:
        chosen = lambda runs: _once(F.slice(F.sort_array(F.array_distinct(runs)), 1, KEYS), lambda keys: placed(norm, words, runs, keys))
        return F.when(F.size(words) >= MIN_WORDS, _once(_runs(words), chosen))

    return _once(normalised(line), lambda norm: _once(F.split(norm, " "), lambda words: signature(norm, words)))


def signed_lines(texts: DataFrame) -> DataFrame:
    """The lines of MIN_WORDS words or more of ``texts`` (``key``, ``body``, ``text``).

    Each has its place ``pos``, the hash ``line`` of its words, and ``keys``: hashes of the KEYS runs with the most
    letters. Similar lines mostly have one in common.
    """
    # An outer explode keeps Spark from signing each line a second time in a filter of its own.
    lines = texts.select("key", "body", F.posexplode_outer(F.transform(F.split("text", "\n"), _signed)).alias("pos", "of"))
    return lines.where("of is not null").select("key", "body", "pos", "of.*")


def _word_code(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit(0x7FFF))


def _word_letters(norm: Column) -> Column:
    """A text with one character for each word, by which an edit distance counts words."""
    codes = F.transform(F.split(norm, " "), lambda w: F.lpad(F.hex(_word_code(w)), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _near() -> Column:
    """Whether the normalised lines ``norm_a`` and ``norm_b`` are similar enough."""

    def similar(a: Column, b: Column) -> Column:
        longer = F.greatest(F.length(a), F.length(b))
        limit = F.floor((1 - SIMILARITY) * longer + 1e-6).cast("int")
        return (F.abs(F.length(a) - F.length(b)) <= limit) & (F.call_function("levenshtein", a, b, limit) >= 0)

    long = F.greatest(F.length("norm_a"), F.length("norm_b")) > LONG_LINE
    by_words = [F.coalesce(f"words_{end}", _word_letters(F.col(f"norm_{end}"))) for end in "ab"]
    return F.when(long, similar(*by_words)).otherwise(similar(F.col("norm_a"), F.col("norm_b")))


def _met(lines: DataFrame) -> DataFrame:
    """The rows (``line``, ``bucket``, ``place``) of buckets with several lines.

    Each has its bucket's ``leader``, and ``led``, the place of the run in that one. A line's hash decides which one
    leads, so similar lines mostly have the same leader in all their buckets. ``short`` is the bucket's shortest line
    with its place: lines that hold little but one frequent passage are most like it.
    """
    runs = lines.select("line", "all_letters", "all_words", F.explode(F.arrays_zip("keys", "letters", "words")).alias("of"))
    place = F.struct("of.letters", "of.words", "all_letters", "all_words").alias("place")
    bucket = Window.partitionBy("bucket").orderBy("line")
    firsts = F.first("line").over(bucket).alias("leader"), F.first("place").over(bucket).alias("led"), F.lead("line").over(bucket).alias("next")
    short = F.min(F.struct("place.all_letters", "line", "place")).over(Window.partitionBy("bucket")).alias("short")
    rows = runs.select("line", F.col("of.keys").alias("bucket"), place).select("*", *firsts, short)
    return rows.where("line <> leader or next is not null").drop("next")


def _may_be_near(place: Column, led: Column) -> Column:
    """Whether two lines can be similar with the run they share, at ``place`` and ``led``, in the same part of both.

    What stands before the run, and what follows it, then differ in length by no more than the edits allowed. Similar
    lines that share a run elsewhere meet by others. Long lines are compared by words.
    """

    def fits(unit: str) -> Column:
        before, led_before, whole, led_whole = place[unit], led[unit], place[f"all_{unit}"], led[f"all_{unit}"]
        return F.abs(before - led_before) + F.abs(whole - before - led_whole + led_before) <= F.greatest(whole, led_whole) * (1 - SIMILARITY) + 1e-6

    return F.when(F.greatest(place["all_letters"], led["all_letters"]) > LONG_LINE, fits("words")).otherwise(fits("letters"))


def _texts_of(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The normalised text of every line at ``places``; each document is split once, however many lines it has there."""
    wanted = places.groupBy("key", "body").agg(F.collect_list(F.struct("pos", "line")).alias("at")).withColumnsRenamed({"key": "of", "body": "of_body"})
    found = likely_in(docs, "body", places, "body").join(wanted, F.col("key").eqNullSafe(F.col("of")) & (F.col("body") == F.col("of_body")))
    # The outer transform splits the text once; its only element is the list of lines.
    lines = F.transform(
        F.array(F.split("text", "\n")), lambda all_lines: F.transform("at", lambda p: F.struct(p["line"].alias("line"), F.get(all_lines, p["pos"]).alias("text")))
    )
    rows = found.select(F.explode(F.element_at(lines, 1)).alias("at"))
    return rows.select("at.line", normalised(F.col("at.text")).alias("norm")).dropDuplicates(["line"])


def _texts(wanted: DataFrame, lines: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """The normalised text ``norm`` of every ``line`` in ``wanted``, and ``words``, its form for a distance in words."""
    places = work.store(likely_in(lines, "line", wanted, "line").join(wanted, "line", "left_semi").select("line", "key", "body", "pos"))
    # Only long lines are compared by words; the others would carry that column through the joins for nothing.
    words = F.when(F.length("norm") > LONG_LINE, _word_letters(F.col("norm")))
    texts = work.store(_texts_of(places, docs).select("*", words.alias("words")))
    work.drop(places)
    return texts


def _similar(pairs: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """The ``pairs`` (a, b) whose ``texts`` are similar."""
    both = pairs
    for end in ("a", "b"):
        both = both.join(texts.select(F.col("line").alias(end), F.col("norm").alias(f"norm_{end}"), F.col("words").alias(f"words_{end}")), end)
    return work.store(both.where(_near()).select("a", "b"))


def _word_bits(texts: DataFrame) -> DataFrame:
    """The columns ``_BITS`` of each long ``line`` of ``texts``."""
    codes = texts.where("words is not null").select("line", F.explode(F.split("norm", " ")).alias("word"))
    codes = codes.select("line", _word_code(F.col("word")).alias("code"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("code").bitwiseAND(63).cast("int"))
    part = F.shiftright("code", 6) % len(_BITS)
    return codes.groupBy("line").agg(*[F.bit_xor(F.when(part == i, bit).otherwise(F.lit(0).cast("long"))).alias(c) for i, c in enumerate(_BITS)])


def _may_share_words() -> Column:
    """Whether two lines can be similar by their ``_BITS``; never false for lines that are.

    A word replaced changes two bits at most; one more or less changes one, and the number of words. Lines without
    bits are compared by characters, and always may.
    """
    changed = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"led_{c}"))) for c in _BITS)
    more = F.abs(F.col("place.all_words") - F.col("led.all_words"))
    edits = F.floor((1 - SIMILARITY) * F.greatest("place.all_words", "led.all_words") + 1e-6)
    return F.coalesce(changed + more <= 2 * edits, F.lit(True))


def _mixed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets with lines of several ``groups`` (``node``, ``root``), without the leaders.

    Leaders were compared with all others of their bucket. ``blocks`` says into how many parts a bucket is cut.
    """
    named = buckets.join(groups, F.col("line") == F.col("node"), "left").select("bucket", "line", "leader", "place", F.coalesce("root", "line").alias("root"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    rest = named.where("line <> leader")
    mixed = rest.groupBy("bucket").agg(blocks, F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return rest.join(mixed.select("bucket", "blocks"), "bucket").select("bucket", "line", "place", "root", "blocks")


def _apart(rest: DataFrame, bits: DataFrame) -> DataFrame:
    """The pairs (a, b) of lines in ``rest`` that share a run in fitting places, aren't in one group and may be similar.

    Large buckets are compared in blocks, so that no task gets all pairs of one.
    """
    rest = rest.join(bits, "line", "left")
    block = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    ones = rest.select("bucket", block, F.col("line").alias("a"), F.col("root").alias("root_a"), "place", *_BITS)
    led_bits = [F.col(c).alias(f"led_{c}") for c in _BITS]
    others = rest.select("bucket", every_block, F.col("line").alias("b"), F.col("root").alias("root_b"), F.col("place").alias("led"), *led_bits)
    pairs = ones.join(others, ["bucket", "block"]).where("a < b and root_a <> root_b")
    return pairs.where(_may_be_near(F.col("place"), F.col("led"))).where(_may_share_words()).select("a", "b").distinct()


def similar_lines(lines: DataFrame, docs: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) between different lines, enough to connect all that are similar and share a looked-up run.

    ``lines`` has one row per distinct line: the columns of :func:`signed_lines`, with its first occurrence
    (``key``, ``body``, ``pos``); ``docs`` has the texts (``key``, ``body``, ``text``). Every line is compared with the
    leader and the shortest line of its buckets first. Lines that this connects, over any number of others, need no
    comparison with each other, so a big group of copies costs few. All others in a bucket are compared in pairs,
    except long lines whose words alone show that they differ too much.
    """
    buckets = work.store(_met(lines))
    by_short = buckets.select("line", "place", F.col("short.line").alias("leader"), F.col("short.place").alias("led"))
    led = buckets.select(*by_short.columns).union(by_short).where(F.col("line") != F.col("leader")).where(_may_be_near(F.col("place"), F.col("led")))
    led = work.store(led.select(F.col("leader").alias("a"), F.col("line").alias("b")).distinct())
    texts = _texts(led.select(F.explode(F.array("a", "b")).alias("line")).distinct(), lines, docs, work)
    first = _similar(led, texts, work)
    work.drop(led, texts)
    rest = work.store(_mixed(buckets, components(first, "lines")))
    work.drop(buckets)
    texts = _texts(rest.select("line").distinct(), lines, docs, work)
    pairs = work.store(_apart(rest, _word_bits(texts)))
    work.drop(rest)
    near = _similar(pairs, texts, work)
    work.drop(pairs, texts)
    return first.union(near)


def deduplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that occurred before, and the number of lines removed from each text.

    Of each group of similar lines, the one in the document with the least key stays, and there the first.
    Case, punctuation and spacing don't count; empty lines and those of fewer than five words always stay.
    Rows with equal keys and texts count as one document and are treated alike. Null texts stay null. A
    column named ``removed`` is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    texts = rows.select("key", "body", "text")
    work = Workspace(docs.sparkSession, "lines")
    signed = work.store(signed_lines(texts))
    about = [c for c in signed.columns if c not in ("key", "body", "pos", "line")]
    distinct = signed.groupBy("line").agg(F.min(F.struct("key", "body", "pos", *about)).alias("first"), F.count("*").alias("n"))
    distinct = work.store(distinct.select("line", "n", "first.*"))
    lines = work.store(signed.select("key", "body", "pos", "line"))
    work.drop(signed)
    groups = components(similar_lines(distinct, texts, work), "lines")
    named = distinct.join(groups, F.col("line") == F.col("node"), "left").where("n > 1 or root is not null")
    named = named.select("line", F.coalesce("root", "line").alias("root"), F.struct("key", "body", "pos").alias("first"))
    stays = named.groupBy("root").agg(F.min("first").alias("stays"))
    fate = named.join(stays, "root").select("line", "stays")
    again = lines.join(fate, "line").where(~F.struct("key", "body", "pos").eqNullSafe(F.col("stays")))
    gone = stored(again.groupBy("key", "body").agg(F.collect_set("pos").alias("gone")).withColumnsRenamed({"key": "of", "body": "of_body"}), "lines")
    work.drop()
    joined = rows.join(gone, F.col("key").eqNullSafe(F.col("of")) & (F.col("body") == F.col("of_body")), "left")
    # The outer transform splits the text once; its only element is the list of lines.
    kept = F.transform(
        F.array(F.split("text", "\n")),
        lambda all_lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "gone"), lambda i: F.get(all_lines, i)),
    )
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.element_at(kept, 1), "\n"))
    columns = [cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != removed.lower()]
    return joined.select(*columns, F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(removed))
