"""Finds benchmark passages inside documents by winnowing.

A *window* is ``SPAN`` consecutive words of a benchmark item; an item of fewer
words is one window as a whole.  A document word is *hit* when it lies inside
any occurrence of a window.

Documents and items are fingerprinted alike: every run of ``GRAM`` words is
hashed, and of every ``PICK`` neighbouring hashes only the smallest is kept.
Two texts that share ``SPAN = GRAM + PICK - 1`` words in a row therefore share a
kept hash, so no window can be missed, while only a quarter of the hashes reach
the join.  A kept hash takes the hashes of the words around it along, so that a
match is extended word by word without the texts.  Items shorter than a window
are hashed whole and looked up at every word.  All of it is built-in column
functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 6
PICK = 8
SPAN = GRAM + PICK - 1
#: Words before a shared run that can belong to a window with it.
REACH = SPAN - GRAM
#: Item fingerprints sent to the executors at once (about 500 bytes each).
BLOCK_ROWS = 100_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_KEY = ["doc_id", "text_hash", "n_words"]


def _plain(word: Column) -> Column:
    """``word`` with A-Z, and no other letters, in lower case."""
    return (F.when(F.octet_length(word) == F.length(word), F.lower(word))
            .otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)))


def _with_words(texts: DataFrame) -> DataFrame:
    """``texts`` with ``hashes``, one per word, in place of the text."""
    # only the first and the last part can be empty
    words = F.filter(F.split(F.coalesce("text", F.lit("")), _SEPARATORS), lambda w: w != "")
    return texts.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(_plain(w)))).drop("text")


def _picked() -> Column:
    """The kept ones of ``runs``, with the words before them (nearest first) and from their start on."""
    smallest = F.array_distinct(F.transform("runs", lambda x, i: F.least(
        x, *[F.get("runs", i + k) for k in range(1, PICK)])))

    def around(run: Column) -> Column:
        start = run.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
        before = F.slice("hashes", F.greatest(start - REACH, F.lit(0)) + 1, F.least(start, F.lit(REACH)))
        return F.struct(F.lit(SPAN).alias("length"), F.shiftright(run, 32).alias("hash"), start.alias("start"),
                        F.reverse(before).alias("before"), F.slice("hashes", start + 1, F.lit(SPAN)).alias("onward"))

    return F.transform(smallest, around)


def _whole(length: int) -> Column:
    """Every run of ``length`` words, in the form of :func:`_picked` but without the words around."""
    none = F.lit(None).cast("array<bigint>")
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (length - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.struct(
        F.lit(length).alias("length"), F.xxhash64(x, *[F.get("hashes", i + k) for k in range(1, length)]).alias("hash"),
        i.alias("start"), none.alias("before"), none.alias("onward")))


def _prints(texts: DataFrame, short: list[int]) -> DataFrame:
    """One row per fingerprint of ``texts``, and of each run as long as one of the ``short`` items."""
    runs = F.transform("hashes", lambda x, i: F.shiftleft(
        F.hash(x, *[F.get("hashes", i + k) for k in range(1, GRAM)]).cast("long"), 32).bitwiseOR(i.cast("long")))
    others = [c for c in texts.columns if c != "hashes"]
    # explode_outer: for explode, Spark would add a filter that computes the array again
    return (texts.withColumn("runs", runs)
            .select(*others, F.explode_outer(F.concat(_picked(), *map(_whole, short))).alias("print"))
            .select(*others, "print.*"))


def _item_prints(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """The fingerprints of the items, and the lengths of those shorter than a window."""
    items = _with_words(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"))
    size = F.size("hashes")
    short = sorted(r[0] for r in items.filter((size > 0) & (size < SPAN)).select(size).distinct().collect())
    prints = _prints(items.filter(size >= SPAN), [])
    for length in short:
        whole = items.filter(size == length).select("item_id", F.explode(_whole(length)).alias("print"))
        prints = prints.union(whole.select("item_id", "print.*"))
    return prints.select("length", "hash", "item_id", F.col("before").alias("item_before"),
                         F.col("onward").alias("item_onward")).distinct(), short


def _matching(a: str, b: str) -> Column:
    """How many leading values two lists share; NULL if they are NULL."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    return F.when(at == 0, F.least(F.size(a), F.size(b))).otherwise(at - 1)


def _stretches(prints: DataFrame, items: DataFrame) -> DataFrame:
    """(document key, item_id, start, end) of whole windows that documents share with ``items``."""
    start = F.col("start") - F.coalesce(_matching("before", "item_before"), F.lit(0))
    end = F.col("start") + F.coalesce(_matching("onward", "item_onward"), F.col("length"))
    return (prints.join(F.broadcast(items), ["length", "hash"])
            .select(*_KEY, "item_id", "length", start.alias("start"), end.alias("end"))
            .filter("end - start >= length").drop("length"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document (doc_id, text) shares with the items (item_id, text).

    Returns doc_id, n_words, n_hit, ``item_ids`` (items with an occurring window,
    sorted as strings) and contaminated: at least one word in twenty is hit.

    A NULL or wordless text has no words and is clean.  NULL or wordless items
    never occur.  Items without an id hit words like others, but ``item_ids`` can't
    name them.  Repeated document rows give one result row each; repeated items
    count once.  Other columns are ignored.  The benchmark is sent to the
    executors in blocks of ``BLOCK_ROWS`` fingerprints, so it may be of any size;
    every block is one more pass over the documents.
    """
    items, short = _item_prints(benchmark)
    words = (_with_words(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")))
             .withColumn("n_words", F.size("hashes").cast("long")))
    prints = _prints(words, short)
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("item_id", "string"), ("start", "int"), ("end", "int"))]
    found = words.select(*_KEY, *nothing)  # the documents themselves: the rows without a start
    blocks = -(-items.count() // BLOCK_ROWS)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "hash", "item_onward"), F.lit(blocks)) == block)
        found = found.union(_stretches(prints, part))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    per_text = (found.groupBy(*_KEY)
                .agg(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("spans"),
                     F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                     F.count_if(F.col("start").isNull()).cast("int").alias("rows"))
                .withColumn("n_hit", F.size(hit).cast("long")))
    return per_text.select(
        "doc_id", "n_words", "n_hit", "item_ids",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")).drop("copy")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those whose text :func:`contamination` finds contaminated.

    Texts are judged, so rows without doc_id or with a repeated one are no exception.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contamination(texts, benchmark).filter("contaminated").select("doc_id").distinct()
    marked = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("doc_id"))
    return marked.join(found, "doc_id", "left_anti").select("row.*")
