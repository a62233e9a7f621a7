"""Near-duplicate groups by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; a bit is set when over half of the text's shingle
hashes have it.  Texts are linked when their fingerprints differ in few bits.

Every distinct fingerprint gets a row of coordinates: its distances to fixed
pivot fingerprints.  Two fingerprints that differ in ``d`` bits differ by at most
``d`` in each coordinate, so a pair with a larger difference is discarded and only
the rest are compared bit by bit.  Pivots alone would still have every pair
looked at.  Pairs are therefore only formed between fingerprints that agree on
some of a few bit blocks, which all linked ones do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.llm.batches import add_columns
from portlake.operators.components import connected_components
from portlake.storage import stored

SEED = 42
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") - (1 << 63) for i in range(12)]
#: Bit blocks beyond the number of bits that may differ.  More make the keys longer and more
#: numerous, and leave the pivots fewer pairs to discard.
SPARE_BLOCKS = 2
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of ``text`` as a signed 64-bit number; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = words[at:at + _CHUNK + size - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in
                              map(b" ".join, zip(*[part[i:] for i in range(size)]))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``documents`` with ``fingerprint``, a signed 64-bit number, of column text."""
    return add_columns(documents, "text", {"fingerprint": "bigint"},
                       lambda: lambda texts: [(fingerprint(t, shingle),) for t in texts])


def _block_keys(bits: int) -> Column:
    """The fingerprint masked to every choice of blocks that linked ones can share."""
    blocks = bits + SPARE_BLOCKS
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), SPARE_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])


def links(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints at most ``bits`` apart."""
    table = prints.select("fingerprint", *[
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).alias(f"p{i}") for i, p in enumerate(PIVOTS)],
        F.explode(_block_keys(bits)).alias("key")).select("*", "key.*").drop("key")
    a, b = table.alias("a"), table.alias("b")
    near = F.greatest(*[F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) for i in range(len(PIVOTS))]) <= bits
    same = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= bits
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & same)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document itself included.  Copies share a fingerprint and are handled as one
    while links are searched.  NULL, empty and wordless texts have fingerprint 0
    and are linked like any other.  A row without doc_id keeps its group's id.
    Other columns are ignored; repeated rows and empty tables are fine.
    """
    prints, _ = stored(fingerprints(documents.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = (distinct.join(connected_components(links(distinct, bits)).withColumnRenamed("node", "fingerprint"),
                            "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``documents`` without the near-duplicates of a document with a smaller doc_id.

    A row that is there twice (same doc_id and text) stays once.  Rows without
    doc_id stay.  Different texts under one doc_id are documents of their own.
    """
    marked = documents.withColumn("_text", F.xxhash64("text"))
    own_id = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "_text"))
    later = (near_duplicates(marked.select(own_id.alias("doc_id"), "text"), shingle, bits)
             .filter("doc_id > component_id").select("doc_id.*").distinct())
    return (marked.join(later, ["doc_id", "_text"], "left_anti").select(*documents.columns, "_text")
            .dropDuplicates(["doc_id", "_text"]).drop("_text"))
