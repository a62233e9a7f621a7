"""The corpus jobs over a folder of raw tables.

Each function takes the session and the folder that holds ``documents``, ``pages``
and ``benchmark`` as Parquet, and returns one row per document or page.  Vocabulary
files are in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.llm import (byte_bpe, decontamination, html_text, language, periodic, quality, sharding, simhash,
                          source_divergence, token_counts, url_filter, warc)
from portlake.llm.url_filter import Rule
from portlake.storage import fresh_dir

#: Documents of more tokens do not fit a training sequence.
MAX_TOKENS = 2048
#: Files that a training run reads side by side.
SHARDS = 16
RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def rank_file() -> str:
    """The byte-level BPE vocabulary of the corpus."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _sha256(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    documents = _read(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(documents.filter("not held_out"))
    return (language.identify(documents.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    tokens = byte_bpe.encode(_read(spark, root, "documents").select("doc_id", "text"), rank_file()).drop("text")
    return (byte_bpe.decode(tokens, rank_file())
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    _sha256(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_read(spark, root, "documents"), shingle=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repetition per document, and whether to keep it."""
    return quality.quality(_read(spark, root, "documents")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "class_distance", "word_distance")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (token_counts.count_tokens(_read(spark, root, "documents").select("doc_id", "text"), tokenizer)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit")))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, by rule or by that of its aliases."""
    pages = _read(spark, root, "pages")
    links = url_filter.canonical_links(pages).union(url_filter.plain_url_links(pages))
    return url_filter.judge_urls(pages, links, RULES)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of all pages, read back from the archives they are written to."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_read(spark, root, "pages"), path)
    records = warc.read_archives(spark, path).filter(F.col("record_type").isin("response", "revisit"))
    digest = F.coalesce(warc.base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1))
    return records.select(
        warc.page_id("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", warc.page_id("refers_to").cast("long").alias("refers_to"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in whose."""
    found = decontamination.contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha256(F.col("item_ids"), ",").alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_read(spark, root, "pages").select("page_id", "html")).select("page_id", "text")


def looping_documents(documents: DataFrame) -> DataFrame:
    """How often each document's words run in circles, its strongest run, and digests of all.

    A run is stronger the more periods it has.  ``collapsed_sha256`` is that of the text
    without the repetitions.
    """
    found = periodic.collapse_runs(documents.select("doc_id", "text")).drop("text")

    def stronger_first(a: Column, b: Column) -> Column:
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return F.when((x > y) | ((x == y) & earlier), -1).otherwise(1)

    strongest = F.get(F.array_sort("runs", stronger_first), F.lit(0))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (found.withColumn("run", strongest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                    _sha256(lines, "").alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document after all of them were shuffled."""
    path = fresh_dir(spark, "shuffled")
    sharding.write_shuffled(_read(spark, root, "documents"), path)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path, SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set them apart."""
    return source_divergence.divergence(_read(spark, root, "documents"))
