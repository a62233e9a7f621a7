"""Operators on single texts against plain versions of themselves and the tokenizer libraries."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portlake import storage
from portlake.llm import byte_bpe, language, quality, queries, token_counts
from portlake.llm.batches import add_columns
from texts import data_dir, rows


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts and a sample folder's documents, with columns named like results."""
    made = spark.createDataFrame(rows(), "doc_id long, text string")
    given = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text", "lang")
    return made.unionByName(given, allowMissingColumns=True).selectExpr("*", "'x' n_words", "'x' ids", "'x' score").cache()


def test_token_ids_equal_the_library_and_decode_to_the_text(documents):
    file = queries.rank_file()
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(documents, file), file).collect()
    assert len(found) == documents.count()
    for row in found:
        assert row.ids == library.encode_ordinary(row.text or ""), row.text and row.text[:80]
        assert bytes(row.decoded) == (row.text or "").encode()


def test_long_texts_without_a_break(spark):
    """Merged together and in few steps, they still equal the library's."""
    pick = random.Random(2)
    texts = ["a" * 100_000, " " * 100_000, "ab" * 50_000] + ["".join(pick.choices(letters, k=size)) for letters, size in [
        ("abcdefghijklmnopqrstuvwxyz", 50_000), ("ACGT", 20_000), ("ab", 20_000), ("aeàé日本", 3000), *[("etaoin", n) for n in range(60, 400, 7)]]]
    file = queries.rank_file()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.ByteBpe(file).ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), file), file).collect():
        assert row.ids == library.encode_ordinary(row.text), row.text[:80]
        assert bytes(row.decoded) == row.text.encode()


def test_token_counts_equal_the_library(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    library.no_truncation()
    library.no_padding()
    for row in token_counts.count_tokens(documents, file).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text and row.text[:80]
        assert row.n_bytes == len((row.text or "").encode())


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_and_base_rules(documents):
    for row in quality.quality(documents).collect():
        counts = plain_counts(row.text or "")
        assert tuple(row[name] for name in quality.COUNTS) == counts, row.text and row.text[:80]
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)


def test_quality_rejects_what_no_language_looks_like(spark):
    """The texts are made up: prose, a code dump and a number table."""
    words = [f"the fox{c} and a dog{c} ran to{c} the river{c} that was{c} not far{c} from{c} it, " for c in "abcdefgh"]
    good = [(i, "en", " ".join(words[i:] + words[:i])) for i in range(6)]
    bad = [(10, None, " ".join(f"{{{i}}};//==>>{i * 7}" for i in range(200))), (11, None, " ".join(map(str, range(5000, 5400))))]
    kept = {r.doc_id: r.kept for r in quality.quality(spark.createDataFrame(good + bad, "doc_id long, lang string, text string")).collect()}
    assert kept == {**{i: True for i in range(6)}, 10: False, 11: False}


def plain_distance(p: list[float], q: list[float]) -> float:
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(sum(a * math.log2(a / m) for h in (p, q) for a, m in zip(h, middle) if a) / 2)


def test_quality_verdicts_follow_from_the_histograms(spark):
    """Common words and references counted plainly, from distinct labelled texts."""
    texts = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "lang", "text")
    rows = texts.collect()
    words = {r.doc_id: [w.decode().lower().strip(".,;:!?'\"()-") for w in (r.text or "").encode().split()] for r in rows}
    common, references = {}, {}
    for lang in {r.lang for r in rows} - {None}:
        counts = Counter(w for r in rows if r.lang == lang for w in words[r.doc_id] if any(c.isalpha() for c in w))
        common[lang] = [w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:quality.COMMON_WORDS]]

    def shape(doc_id: int, lang: str) -> list[float]:
        parts = [words[doc_id].count(w) / len(words[doc_id]) for w in common[lang]]
        return [*parts, max(0, 1 - sum(parts))]

    assert quality.common_words(texts) == common
    for lang in common:
        once = {r.text: r.doc_id for r in rows if r.lang == lang and len(words[r.doc_id]) >= 50}
        shapes = [shape(i, lang) for i in once.values()]
        references[lang] = [sum(column) / len(shapes) for column in zip(*shapes)]
    rejected = 0
    for row in quality.quality(texts).collect():
        n = len(words[row.doc_id])
        if n < 50:
            assert row.word_distance is None and not row.kept
            continue
        distance = min(plain_distance(shape(row.doc_id, lang), references[lang]) for lang in common)
        assert row.word_distance == pytest.approx(distance, abs=1e-6)
        far = distance > 0.15 + 1.6 / math.sqrt(n)
        assert row.kept == (not row.base_failed and not far and row.class_distance <= quality.MAX_CLASS_DISTANCE)
        rejected += far and not row.base_failed and row.class_distance <= quality.MAX_CLASS_DISTANCE
    assert rejected


def test_quality_keeps_good_documents_and_rejects_bad_ones(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = quality.quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id").filter("not base_failed").collect()
    kept = {label: [r.kept for r in judged if r.label == label] for label in (0, 1)}
    assert len(kept[1]) > 200 and all(kept[1])
    assert kept[0].count(False) > 0.8 * len(kept[0])


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.document_languages(spark, folder).filter("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").filter("lang is not null"), "doc_id").collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert len(found) > 100 and right >= 0.95 * len(found)


def test_language_of_odd_texts(spark, documents):
    model = language.train(documents)
    for row in language.identify(documents, model).collect():
        assert 0 <= row.score <= 1
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in model.languages


def test_number_signs_are_no_letters():
    model = language.LanguageModel(["en"], np.ones((1, language.BUCKETS)), np.ones(1))
    texts = ["½ ²", "Ⅷ", "_12_", None, "", "½a"]
    assert [lang for lang, _ in model.predict(texts)] == ["und"] * 5 + ["en"]


def test_batches_score_like_single_texts():
    random_state = np.random.default_rng(0)
    model = language.LanguageModel(["a", "b", "c"], random_state.random((3, language.BUCKETS)), np.array([1.0, 2.0, 3.0]))
    texts = ["one", None, "two words", "", "three", "1"]
    for text, (lang, score) in zip(texts, model.predict(texts)):
        assert (lang, pytest.approx(score)) == model.predict([text])[0]
        if lang != "und":
            counts = language._grams(text)
            plain = np.exp(model.prior + model.log_prob @ counts)
            assert score == pytest.approx(plain.max() / plain.sum()) and lang == "abc"[plain.argmax()]


def test_without_rows_or_labels(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    unlabelled = spark.createDataFrame([(1, None, "some text")], none.schema)
    model = language.train(none)
    assert language.identify(unlabelled, model).first().lang_pred == "und"
    assert language.identify(none, model).count() == quality.quality(none).count() == 0
    assert not quality.quality(unlabelled).first().kept
    assert byte_bpe.encode(none, queries.rank_file()).count() == 0


def test_other_columns_pass_and_equal_names_are_replaced(spark):
    table = spark.createDataFrame([(1, "ab", {"k": [1.5]}), (None, None, None)], "n int, text string, m map<string,array<double>>")
    found = add_columns(table, "text", {"n": "bigint"}, lambda: lambda texts: [(len(t or ""),) for t in texts])
    assert sorted(map(tuple, found.collect()), key=str) == [("ab", {"k": [1.5]}, 2), (None, None, 0)]


def test_workers_get_long_texts_in_small_portions(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    storage.ship_package(spark)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 10000) text")
    found = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r.bytes for r in found) < 2 * storage.WORKER_BYTES
