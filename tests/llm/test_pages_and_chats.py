"""Web archives, page texts, chat lines and the pipeline.  Pages and chats are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import pathlib
import random

import pytest

import corpus_pipeline
from portlake.llm import queries, warc
from portlake.llm.chat_format import format_chats
from portlake.llm.html_text import extract_text, visible_text
from portlake.storage import fresh_dir
from texts import data_dir


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, compression):
    tricky = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(5, "http://a/5", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://b\r\nX: y", tricky),
             (3, "http://c", None), (4, "http://d", ""), (6, "http://e", "x" * 3_000_000)]
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, compression=compression)
    records = warc.read_archives(spark, path)
    found = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert {i: r.record_type for i, r in found.items()} == {
        5: "revisit", 2: "response", 9: "revisit", 1: "response", 3: "response", 4: "revisit", 6: "response"}
    for page_id, _, html in pages:
        row = found[page_id]
        assert row.payload_digest == f"sha1:{digest(html)}" and row.payload_length == len((html or "").encode())
        assert (row.payload is None) if row.record_type == "revisit" else bytes(row.payload) == (html or "").encode()
    assert found[5].refers_to == "<urn:page:2>" and found[9].url is None and found[1].url == "http://b%0D%0AX: y"
    few = records.filter("record_type = 'revisit' and url like '%a/5'")
    assert [r.record_id for r in few.collect()] == ["<urn:page:5>"]
    assert warc.read_archives(spark, path, payload=False).filter("payload is not null").count() == 0


def test_broken_records_are_set_aside(spark):
    """The records are made up, some of them deliberately corrupted."""
    def record(url: bytes, length: bytes = b"4") -> bytes:
        return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: " + url + b"\r\nContent-Length: " + length + b"\r\n\r\nbody\r\n\r\n"

    parts = [record(b"a"), record(b"b", b"four"), record(b"\xff"), record(b"c", b"2"), record(b"d"), record(b"e", b"99")]
    cut = warc._packed(record(b"f"))
    files = {"plain.warc": b"".join(parts), "packed.warc.gz": b"".join(map(warc._packed, parts)),
             "other.warc.gz": b"".join(map(gzip.compress, parts)), "cut.warc.gz": cut[:40] + bytes(len(cut) - 40) + warc._packed(record(b"g"))}
    for name, data in files.items():
        folder = pathlib.Path(fresh_dir(spark, "archives"))
        folder.mkdir(parents=True)
        (folder / name).write_bytes(data)
        records = warc.read_archives(spark, str(folder))
        good = {r.url: bytes(r.payload) for r in records.filter("problem is null").collect()}
        if name == "cut.warc.gz":
            assert good == {"g": b"body"}
        else:
            assert good == {"a": b"body", "\ufffd": b"body", "c": b"bo", "d": b"body"}
            assert {r.url for r in records.filter("problem is not null and url is not null").collect()} == {"b", "e"}
            assert [bytes(r.payload) for r in records.filter("url = 'd'").collect()] == [b"body"]


def test_unwanted_payloads_stay_packed(spark):
    """What follows the headers of the first record is no valid gzip data, so decompressing it would fail."""
    unwanted = warc._packed(b"WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 900000\r\n\r\n" + random.Random(1).randbytes(900_000))
    unwanted = unwanted[:500_000] + bytes(len(unwanted) - 500_000)
    wanted = warc._packed(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n")
    reader = warc.WarcReader("", True)
    reader.wanted = {"record_type": {"resource"}}
    rows = list(reader._rows(io.BufferedReader(io.BytesIO(unwanted + wanted))))
    assert rows[0] is None and rows[1]["payload"] == b"ok" and len(rows) == 2


def test_archive_of_no_pages(spark):
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_archive_records_of_a_table(spark):
    folder = data_dir("odd")
    found = queries.page_archive_records(spark, folder).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert len(found) >= len(pages)
    for r in found:
        assert (r.payload_digest, r.payload_bytes) == (digest(pages[r.page_id]), len((pages[r.page_id] or "").encode()))


PAGES = {
    None: "",
    "": "",
    "plain <b>bold</b> text": "plain bold text",
    "<p>one<p>two": "one\n\ntwo",
    "<ul><li>a<li>b<ol><li>c<li>d</ol></ul>after": "- a\n- b\n  1. c\n  2. d\n\nafter",
    "<table><tr><td>a<td>long<tr><td>wide one<td>b</table>": "a        | long\nwide one | b",
    "x<div hidden>no<p>no</div>y<span style='display: none'>no</span>z": "xyz",
    "<script>var t='</p>'</script><style>p{}</style>&lt;shown&gt;&amp;": "<shown>&",
    "</b></table>stray<br>end</td>": "stray\nend",
    "<pre>a\n  b</pre>": "a\n  b",
    "a<!-- no -->b": "ab",
    "<html><head><title>no</title><body>text</body></html>": "text",
    "<head>\n<meta charset=utf-8><style>p{}</style>\n<p>one<p>two": "one\n\ntwo",
    "<head><noscript><img alt=no>no</noscript><link rel=icon><img alt=shown>": "shown",
    "<head> <title>no</title> text <b>bold</b></head> end": "text bold end",
    "<html><head><head><html><title>no</title></head><body>text": "text",
}


@pytest.mark.parametrize("html", PAGES)
def test_visible_text(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_repeated_pages(spark):
    deep = "<div>" * 20_000 + "inside" + "</div>" * 20_000
    pages = spark.createDataFrame([(1, deep, "x"), (1, deep, "x"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).select("page_id", "text").collect())) == [(1, "inside"), (1, "inside"), (2, "")]


def test_chat_lines(spark):
    call = {"q": "x", "n": 3}
    messages = [
        ("c", 1, "user", "hi", None, None, None), ("c", 2, "assistant", None, "1", "search", json.dumps(call)),
        ("c", 5, "tool", "found", "1", None, None), ("c", 3, "assistant", None, "2", "search", '{"q": 5}'),
        ("c", 4, "assistant", None, "3", "search", '{"q": "no answer"}'), ("c", 6, "tool", "lost", "9", None, None),
        ("c", 7, "tool", "r", "2", None, None), ("d", 1, "assistant", None, "1", "fly", "not json"), (None, None, None, None, None, None, None),
        ("d", 2, "assistant", None, None, "search", '{"q": "a", "extra": 1}'), ("c", 1, "user", "hi", None, None, None)]
    table = spark.createDataFrame(messages, "conv_id string, turn int, role string, text string, call_id string, tool string, arguments string")
    found = format_chats(table, {"search": {"q": "string", "n": "integer?"}}).collect()
    assert len(found) == len(messages)
    lines = {(r.conv_id, r.turn, r.step): (r.line, r.problem) for r in found}
    assert lines["c", 2, 0] == ('{"arguments":{"n":3,"q":"x"},"call_id":"1","role":"assistant","tool":"search"}', None)
    assert lines["c", 2, 6] == ('{"call_id":"1","content":"found","role":"tool"}', None)
    problems = {key: problem for key, (_, problem) in lines.items() if problem}
    assert problems == {("c", 3, 0): "bad arguments", ("c", 4, 0): "no result", ("c", 6, 0): "no call",
                        ("d", 1, 0): "unknown tool", ("d", 2, 0): "bad arguments"}
    assert format_chats(table.limit(0), {}).count() == 0


def test_pipeline_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 kept", "2 score", "'a' ids")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = set(map(tuple, kept.collect()))
        assert rows and rows <= set(map(tuple, docs.collect()))
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_language_stage_rejects_only_foreign_texts(spark):
    """The foreign texts are made up: Italian, Finnish, Russian and random letters."""
    folder = data_dir("sf0.01")
    clean = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text").filter("size(split(text, ' ')) >= 50")
    letters = random.Random(1)
    foreign = [
        "I bambini giocavano nel giardino e il sole splendeva tutto il giorno, finché non venne la sera e tornarono a casa. " * 4,
        "Lapset leikkivät pihalla ja aurinko paistoi koko päivän, kunnes ilta tuli ja kaikki menivät kotiin nukkumaan. " * 5,
        "Дети играли в саду, и солнце светило весь день, пока не наступил вечер. " * 6,
        " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100))]
    unlabelled = clean.limit(50).selectExpr("doc_id + 1000000 doc_id", "string(null) lang", "text")
    made = spark.createDataFrame([(-1 - i, None, text) for i, text in enumerate(foreign)], clean.schema)
    good = clean.union(unlabelled).cache()
    kept = corpus_pipeline.keep_known_languages(spark, good.union(made), folder)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in good.collect())


def test_pipeline(spark):
    folder = data_dir("odd")
    found = corpus_pipeline.run(spark, folder)
    given = {(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = found.collect()
    assert rows and all((r.doc_id, r.text) in given and r.ids for r in rows)
