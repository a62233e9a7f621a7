"""Near-duplicates, contamination and URL verdicts against brute force over small tables."""

from __future__ import annotations

import re

import pytest
import xxhash

from portlake.llm import decontamination, simhash, url_filter
from portlake.llm.url_filter import Rule
from texts import PASSAGE, data_dir, rows


@pytest.fixture(scope="module")
def documents(spark):
    made = spark.createDataFrame(rows(), "doc_id long, text string")
    given = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text")
    return made.union(given).selectExpr("*", "'x' fingerprint", "'x' n_words").cache()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(documents):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            if low < group[a]:
                group[a], changed = low, True
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_duplicates_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    twice = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "x y z")], none.schema)
    assert simhash.keep_one_per_group(twice).count() == 2


def test_one_document_per_group_when_ids_repeat(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "other words stand here"), (3, "other words stand here"),
            (4, "one more text"), (4, "ONE more text"), (1, "last of all texts")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [
        (1, "a b c d"), (1, "last of all texts"), (2, "other words stand here"), (4, "one more text")]


def test_links_of_close_fingerprints(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << i) ^ (1 << j) for i, j in [(0, 63), (5, 5), (31, 32), (7, 40)]]
    signed = [n - (1 << 64) if n >> 63 else n for n in near]
    found = simhash.links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert set(map(tuple, found.collect())) == expected


def plain_contamination(text: str | None, items: list[tuple[str, str]]) -> tuple:
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, ids = words(text), set(), set()
    for item_id, passage in items:
        item = words(passage)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(own) - size + 1) if windows else ():
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(item_id)
    return len(own), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(own)


def test_contamination(spark, documents):
    made = [(1, PASSAGE), (2, "short item"), (3, None), (4, " ,. "), (5, "text"), (10, PASSAGE), (10, PASSAGE), (11, "a a a a a a a a a a a a a a a")]
    given = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").collect()]
    items = [(str(i), t) for i, t in [*made, *given]]
    expected = {r.doc_id: plain_contamination(r.text, items) for r in documents.collect()}
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: tuple(r[1:]) for r in decontamination.contamination(documents, benchmark).collect()}
    assert found == expected
    clean = decontamination.without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[3]}


def test_contamination_by_items_without_id(spark):
    documents = spark.createDataFrame([(1, f"{PASSAGE} and {PASSAGE}"), (2, "a short item"), (3, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, PASSAGE), (None, "short item"), ("7", "item")], "item_id string, text string")
    found = decontamination.contamination(documents, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 31, 30, [], True), (2, 3, 2, ["7"], True), (3, 1, 0, [], False)]
    assert [r.doc_id for r in decontamination.without_contaminated(documents, benchmark).collect()] == [3]


def test_contamination_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents, none).filter("contaminated or n_hit > 0").count() == 0
    assert decontamination.contamination(documents.limit(0), none).count() == 0


def test_url_verdicts(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "evil.net", "/")]
    pages = [(1, "https://a.org/x"), (2, "http://WWW.bad.org/x/1?q#f"), (3, "http://notbad.org/x/1"), (4, None), (5, "no scheme"),
             (6, "http://mirror.com/1"), (7, "http://mirror.com/2"), (8, "http://other.com/?://"), (9, "http://evil.net"), (6, "http://mirror.com/1")]
    links = [("http://mirror.com/1", "http://hop.com/"), ("http://hop.com/", "http://evil.net/home"),
             ("http://mirror.com/2", "http://evil.net/two"), ("http://mirror.com/2", "http://a.org/"), (None, "http://evil.net/home")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                  spark.createDataFrame(links, "from_url string, to_url string"), rules)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "a.org", "/x", "org/", "allow"), (2, "www.bad.org", "/x/1", "bad.org/x/", "block"), (3, "notbad.org", "/x/1", "org/", "allow"),
        (4, "", "", None, "allow"), (5, "", "", None, "allow"), (6, "mirror.com", "/1", None, "block"), (6, "mirror.com", "/1", None, "block"),
        (7, "mirror.com", "/2", None, "allow"), (8, "other.com", "/", None, "allow"), (9, "evil.net", "", None, "allow")]


def test_links_of_pages(spark):
    pages = spark.createDataFrame([("http://www.a.com/x/?utm_source=f#top", '<LINK rel="canonical" href="https://b.com/x">'), (None, None)],
                                  "url string, html string")
    assert url_filter.canonical_links(pages).first().to_url == "https://b.com/x"
    assert [r.to_url for r in url_filter.plain_url_links(pages).collect()] == ["https://a.com/x"]


def test_canonical_links_are_resolved(spark):
    pages = [("http://a.net/d/1", "/x/?a=1&amp;b=2"), ("http://b.net/d/1", "2"), ("https://c.net/1", "//www.d.net/x/"), ("n/a", "/"),
             ("n/a", "http://e.net/"), ("http://f.net/", "mailto:x"), ("http://g.net/", "http://[g"), ("http://h.net/1", "3'><base href='/sub/")]
    table = spark.createDataFrame([(u, f"<link rel='canonical' href='{h}'>") for u, h in pages], "url string, html string")
    assert {tuple(r) for r in url_filter.canonical_links(table).collect()} == {
        ("http://a.net/d/1", "http://a.net/x/?a=1&b=2"), ("http://a.net/x/?a=1&b=2", "https://a.net/x/?a=1&b=2"),
        ("http://b.net/d/1", "http://b.net/d/2"), ("http://b.net/d/2", "https://b.net/d/2"),
        ("https://c.net/1", "https://www.d.net/x/"), ("https://www.d.net/x/", "https://d.net/x"),
        ("http://h.net/1", "http://h.net/sub/3"), ("http://h.net/sub/3", "https://h.net/sub/3")}


def test_blocks_follow_canonical_links_but_not_across_sites(spark):
    pages = [(1, "http://bad.net/x/1", "/"), (2, "http://good.com/1", "/"), (3, "http://mirror.com/1", "https://www.bad.net/x/"),
             (4, "http://bad.net/x", "")]
    table = spark.createDataFrame([(i, u, f'<link rel="canonical" href="{h}">') for i, u, h in pages], "page_id long, url string, html string")
    links = url_filter.canonical_links(table).union(url_filter.plain_url_links(table))
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(table, links, [Rule("block", "bad.net", "/x")]).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "block", 4: "block"}
