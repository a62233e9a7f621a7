"""How differently the sources of each language use its words.

Copies of a text are collapsed first: each distinct text of a language is cut into
terms once, and its counts are weighted by how often each source holds it.  A term
belongs to the vocabulary of a language if enough of its documents have it.

Every source then has a smoothed share of each vocabulary term, and the distance of
two sources is a sum over the vocabulary.  Most terms are missing from most sources
and have one and the same share there.  So the sum starts as if both sources lacked
every term, and is corrected for the terms that one or both of them have.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlake.storage import ship_package, stored

#: Letters A to Z and everything beyond ASCII, in UTF-8 that is already lower-case.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Shares are whole numbers of billionths, so that all sums are exact.
SCALE = 10**9
#: Added to every count, so that a term a source lacks has a share too.
SMOOTHING = 2
#: Counts that a task gathers before it sends them on (about 200 bytes each).
GATHERED = 500_000


def _distinct_texts(documents: DataFrame) -> DataFrame:
    """Each text of a language once, with the sources that have it and how often.

    Texts are told apart by their SHA-256.  Copies are counted where they are read, so
    neither a text nor a source that many rows share gathers them in one task.
    """
    marked = documents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sources = (marked.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
               .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return marked.groupBy("lang", "digest").agg(F.max("text").alias("text")).join(sources, ["lang", "digest"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task: occurrences and documents of each term per language and source."""
    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), len(terms)), pa.repeat(pa.scalar(source), len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(counts.values(), pa.int64()), pa.array(map(documents[lang, source].get, terms), pa.int64())],
                names=["lang", "source", "term", "n", "documents"])

    occurrences, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, text, sources in zip(*(batch.column(c) for c in ("lang", "text", "sources"))):
            counts = Counter(_TERM.findall(text.as_py().encode().lower()))
            for source in sources.as_py():
                key, copies = (lang.as_py(), source["source"]), source["copies"]
                total, holding = occurrences[key], documents[key]
                size -= len(total)
                for term, n in counts.items():
                    total[term] += n * copies
                    holding[term] += copies
                size += len(total)
            if size > GATHERED:
                yield from gathered()
                occurrences, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    yield from gathered()


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents, of the terms that occur."""
    ship_package(documents.sparkSession)
    return (_distinct_texts(documents).select("lang", "text", "sources")
            .mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(n: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share of a term, in billionths and at least 1."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * vocabulary).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how each source differs from others.

    Part ``pair`` ranks all other sources of the same language by their distance.  Part
    ``term`` ranks the ``top`` terms that set the source apart from its language.  The
    value sums (p - q)**2 / (p + q), rounded down, over the vocabulary: all terms in at
    least ``min_documents`` documents of the language.  Equal values are ranked by item.

    ``documents`` needs lang, source and text; NULL counts as an empty string in each.
    Repeated rows are documents of their own.  A source without any term is compared
    like the others; without a vocabulary all distances are 0.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, _ = stored(term_counts(documents), "term-counts")
    vocabulary = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("holding"))
                  .filter(F.col("holding") >= min_documents).drop("holding"))
    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    kept = counts.drop("documents").join(vocabulary, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups, _ = stored(documents.select("lang", "source").distinct().join(languages, "lang", "left")
                       .join(totals, ["lang", "source"], "left").fillna(0)
                       .withColumn("absent", F.when(F.col("vocabulary") > 0, _share(F.lit(0), F.col("total"), F.col("vocabulary")))),
                       "sources")
    shares, _ = stored(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("lang_share")), "term-shares")
    pairs = _pair_distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _distance(F.col("share"), F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).filter(F.col("rank") <= top))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, their distance."""
    def summed(value: Column) -> Column:
        return F.sum(value).alias("value")

    pair = [F.col("a.lang"), F.col("a.source"), F.col("b.source").alias("item")]
    a, b = groups.alias("a"), groups.alias("b")
    both_absent = _distance(F.col("a.absent"), F.col("b.absent"))
    without_terms = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") < F.col("b.source")))
                     .select(*pair, F.coalesce(both_absent * F.col("a.vocabulary"), F.lit(0)).alias("value")))
    # Sources have many terms but few different shares of them.
    a = shares.groupBy("lang", "source", "absent", "share").agg(F.count("*").alias("terms")).alias("a")
    in_one = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") != F.col("b.source")))
              .groupBy(*pair).agg(summed(F.col("terms") * (_distance(F.col("a.share"), F.col("b.absent")) - both_absent))))
    a, b = shares.alias("a"), shares.alias("b")
    in_both = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.term") == F.col("b.term"))
                      & (F.col("a.source") < F.col("b.source")))
               .groupBy(*pair).agg(summed(
                   _distance(F.col("a.share"), F.col("b.share")) - _distance(F.col("a.share"), F.col("b.absent"))
                   - _distance(F.col("a.absent"), F.col("b.share")) + both_absent)))
    one_way = without_terms.union(in_one).union(in_both)
    return (one_way.union(one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
            .groupBy("lang", "source", "item").agg(summed(F.col("value"))))


#: The same for DuckDB over the table ``documents``, term by term and source by source.
DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () id, coalesce(lang, '') lang, coalesce(source, '') source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') body from documents),
found as (select id, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) term from docs),
kept as (select lang, term, count(*) lang_n from found group by all having count(distinct id) >= 10),
languages as (select lang, count(*) v, sum(lang_n) lang_total from kept group by lang),
sources as (select distinct lang, source from docs),
n as (select lang, source, term, count(*) n from found join kept using (lang, term) group by all),
totals as (select lang, source, sum(n) total from n group by all),
shares as (
  select lang, source, term, coalesce(n, 0) n, 1 + 1000000000 * (coalesce(n, 0) + 2) // (coalesce(total, 0) + 2 * v) p,
         1 + 1000000000 * (lang_n + 2) // (lang_total + 2 * v) q
  from sources join kept using (lang) join languages using (lang)
  left join n using (lang, source, term) left join totals using (lang, source)),
results as (
  select a.lang, a.source, 'pair' part, b.source item,
         coalesce((select sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) from shares x join shares y using (lang, term)
                   where x.lang = a.lang and x.source = a.source and y.source = b.source), 0) as value
  from sources a join sources b on a.lang = b.lang and a.source <> b.source
  union all
  select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from shares where n > 0 and p > q)
select lang, source, part, item, value::bigint as value,
       row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from results qualify part = 'pair' or rank <= 10
"""
