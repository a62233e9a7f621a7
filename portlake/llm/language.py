"""Language identification with naive Bayes over hashed character n-grams.

Training counts the n-grams (one to four characters) of every labelled text into
``BUCKETS`` hash buckets per language.  The smoothed log-probabilities are a
matrix of one row per language, small enough to broadcast.  A text scores the sum
of its n-grams' columns: one sparse product for a whole batch of texts.

That a language is likelier than the others does not mean that a text is in it.  A
text's *fit*, the mean log-probability of its n-grams, tells: it does not grow with
the text's length, and is far lower in a language that was never learned.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.batches import add_columns
from portlake.storage import ship_package

BUCKETS = 1 << 15
MAX_GRAM = 4
#: Added to every count, so that an unseen n-gram does not rule out a language.
SMOOTHING = 0.5
#: A text is foreign if its fit is so many standard deviations below the mean of its
#: language.  At most one in SPREADS ** 2 of the labelled texts can be, however they vary.
SPREADS = 10
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_CHUNK = 1 << 20


def _grams(text: str | None) -> np.ndarray | None:
    """How often each bucket occurs in ``text``; None without a letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # number signs such as a half are no digits
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(codes), _CHUNK):
        part = codes[at:at + _CHUNK + MAX_GRAM - 1]
        mixed = np.zeros(len(part), np.uint64)
        for n in range(1, MAX_GRAM + 1):
            mixed = mixed[:len(part) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + part[n - 1:]
            bucket = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(49)).astype(np.int64)
            counts += np.bincount(bucket[:_CHUNK], minlength=BUCKETS)
    return counts


class LanguageModel:
    """Log-probabilities per language, and the share of texts in each."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray):
        self.languages = languages
        self.smooth = smooth = counts + SMOOTHING
        self.log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True)) if languages else smooth
        self.prior = np.log(texts / texts.sum()) if languages else texts

    def predict(self, texts: list) -> list[tuple[str, float]]:
        """(language, probability) of each text; ties go to the first name."""
        return self.likeliest([_grams(text) for text in texts])

    def likeliest(self, counts: list[np.ndarray | None]) -> list[tuple[str, float]]:
        """(language, probability) of texts with these n-grams."""
        used = [np.flatnonzero(c) for c in counts if c is not None]
        if not used or not self.languages:
            return [("und", 0.0)] * len(counts)
        # The texts' counts as a sparse matrix: the buckets of one text after another.
        starts = np.cumsum([0, *map(len, used[:-1])])
        values = np.concatenate([c[u] for c, u in zip((c for c in counts if c is not None), used)])
        score = self.prior[:, None] + np.add.reduceat(self.log_prob[:, np.concatenate(used)] * values, starts, axis=1)
        best = score.argmax(axis=0)
        certain = 1 / np.exp(score - score.max(axis=0)).sum(axis=0)
        found = iter(zip((self.languages[b] for b in best), certain.tolist()))
        return [("und", 0.0) if c is None else next(found) for c in counts]

    def fit(self, counts: np.ndarray | None, learned_as: str | None = None) -> float | None:
        """Mean log-probability of a text's n-grams; None without a letter.

        Each n-gram counts in the language where it is likeliest, so that a text in
        several learned languages fits too.  A text that was learned from is judged by
        the other texts alone: ``learned_as`` is the language that it was counted in.
        """
        if counts is None or not self.languages:
            return None
        used = np.flatnonzero(counts)
        log_prob = self.log_prob[:, used]
        if learned_as is not None:
            own = self.languages.index(learned_as)
            log_prob[own] = np.log((self.smooth[own, used] - counts[used]) / (self.smooth[own].sum() - counts.sum()))
        return float(log_prob.max(axis=0) @ counts[used] / counts.sum())


def train(documents: DataFrame) -> LanguageModel:
    """Learns from all rows of ``documents`` (text, lang) that have a language.

    Tasks send their count per language and bucket, not their n-grams; the driver
    receives ``BUCKETS`` numbers per language.  Texts without letters teach nothing.
    """
    ship_package(documents.sparkSession)
    labelled = documents.select("lang", "text").filter("lang is not null")

    def summed(batches):
        total: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = _grams(text)
                if counts is not None:
                    total[lang] = total.get(lang, 0) + counts
                    texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)),
                 pa.array(np.append(counts[used], texts[lang]))], names=["lang", "bucket", "n"])

    rows = (labelled.mapInArrow(summed, "lang string, bucket bigint, n double")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts, texts = np.zeros((len(languages), BUCKETS)), np.zeros(len(languages))
    if not languages:
        return LanguageModel(languages, counts, texts)
    where = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    bucket, n = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    texts[where[bucket < 0]] = n[bucket < 0]
    counts[where[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    return LanguageModel(languages, counts, texts)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, the model's probability for it.

    Only the text counts.  NULL texts and texts without a letter get ``und`` and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, "text", {"lang_pred": "string", "score": "double"},
                       lambda: shared.value.predict)


def lowest_fits(documents: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The fit below which a text is foreign, for each language of ``model``.

    ``documents`` (text, lang) are those that the model was trained on.  A language
    whose texts vary less than all texts do, as a few or copied ones may, is given
    the spread of all.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def fits(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            found = [shared.value.fit(_grams(text), lang) for lang, text in zip(langs, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.float64())],
                                             names=["lang", "fit"])

    rows = (documents.select("lang", "text").filter("lang is not null").mapInArrow(fits, "lang string, fit double")
            .filter("fit is not null").groupBy("lang")
            .agg(F.count("fit").alias("n"), F.avg("fit").alias("mean"), F.var_pop("fit").alias("variance")).collect())
    overall = sum(r.n * r.variance for r in rows) / max(sum(r.n for r in rows), 1)
    return {r.lang: r.mean - SPREADS * max(r.variance, overall) ** 0.5 for r in rows}


def without_foreign(documents: DataFrame, model: LanguageModel, lowest: dict[str, float],
                    min_score: float) -> DataFrame:
    """``documents`` whose text is in a language of ``model``, by score and by fit.

    ``lowest`` is what :func:`lowest_fits` returns.  Texts without a letter go.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        def known(texts: list) -> list[tuple[bool]]:
            counts = [_grams(text) for text in texts]
            return [(score >= min_score and lang in lowest and shared.value.fit(c) >= lowest[lang],)
                    for c, (lang, score) in zip(counts, shared.value.likeliest(counts))]
        return known

    marked = add_columns(documents.select("text", F.struct("*").alias("row")), "text", {"known": "boolean"}, start)
    return marked.filter("known").select("row.*")
