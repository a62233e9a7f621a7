"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a text: its characters by class, and its words by the most
frequent words of a language, which are counted over all labelled texts.  The
references are the mean histograms of all distinct texts per language label.  A
document is rejected when its Jensen-Shannon distance to even the nearest reference
is too large.  Short texts have noisy histograms: the accepted word distance shrinks
with length, and the shortest texts are not judged this way.  Some plain counts of
symbols and repetition come with the verdict.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.llm.batches import add_columns

#: Texts of fewer words are not compared with the references.
MIN_WORDS = 50
#: Largest accepted distance (0 to 1) of the character histogram.
MAX_CLASS_DISTANCE = 0.25
#: Largest accepted distance of the word histogram: that of an endless text, and what the
#: noise of counting adds to it, divided by the square root of the number of words.
MAX_WORD_DISTANCE = 0.15
WORD_NOISE = 1.6
#: How many of its most frequent words describe a language.
COMMON_WORDS = 20

_MARKS = ".,;:!?'\"()-"
_SYMBOL = re.compile(r"[#*$%&|<>]")
_CLASSES = ["lower", "upper", "letter", "digit", "space", "stop", "symbol", "other"]

COUNTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
          "n_repeat_words": "bigint"}


def _class_of(char: str) -> int:
    if char.isspace():
        return 4
    if char in _MARKS:
        return 5
    kind = unicodedata.category(char)
    return {"Ll": 0, "Lu": 1}.get(kind, {"L": 2, "M": 2, "N": 3, "P": 6, "S": 6}.get(kind[0], 7))


class _Shapes:
    """Histograms of texts; the one of words has a row for each language of ``common``."""

    def __init__(self, common: list[list[str]]):
        self.classes: dict[str, int] = {}
        self.places: dict[str, list[tuple[int, int]]] = {}
        self.languages = len(common)
        for language, words in enumerate(common):
            for place, word in enumerate(words):
                self.places.setdefault(word, []).append((language, place))

    def of_characters(self, text: str) -> np.ndarray:
        found = np.zeros(len(_CLASSES))
        for char, n in Counter(text).items():
            if char not in self.classes:
                self.classes[char] = _class_of(char)
            found[self.classes[char]] += n
        return found / max(found.sum(), 1)

    def of_words(self, words: list[str]) -> np.ndarray:
        found = np.zeros((self.languages, COMMON_WORDS + 1))  # the last place is for all other words
        for word, n in Counter(words).items():
            for language, place in self.places.get(word.lower().strip(_MARKS), ()):
                found[language, place] += n
        found[:, -1] = len(words) - found.sum(axis=1)
        return found / max(len(words), 1)


def _distance(p: np.ndarray, references: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) of ``p`` to the nearest row of ``references``.

    ``p`` is one histogram, or one for each of the rows.
    """
    p = np.broadcast_to(p, references.shape)
    middle = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = [np.nansum(np.where(q > 0, q * np.log2(q / middle), 0), axis=1) for q in (p, references)]
    return float(np.sqrt(np.maximum((part[0] + part[1]) / 2, 0)).min())


def accepted_word_distance(n_words: int) -> float:
    """How far the word histogram of a text of ``n_words`` words may lie from its language's."""
    return MAX_WORD_DISTANCE + WORD_NOISE / n_words ** 0.5


def _split(text: str | None) -> list[str]:
    # bytes.split() cuts at the six ASCII white-space characters only
    return [w.decode() for w in (text or "").encode().split()]


def _counts(text: str, words: list[str]) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split("\n") if line.encode().split()]
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    repeated, end = 0, 0
    for i, triple in enumerate(triples):
        if often[triple] > 1:
            repeated += i + 3 - max(i, end)
            end = i + 3
    return (len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated)


def common_words(documents: DataFrame) -> dict[str, list[str]]:
    """The ``COMMON_WORDS`` most frequent words of each language label, over all its texts.

    Words are lower-cased, without the punctuation around them, and hold a letter.  Of
    equally frequent words the first in order counts.  A language without words is left out.
    """
    words = (documents.filter("lang is not null")
             .select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
             .select("lang", F.btrim("word", F.lit(_MARKS)).alias("word")).filter(F.col("word").rlike(r"\p{L}")))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    most = words.groupBy("lang", "word").count().withColumn("place", F.row_number().over(order))
    found: dict[str, list[str]] = {}
    for row in most.filter(F.col("place") <= COMMON_WORDS).orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def language_references(documents: DataFrame,
                        common: dict[str, list[str]]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean character-class and ``common`` word histograms of each language label.

    All documents (text, lang) with a label and ``MIN_WORDS`` words count, equal
    texts once.  The result holds one small row per language.
    """
    languages = {lang: i for i, lang in enumerate(common)}

    def start():
        shapes = _Shapes(list(common.values()))

        def compute(rows: list) -> list[tuple]:
            out = []
            for row in rows:
                words = _split(row["text"])
                shape = None
                if len(words) >= MIN_WORDS and row["lang"] in languages:
                    own = shapes.of_words(words)[languages[row["lang"]]]
                    shape = np.concatenate([shapes.of_characters(row["text"]), own]).tolist()
                out.append((shape,))
            return out
        return compute

    labelled = (documents.filter("lang is not null")
                .select("lang", F.xxhash64("text").alias("text_hash"), F.struct("lang", "text").alias("row")))
    shapes = add_columns(labelled, "row", {"shape": "array<double>"}, start).filter("shape is not null")
    once = shapes.groupBy("lang", "text_hash").agg(F.first("shape").alias("shape"))
    size = len(_CLASSES) + COMMON_WORDS + 1
    means = once.groupBy("lang").agg(*[F.avg(F.get("shape", F.lit(i))).alias(f"m{i}") for i in range(size)])
    return {r["lang"]: (np.array(r[1:len(_CLASSES) + 1]), np.array(r[len(_CLASSES) + 1:]))
            for r in means.collect()}


def quality(documents: DataFrame) -> DataFrame:
    """``documents`` with counts, distances and the columns base_failed and kept.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in three-word windows that occur twice or
    more), class_distance and word_distance (NULL when not judged), base_failed
    (fewer than 50 words, or over half of them repeated) and kept.

    A NULL text counts as empty and fails.  Equal rows get equal verdicts.  Without any
    labelled document there is no reference and only the base rules decide.
    """
    common = common_words(documents)
    references = language_references(documents, common)
    by_class, by_word = (np.array([r[i] for r in references.values()]) for i in (0, 1))

    def start():
        shapes = _Shapes([common[lang] for lang in references])

        def compute(texts: list) -> list[tuple]:
            out = []
            for text in texts:
                text, words = text or "", _split(text)
                counts = _counts(text, words)
                failed = len(words) < 50 or 100 * counts[4] > 50 * len(words)
                far = (None, None)
                if len(words) >= MIN_WORDS and len(by_class):
                    far = _distance(shapes.of_characters(text), by_class), _distance(shapes.of_words(words), by_word)
                usual = far[0] is None or (far[0] <= MAX_CLASS_DISTANCE and far[1] <= accepted_word_distance(len(words)))
                out.append((*counts, *far, failed, not failed and usual))
            return out
        return compute

    return add_columns(documents, "text", {**COUNTS, "class_distance": "double", "word_distance": "double",
                                           "base_failed": "boolean", "kept": "boolean"}, start)
