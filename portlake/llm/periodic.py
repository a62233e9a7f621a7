"""Texts that loop: runs of words that repeat with a period.

The words of many texts are laid end to end as numbers, with a number of its own
after each text.  Sorting by prefix doubling ranks every stretch of 2, 4, 8, ...
words; equal ranks mean equal stretches, and each rank is an interval of the
suffix array.

Blocks of 8, 16, 32, ... words are then looked up in the window after them.  A run
of period q that is three periods long holds a block of more than q / 2 and at most
q words that comes again q words later.  A wavelet tree over the suffix array finds
the first occurrence at or after a place, and how many there are up to another.
One or two occurrences in the window give their distances as candidate periods.
More lie at equal steps, so the block itself repeats with a shorter period; the
distances between the ends of the two repeating stretches are then the candidates.
Every candidate is extended word by word to its full run and checked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portlake.llm.batches import add_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least this many words and periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words searched together.  A longer text is searched alone, at some 200 bytes a word.
WORDS_AT_ONCE = 200_000
#: Words in the smallest blocks: a run of a shorter period holds such a block and
#: another period, as MIN_WORDS is three times as much.
_SMALLEST = MIN_WORDS // MIN_PERIODS

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class _Stretches:
    """Which stretches of 2 ** k numbers are equal, and where they are in the suffix array."""

    def __init__(self, values: np.ndarray):
        self.size = n = len(values)
        self.ranks, self.ends = [], []
        self.suffixes = np.arange(n)
        rank, end = np.zeros(n, np.int32), np.full(n, n, np.int32)
        places, key = np.arange(n), values
        while len(places):
            # Only what still has an equal is sorted further.  Equals share the place of the
            # first of them as their rank; `ends` has the place after the last.
            order = np.argsort(key, kind="stable")
            at, key = self.suffixes[places][order], key[order]
            self.suffixes[places] = at
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[first, len(key)])
            rank, end = rank.copy(), end.copy()
            rank[at], end[at] = np.repeat(places[first], sizes), np.repeat(places[first] + sizes, sizes)
            self.ranks.append(rank)
            self.ends.append(end)
            places = places[np.repeat(sizes > 1, sizes)]
            at = self.suffixes[places]
            after = at + (1 << len(self.ranks) - 1)
            key = rank[at].astype(np.int64) * (n + 1)
            key[after < n] += rank[after[after < n]] + 1

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` on equal those from ``b`` on."""
        return self._common(a, b, 1)

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers up to, without, ``a`` equal those up to ``b``."""
        return self._common(a, b, -1)

    def _common(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            step, rank = 1 << k, self.ranks[k]
            left, right = (a + total, b + total) if way > 0 else (a - total - step, b - total - step)
            fits = (np.minimum(left, right) >= 0) & (np.maximum(left, right) + step <= self.size)
            total += step * (fits & (rank[np.where(fits, left, 0)] == rank[np.where(fits, right, 0)]))
        return total


class _WaveletTree:
    """Counts and selects numbers by value within ranges of a permutation."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            zero = (values >> bit & 1) == 0
            self.levels.append((bit, np.r_[0, np.cumsum(zero)].astype(np.int32)))
            values = np.r_[values[zero], values[~zero]]

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Numbers below ``limit``, which is at most their count, from place ``low`` to, without, ``high``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one, a, b = limit >> bit & 1 == 1, zeros[low], zeros[high]
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def smallest_but(self, skip: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest number at those places except for the ``skip`` smallest."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = skip >= b - a
            value += one.astype(np.int64) << bit
            skip = np.where(one, skip - (b - a), skip)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _candidates(text: _Stretches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of every run, and of stretches that are none."""
    tree = _WaveletTree(text.suffixes)
    for k in range(_SMALLEST.bit_length() - 1, len(text.ranks)):
        block = 1 << k
        at = np.arange(0, text.size - block, block)
        low, high = text.ranks[k][at], text.ends[k][at]
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        if block == _SMALLEST:
            passed = tree.count_below(low, high, at + 1)
            later = passed < high - low
            yield at[later], tree.smallest_but(passed[later], low[later], high[later]) - at[later]
        passed = tree.count_below(low, high, np.minimum(at + block, text.size))
        count = tree.count_below(low, high, np.minimum(at + 2 * block, text.size)) - passed
        some = count > 0
        at, low, high, passed, count = at[some], low[some], high[some], passed[some], count[some]
        first = tree.smallest_but(passed, low, high)
        yield at, first - at
        more = count > 1
        at, first, count = at[more], first[more], count[more]
        second = tree.smallest_but(passed[more] + 1, low[more], high[more])
        yield at, second - at
        many = count > 2
        at, first, step = at[many], first[many], (second - first)[many]
        yield at, (first + text.common_after(first, first + step)) - (at + text.common_after(at, at + step))
        yield at, (first - text.common_before(first, first + step)) - (at - text.common_before(at, at + step))


def find_runs(values: np.ndarray) -> np.ndarray:
    """All runs of ``values`` as rows (start, length, period), by start, then period.

    A run has at least MIN_WORDS numbers and MIN_PERIODS of its smallest period, and
    cannot be extended.
    """
    none = np.zeros((0, 3), np.int64)
    if len(values) < MIN_WORDS:
        return none
    text = _Stretches(values)
    at, period = (np.concatenate(part) for part in zip(none[:, :2].T, *_candidates(text)))
    possible = (period > 0) & (at + period < len(values))
    at, period = np.unique(np.stack([at[possible], period[possible]]), axis=1)
    before = text.common_before(at, at + period)
    length = before + period + text.common_after(at, at + period)
    found = np.stack([at - before, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    # A stretch also repeats with multiples of its period; the smallest comes first.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[list[str]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, given as words, and the text without the repetitions."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = pa.array([w for words in texts for w in words], pa.string()).dictionary_encode()
    values = np.full(int(sizes.sum()) + len(texts), -1, np.int64)
    ends = starts + sizes
    values[ends] = len(words.dictionary) + np.arange(len(texts))
    values[values < 0] = words.indices.to_numpy()
    runs = find_runs(values)
    edges = np.searchsorted(runs[:, 0], np.r_[starts, len(values)])
    for words, start, a, b in zip(texts, starts, edges, edges[1:]):
        own = [(s - int(start), length, period) for s, length, period in runs[a:b].tolist()]
        if own:
            kept = np.ones(len(words), bool)
            for s, length, period in own:
                kept[s + period:s + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield own, " ".join(words)


def collapse(texts: list[str | None]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed text of each text; None has no words."""
    done, waiting, size = [], [], 0
    for text in texts:
        words = WORD.findall(text or "")
        if waiting and size + len(words) > WORDS_AT_ONCE:
            done += _search(waiting)
            waiting, size = [], 0
        waiting.append(words)
        size += len(words)
    return [*done, *_search(waiting)]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` of column ``text``.

    ``runs`` lists every run of the text's words: its first word, counted from 0, its
    words and its smallest period, by first word, then period.  ``collapsed`` is the
    text without the words that follow a run's first period, joined by single blanks.
    NULL and empty texts have no runs and collapse to an empty text.  Repeated rows get
    equal results; columns named like the new ones are replaced, all others stay.
    """
    return add_columns(documents, "text", {"runs": RUNS, "collapsed": "string"}, lambda: collapse)
