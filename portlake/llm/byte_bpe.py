"""Byte-level BPE encoding and decoding.

All new words of a batch are merged together, as one array of token ids.  Every step
contracts the leftmost pair of lowest rank in each word, until no word has a pair left.

Words repeat a lot, so each worker remembers recent ones and only merges the
words it has not met.  Long unbroken texts are first cut between bytes
that no token holds side by side.  What is still long contracts all occurrences of
its lowest pair at once, so that steps are as many as there are different pairs.
"""

from __future__ import annotations

import base64
import re
from itertools import islice, repeat

import numpy as np
import regex
from pyspark.sql import DataFrame

from portlake.llm.batches import add_columns

#: How a text is cut into the pieces that are merged separately.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space.  (Python's own ``\s`` also takes four control characters.)
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no piece crosses, which are faster to find than the pieces.
_STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Results a worker remembers before it forgets the older half (about 250 bytes each).
REMEMBERED = 400_000
#: Words merged together, and the bytes of a long word.
WORDS_AT_ONCE = 20_000
LONG = 64
#: Stands for the rank of two neighbours that no token joins.
_NONE = np.iinfo(np.int32).max


class ByteBpe:
    """A vocabulary of byte strings by rank, and the work of one process on it."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self._ready = False

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_ready": False}

    def _prepare(self) -> None:
        """What the ranks imply is made once in each process rather than sent there."""
        if self._ready:
            return
        ranks = self.ranks
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self._pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max])
        self._merged = np.array([r for _, r in pairs] + [_NONE], np.int32)
        self._texts = {r: t for t, r in ranks.items()}
        self._pieces = regex.compile(PIECES)
        self._byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._ids: dict[str, bytes] = {}
        self._inside = np.zeros(1 << 16, bool)  # pairs of bytes that some token holds
        for token in map(bytearray, ranks):
            self._inside[[a << 8 | b for a, b in zip(token, token[1:])]] = True
        self._ready = True

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of neighbours make."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], _NONE)

    def _merge(self, words: list[bytes], all_at_once: bool = False) -> list[bytes]:
        """The token ids of each word, as bytes of 32-bit numbers.

        With ``all_at_once`` a step contracts every occurrence of a word's lowest pair.  Where
        they overlap, as in "aaaa", every other one counts.  This makes no pair of a lower rank,
        as a token's own bytes merge into it.
        """
        merged: list[bytes] = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            w = np.repeat(np.arange(len(part)), [len(word) for word in part])
            ids = self._byte[np.frombuffer(b"".join(part), np.uint8)]
            rank = np.full(len(ids), _NONE, np.int32)  # of each token with the next one of its word
            inner = np.flatnonzero(w[:-1] == w[1:])
            rank[inner] = self._joined(ids[inner], ids[inner + 1])
            done: list[tuple[np.ndarray, np.ndarray]] = []
            while len(w):
                starts = np.flatnonzero(np.diff(w, prepend=-1))
                lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(w)))
                ended = lowest == _NONE
                if ended.any():
                    done.append((w[ended], ids[ended]))
                    w, ids, rank, lowest = (x[~ended] for x in (w, ids, rank, lowest))
                    if not len(w):
                        break
                chosen = np.flatnonzero(rank == lowest)
                if all_at_once:
                    order = np.arange(len(chosen))
                    first = np.diff(chosen, prepend=-2) > 1
                    chosen = chosen[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
                else:
                    chosen = chosen[np.diff(w[chosen], prepend=-1) > 0]
                ids[chosen] = rank[chosen]
                kept = np.ones(len(w), bool)
                kept[chosen + 1] = False
                w, ids, rank = w[kept], ids[kept], rank[kept]
                chosen -= np.arange(len(chosen))  # where the new tokens are now
                changed = np.concatenate([chosen, chosen[chosen > 0] - 1])
                rank[changed] = _NONE
                changed = changed[changed < len(w) - 1]
                changed = changed[w[changed] == w[changed + 1]]
                rank[changed] = self._joined(ids[changed], ids[changed + 1])
            if done:
                w, ids = (np.concatenate(x) for x in zip(*done))
                ids = ids[np.argsort(w, kind="stable")].tobytes()
            edges = (4 * np.cumsum(np.bincount(w, minlength=len(part)))).tolist()
            merged += [ids[a:b] for a, b in zip([0, *edges], edges)]
        return merged

    def _cut(self, word: bytes) -> list[bytes]:
        """``word`` in parts that no token crosses."""
        codes = np.frombuffer(word, np.uint8).astype(np.int32)
        edges = (np.flatnonzero(~self._inside[codes[:-1] << 8 | codes[1:]]) + 1).tolist()
        return [word[a:b] for a, b in zip([0, *edges], [*edges, len(word)])]

    def _learn_words(self, stretches: set[str]) -> None:
        known = self._ids
        cut = {s: self._pieces.findall(s) for s in stretches}
        short, long = {}, {}
        for piece in {p for pieces in cut.values() for p in pieces if p not in known}:
            word = piece.encode()
            whole = self.ranks.get(word)
            if whole is not None:
                known[piece] = whole.to_bytes(4, "little")
            elif len(word) <= LONG:
                short[piece] = word
            else:
                long[piece] = self._cut(word)
        known.update(zip(short, self._merge(list(short.values())), strict=True))
        if long:
            parts = set().union(*long.values())
            merged = {}
            for is_long in (False, True):
                some = [p for p in parts if (len(p) > LONG) == is_long]
                merged.update(zip(some, self._merge(some, all_at_once=is_long), strict=True))
            known.update((piece, b"".join([merged[w] for w in words])) for piece, words in long.items())
        for stretch, pieces in cut.items():
            if len(pieces) > 1:
                known[stretch] = b"".join([known[p] for p in pieces])

    def encode(self, texts: list) -> list[tuple[np.ndarray]]:
        """The token ids of each text; None counts as empty."""
        self._prepare()
        if len(self._ids) > REMEMBERED:
            self._ids = dict(islice(self._ids.items(), REMEMBERED // 2, None))
        cut = [_STRETCH.findall(t or "") for t in texts]
        new = {s for s in set().union(*cut) if s not in self._ids}
        if new:
            self._learn_words(new)
        return [(np.frombuffer(b"".join(map(self._ids.__getitem__, c)), np.int32),) for c in cut]

    def decode(self, lists: list) -> list[tuple[bytes]]:
        """The bytes behind each list of ids; None counts as empty."""
        self._prepare()
        return [(b"" if ids is None else b"".join(map(self._texts.get, ids.tolist(), repeat(b""))),) for ids in lists]


def encode(texts: DataFrame, rank_file: str) -> DataFrame:
    """``texts`` with ``ids``, the token ids of column ``text``.

    ``rank_file`` holds one base64 token and its rank per line; the driver reads it
    and sends it to the executors (about 1 MB).  NULL and empty texts have no ids.
    Every row stands for itself, so repeated rows get equal ids.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ByteBpe(rank_file))
    return add_columns(texts, "text", {"ids": "array<int>"}, lambda: shared.value.encode)


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that column ``ids`` stands for.

    The bytes need not be valid UTF-8, as ids can end inside a character.  NULL
    and empty lists give no bytes.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ByteBpe(rank_file))
    return add_columns(tokens, "ids", {"decoded": "binary"}, lambda: shared.value.decode)
