"""Token counts by looking pre-tokens up in two tiers, without moving them.

A text's count is the sum over its pre-tokens, the stretches between blanks.
The first tier is a table of frequent pre-tokens and their lengths, sent to every
executor.  Which ones are frequent is known from the tokenizer: its training gave
a token of their own to the words that it met most.  The second tier is a cache in
each worker for everything else, filled by the tokenizer.  Both tiers are exact,
so they change the speed only.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portlake.llm.batches import add_columns

#: Pre-tokens a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED = 1_000_000
_ENDS = ["", ",", "."]
_WORD_END = "</w>"


class TokenCounter:
    """A tokenizer file's content and the lengths of its frequent pre-tokens."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            self._definition = file.read()
        self._tokenizer = None
        tokenizer = self._open()
        words = [w.removesuffix(_WORD_END) for w in tokenizer.get_vocab(with_added_tokens=False)
                 if w.endswith(_WORD_END)]
        frequent = [w + end for w in words if re.fullmatch("[a-z]+", w) for end in _ENDS]
        self._frequent = dict(zip(frequent, self._encode(frequent), strict=True))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_frequent": self._frequent, "_tokenizer": None}

    def _open(self) -> Tokenizer:
        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._met: dict[str, int] = {}
        return self._tokenizer

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._open().encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list) -> list[tuple[int]]:
        """Tokens of each text; None counts as empty."""
        self._open()
        if len(self._met) > REMEMBERED:
            self._met.clear()
        frequent, met = self._frequent, self._met
        out = []
        for text in texts:
            parts = (text or "").replace("\n", " ").split(" ")
            new = [p for p in set(parts) if p not in frequent and p not in met]
            if new:
                met.update(zip(new, self._encode(new), strict=True))
            out.append((sum([frequent[p] if p in frequent else met[p] for p in parts]),))
        return out


def count_tokens(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``texts`` with n_bytes (UTF-8 length) and n_tokens of column ``text``.

    ``tokenizer_file`` is the JSON file of a tokenizer that drops white space and
    merges within words.  No begin or end tokens are added; a special token's
    string inside a text counts as that token.  NULL and empty texts have zero of
    both.  Repeated rows are counted alike.
    """
    shared = texts.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))
    return (add_columns(texts, "text", {"n_tokens": "bigint"}, lambda: shared.value.count)
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")))
