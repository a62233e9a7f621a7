"""Rows that the tests of the corpus operators share.  All texts are made up."""

from __future__ import annotations

import os

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
TEXTS = [
    None, "", " ", "\n\n", "12 34", "Hello, world!", "hello world", "a", "\x1c\x1dodd\x85 blanks　here\xa0now",
    "it's WE'LL don't  two  blanks \t tab\r\nnext\n\n\nend ", "日本語のテキスト と 한국어", "été \U0001F600\U0001F600 <|endoftext|> x",
    "a" * 3000, "ab" * 700 + " end", "=" * 500, "same line\nsame line\nother\nsame line", "the cat sat on the cat sat on the cat sat",
    PASSAGE, f"before {PASSAGE.upper()} after", PASSAGE.replace(" ", "--"), PASSAGE[:40], f"{PASSAGE} {PASSAGE}", LONG, LONG + " more",
    "# $ % & | < > * " * 20, "short item", "a short item in a text", "\x00 nul \x7f del",
]


def rows() -> list[tuple[int, str | None]]:
    """(doc_id, text), every text but the longest twice."""
    return [*enumerate(TEXTS), *[(100 + i, t) for i, t in enumerate(TEXTS) if len(t or "") < 10_000]]


def data_dir(name: str) -> str:
    """A folder of the sample data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
