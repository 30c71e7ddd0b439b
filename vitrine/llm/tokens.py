"""Exact token counts of texts without tokenizing them whole.

The tokenizer first splits a text into pieces (words, numbers, runs of marks or white space) and
merges bytes inside each piece only. Most pieces are vocabulary entries that encode as one token;
that is proven once for the whole vocabulary. Other pieces are merged by the tokenizer once and
remembered, so a text's count is a sum of known numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.tables import map_texts

#: How a byte-level tokenizer splits a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of merged pieces that a task remembers; beyond it, it starts anew.
MEMORY_CHARS = 4_000_000


class UnknownCharacter(Exception):
    """A piece holds a character that the tokenizer may split elsewhere."""


def disputed_characters(tokenizer: Tokenizer) -> frozenset[str]:
    """Characters that ``PIECES`` and the tokenizer sort differently, as they know different versions of Unicode.

    Each is tried after a letter. Private characters and those beyond the assigned planes are no letters to either.
    """
    characters = [chr(c) for c in range(0x80, 0x33480) if not 0xD800 <= c < 0xF900]
    text = "".join(f"a{c}\n" for c in characters)
    found = {m.span() for m in PIECES.finditer(text)} ^ {span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)}
    return frozenset(characters[start // 3] for start, _ in found)


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one piece and encode alone as one token."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and PIECES.findall(t) == [t]]
    return [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if len(e.ids) == 1]


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_ALPHABET = _byte_alphabet()


class TokenCounter(dict):
    """The number of tokens of every piece known so far; asking for another piece merges it."""

    def __init__(self, definition: str, whole: Iterable[str], disputed: frozenset[str] = frozenset()):
        self.disputed = disputed
        self.whole = dict.fromkeys(whole, 1)
        super().__init__(self.whole)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.room = MEMORY_CHARS

    def __missing__(self, piece: str) -> int:
        if not self.disputed.isdisjoint(piece):
            raise UnknownCharacter
        count = len(self.merge(piece.encode().decode("latin-1").translate(BYTE_ALPHABET)))
        self.room -= len(piece)
        if self.room < 0:
            self.clear()
            self.update(self.whole)
            self.room = MEMORY_CHARS
        self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text; null has none. A text that holds a special string or disputed character is encoded whole."""
        if not text:
            return 0
        if not any(s in text for s in self.special):
            try:
                return sum(map(self.__getitem__, PIECES.findall(text)))
            except UnknownCharacter:
                pass
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def token_counts(docs: DataFrame, tokenizer_file: str, keep: dict[str, Column], text: Column) -> DataFrame:
    """The columns ``keep`` (by new name), ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text`` per row.

    ``tokenizer_file`` is a byte-level BPE definition of the ``tokenizers`` library, read on the driver
    and sent to the tasks. Counts equal the library's, without begin, end or added special tokens. Null
    and empty texts have 0 bytes and tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    disputed = disputed_characters(tokenizer)
    whole = [t for t in whole_tokens(tokenizer) if disputed.isdisjoint(t)]
    known = docs.sparkSession.sparkContext.broadcast((definition, whole, disputed))
    text = F.coalesce(text.cast("string"), F.lit(""))

    def count(texts: pa.Array) -> list[pa.Array]:
        counter = _counter(known)
        return [pa.array((counter.count(t) for t in texts.to_pylist()), pa.int64())]

    return map_texts(docs, keep | {"n_bytes": F.octet_length(text).cast("long")}, text, count, "n_tokens long")


def _counter(known) -> TokenCounter:
    """The counter of this Python worker, kept from task to task."""
    global _COUNTER
    definition, whole, disputed = known.value
    if _COUNTER is None or _COUNTER[0] != definition:
        _COUNTER = definition, TokenCounter(definition, whole, disputed)
    return _COUNTER[1]


_COUNTER: tuple[str, TokenCounter] | None = None
