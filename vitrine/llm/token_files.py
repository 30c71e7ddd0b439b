"""Token ids of a corpus in ORC files, in the order of document ids.

ORC stores integers run-length encoded in stripes that tasks read in parallel. Row indexes and Bloom
filters on the document id let a reader that wants a few documents skip the other stripes. Each row also
says where in its part of the corpus the document begins, so positions in the whole token stream follow
from one total per part.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.tables import map_texts
from vitrine.llm.tokens import BYTE_ALPHABET
from vitrine.llm.words import SPACES, chunks, range_hashes

#: Distinct words whose ids a task remembers; beyond it, it starts anew.
KNOWN_WORDS = 500_000
#: How the files are laid out: stripes of about 16 MB, an index entry for every 1000 rows.
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000",
               "orc.stripe.size": str(16 << 20), "compression": "zstd"}


#: Kinds of bytes: white space, ASCII letter, apostrophe, other ASCII, part of another character.
_SPACE, _LETTER, _APOSTROPHE, _MARK, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[:128] = [_SPACE if b in SPACES else _LETTER if chr(b).isalpha() else _APOSTROPHE if b == 39 else _MARK for b in range(128)]
#: Between which kinds a text may be cut: no token of theirs spans these places.
_CUT = np.zeros((5, 5), np.bool_)
_CUT[_SPACE], _CUT[:, _SPACE] = True, True
_CUT[_LETTER, [_APOSTROPHE, _MARK]], _CUT[_MARK, _LETTER] = True, True
#: Words of Latin letters, which normalizing only turns to lower case; a capital I with a dot would become two characters.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    This equals encoding whole texts for tokenizers that drop white space and keep letters apart from
    marks and digits.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        rules = json.loads(definition)
        self.special = [t["content"].encode() for t in rules.get("added_tokens", [])]
        normal = rules.get("normalizer") or {}
        self.lower = "Lowercase" in {n["type"] for n in normal.get("normalizers", [normal]) if n}
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_word(self, word: str) -> list[int]:
        if self.lower and _LATIN.fullmatch(word):
            return [t.id for t in self.merge(word.lower().encode().decode("latin-1").translate(BYTE_ALPHABET))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = [self._encode_word(w) for w in words]
        self.places.update(zip(hashes, range(len(self.places), len(self.places) + len(hashes)), strict=True))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(f) for f in found])])
        self.ids = np.concatenate([self.ids, np.array([i for f in found for i in f], np.int32)])

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end. A text that holds a special string is cut at white space only."""
        kind = _KIND[data]
        if any(s in data.tobytes() for s in self.special):
            kind[kind != _SPACE] = _OTHER
        edge = np.ones(len(data) + 1, np.bool_)
        edge[1:-1] = _CUT[kind[:-1], kind[1:]]
        edge[offsets] = True
        edge = np.flatnonzero(edge)
        inside = kind[edge[:-1]] != _SPACE
        return edge[:-1][inside], edge[1:][inside]

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text, followed by ``end_id``; null is the empty text."""
        counts, values = [], []
        for _, data, offsets in chunks(texts):
            start, end = self._words(data, offsets)
            hashes, first, word = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
            if len(self.places) > KNOWN_WORDS:
                self._forget()
            listed = hashes.tolist()
            new = [i for i, h in enumerate(listed) if h not in self.places]
            if new:
                text = data.tobytes()
                spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
                self._learn([listed[i] for i in new], [text[a:b].decode() for a, b in spans])
            place = np.array([self.places[h] for h in listed], np.int64)[word]
            size = self.first[place + 1] - self.first[place]
            before = np.concatenate([[0], np.cumsum(size)])  # ids before each word, without end ids
            ends = before[np.searchsorted(start, offsets[1:])] + np.arange(len(offsets) - 1)
            out = np.full(before[-1] + len(ends), end_id, np.int32)
            inside = np.ones(len(out), np.bool_)
            inside[ends] = False
            out[inside] = self.ids[np.repeat(self.first[place] - before[:-1], size) + np.arange(before[-1])]
            counts.append(np.diff(ends, prepend=-1))
            values.append(out)
        ends = np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([*values, np.zeros(0, np.int32)])))


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write (doc_id, part, start, ids) as ORC files in ascending order of ids, null ids first.

    ``tokenizer_file`` defines a tokenizer of the ``tokenizers`` library that drops white space; it is read
    on the driver. ``ids`` end with ``end_id``; a null or empty text has no others. ``start`` counts the ids
    of the part's earlier documents. Repeated rows are stored again, next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = map_texts(ordered, {"doc_id": F.col("doc_id"), "part": F.spark_partition_id()}, F.col("text"),
                        lambda rows: [_encoder(definition.value).encode(rows, end_id)], "ids array<int>")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            ends = start + np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.concatenate([[start], ends[:-1]]) if len(ends) else ends), batch.column(2)], names)
            start = int(ends[-1]) if len(ends) else start

    names = ["doc_id", "part", "start", "ids"]
    schema = encoded.select("doc_id", "part", F.lit(0).cast("long").alias("start"), "ids").schema
    encoded.mapInArrow(place, schema).write.options(**ORC_OPTIONS).orc(path)


def _encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    global _ENCODER
    if _ENCODER is None or _ENCODER[0] != definition:
        _ENCODER = definition, WordEncoder(definition)
    return _ENCODER[1]


_ENCODER: tuple[str, WordEncoder] | None = None


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, start, ids) as written. A filter on ``doc_id`` reads only the stripes that may hold it."""
    return spark.read.orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read back from the files.

    ``start`` is the number of ids of all earlier documents; the checksum is of the ids as little-endian
    32-bit integers. Only one total per part is ordered as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).tolist()
            values = memoryview(ids.flatten().to_numpy().astype("<i4")).cast("B")
            crc = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends)), pa.array(crc, pa.int64())], ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    stored = read_token_ids(spark, path)
    schema = stored.select("doc_id", "part", "start", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("ids_crc32")).schema
    documents = stored.mapInArrow(digest, schema)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
