"""Packing of tokenized documents into sequences of binary lengths.

A document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then the binary digits of the rest.
Every piece is a sequence of its own, so no sequence mixes documents and none
needs padding; batches are formed from sequences of equal length.
"""

from __future__ import annotations

import functools
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emiscope.llm.word_encoder import (BARE_WORD, ODD_SEPARATORS, PLAIN_WORD, WordMemo, load_tokenizer,
                                       tokenizer_path)

TOKENIZER = "word_bpe_49k.json"
MAX_LENGTH = 2048
END_ID = 1
ID_BYTES = 4
DOCS_PER_BATCH = 256


def binary_pieces(n: int, longest: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start, length = len(pieces) * longest, longest // 2
    while start < n:
        if n - start >= length:
            pieces.append((start, length))
            start += length
        length //= 2
    return pieces


def _packed_ids(ids) -> bytes:
    return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def _encoder(path: str):
    """A function text -> little-endian 32-bit ids, kept by the worker between tasks."""
    tokenizer = load_tokenizer(path)

    def whole(text: str) -> bytes:
        return _packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    # letters need no splitting or clean-up but lower case: they go straight to the merges
    letters = WordMemo(lambda word: _packed_ids(t.id for t in tokenizer.model.tokenize(word)))
    marks = WordMemo(whole)

    def by_parts(word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return whole(word)
        return letters[plain[2].lower()] + (marks[plain[3]] if plain[3] else b"")

    words = WordMemo(by_parts)

    def encode(text: str) -> bytes:
        if ODD_SEPARATORS.search(text):
            split = BARE_WORD.findall(text)
        else:
            split = text.split()
        ids = b"".join(map(words.__getitem__, split))
        for memo in (words, letters, marks):
            memo.trim()
        return ids

    return encode


def pack_binary(docs: DataFrame, tokenizer: str | None = None, max_length: int = MAX_LENGTH,
                end_id: int = END_ID) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer file that drops white space
    (default: the 49k word tokenizer in TOKENIZER_DIR). ``end_id`` closes each
    document. Returns one row per piece:

    * ``doc_id``, ``start`` (ids of the document before the piece), ``length``
      (a power of two up to ``max_length``), ``doc_tokens``
    * ``tokens``: the ids as little-endian unsigned 32-bit integers
    * ``sequence_id``: unique per sequence; ``offset``: place in it, always 0

    A null or empty text is a document holding only ``end_id``. Repeated rows
    are packed each on their own. Nothing is shuffled.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    path = tokenizer or tokenizer_path(TOKENIZER)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    ])

    def pack(batches):
        encode = _encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_PER_BATCH):
                part = batch.slice(first, DOCS_PER_BATCH)
                row, start, length, tokens, total = [], [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text or "") + _packed_ids([end_id])
                    n = len(ids) // ID_BYTES
                    for begin, size in binary_pieces(n, max_length):
                        row.append(i)
                        start.append(begin)
                        length.append(size)
                        tokens.append(ids[begin * ID_BYTES:(begin + size) * ID_BYTES])
                        total.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(tokens, pa.binary()),
                     pa.array(total, pa.int64())],
                    names=["doc_id", "start", "length", "tokens", "doc_tokens"])

    pieces = docs.select("doc_id", "text").mapInArrow(pack, schema)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, ready for batches of equal shape."""
    packed.write.partitionBy("length").parquet(path)
