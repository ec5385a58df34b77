"""Detection of benchmark passages in documents by spaced-seed hashing.

A spaced seed hashes some of the tokens in a span and ignores the others at
fixed places, so a passage is still hit when the ignored tokens were replaced.
Seeds of all benchmark items and of all documents are joined on their hash;
around each hit the two texts are laid side by side and the overlap is
measured token by token, substitutions allowed.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.llm.characters import spacing_out
from emiscope.llm.rolling_hash import RollingHash

# 1: the token counts, 0: any token will do. Every overlap that counts as a passage, wherever its replaced
# tokens are, is hit by one of the masks; six tokens are the most for which so few masks do.
MASKS = ("11101011", "110110011", "1111000101", "1101101001", "1110111", "11101101", "111111")
# An overlap is a passage from this many equal tokens on (or a whole item, if shorter) ...
EQUAL_TOKENS = 10
# ... each replaced token inside taking back this many.
REPLACED_COST = 2
# Letters and digits an item needs for its occurrence to say that a document holds the benchmark.
ITEM_LETTERS = 20
# Places of the table that tells tasks which hashes can occur in the benchmark.
FILTER_PLACES = 1 << 24

_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
# Marks, symbols and spaces beyond ASCII separate words too.
_only_words = spacing_out(lambda c: unicodedata.category(c)[0] in "PSZ" or unicodedata.category(c) in ("Cc", "Cf"))
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_BEYOND_LETTERS = re.compile("[\x80-\xbf\u0e00-\U0010ffff]")
_WEIGHTS = np.random.default_rng(12).integers(0, 2 ** 64, 64, dtype=np.uint64) | np.uint64(1)


def token_hashes(text: str | None) -> np.ndarray:
    """A hash per token, in text order: lower-cased runs of letters and digits, in unspaced scripts each character."""
    text = (text or "").lower()
    if _BEYOND_LETTERS.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _only_words(text))
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _WORD_BYTES[data], [False]]).astype(np.int8)))
    return RollingHash(data).of(edges[::2], edges[1::2])


def seed_hashes(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the tokens that ``mask`` selects, for every place it fits in."""
    places = len(tokens) - len(mask) + 1
    if places <= 0:
        return np.empty(0, np.int64)
    value = np.full(places, _WEIGHTS[len(mask)])
    for k, counts in enumerate(mask):
        if counts == "1":
            value += tokens[k:k + places] * _WEIGHTS[k]
    value ^= value >> np.uint64(31)
    return (value * _WEIGHTS[-1]).view(np.int64)


def overlap(tokens: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best stretch of ``item`` found in ``tokens`` at ``shift``: first token, length, equal tokens.

    Of all stretches it is the one with most equal tokens after
    ``REPLACED_COST`` is taken off for every differing one, the longest of equal ones.
    """
    first = max(0, -shift)
    last = min(len(item), len(tokens) - shift)
    equal = tokens[first + shift:last + shift] == item[first:last]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -REPLACED_COST))])
    low = np.minimum.accumulate(total)
    gain = total - low
    end = len(gain) - 1 - int(np.argmax(gain[::-1]))
    start = int(np.argmin(total[:end + 1]))
    return first + shift + start, end - start, int(equal[start:end].sum())


def _seeds(texts: DataFrame, masks: list[str], wanted: np.ndarray | None = None) -> DataFrame:
    """Rows (key, seed, place) of texts with columns key and text; only hashes ``wanted`` may hold, if given."""
    def hash_texts(batches):
        for batch in batches:
            keys, seeds, places = [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                tokens = token_hashes(text.as_py())
                for mask in masks:
                    found = seed_hashes(tokens, mask)
                    at = (np.arange(len(found)) if wanted is None
                          else np.flatnonzero(wanted[found % FILTER_PLACES]))
                    if len(at):
                        keys.append(np.full(len(at), key, np.int64))
                        seeds.append(found[at])
                        places.append(at)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(seeds)),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["key", "seed", "place"])

    return texts.select("key", "text").mapInArrow(hash_texts, "key long, seed long, place int")


def find_passages(docs: DataFrame, benchmark: DataFrame, equal_tokens: int = EQUAL_TOKENS) -> DataFrame:
    """Every (document, benchmark item) pair sharing a passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    (an integer) and ``text``; other columns are ignored. Returns one row per pair:
    ``doc_id``, ``item_id``, and of the longest shared passage
    ``first_token`` (its place in the document), ``n_tokens`` and
    ``equal_tokens``. Documents without benchmark passages give no row; null
    texts and texts without letters or digits match nothing. Different texts
    under one id are different documents or items; of rows repeating both id
    and text one is reported. ``equal_tokens`` is at least ``EQUAL_TOKENS``,
    from which on no passage escapes the masks.
    """
    return _passages(docs, benchmark, equal_tokens).drop("key", "item_key")


def _passages(docs: DataFrame, benchmark: DataFrame, equal_tokens: int) -> DataFrame:
    """The rows of :func:`find_passages` with ``key`` and ``item_key``, which name an id and text."""
    if equal_tokens < EQUAL_TOKENS:
        raise ValueError(f"equal_tokens must be at least {EQUAL_TOKENS}")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
             .where("text IS NOT NULL AND item_id IS NOT NULL").distinct()
             .select(F.xxhash64("item_id", "text").alias("key"), "item_id", "text"))

    def lengths(batches):
        for batch in batches:
            counts = {len(token_hashes(t.as_py())) for t in batch.column("text")}
            yield pa.RecordBatch.from_arrays([pa.array([n for n in counts if 0 < n < EQUAL_TOKENS], pa.int32())], names=["n"])

    # an item shorter than a passage is looked for as a whole
    short = sorted(r.n for r in items.select("text").mapInArrow(lengths, "n int").distinct().collect())
    masks = [*MASKS, *("1" * n for n in short)]
    item_seeds = _seeds(items, masks).select(F.col("key").alias("item_key"), "seed", F.col("place").alias("item_place"))
    # the table has a fixed size; a larger benchmark lets more hashes pass on to the join
    wanted = np.zeros(FILTER_PLACES, bool)
    places = item_seeds.select(F.pmod("seed", F.lit(FILTER_PLACES)).alias("place")).distinct().toArrow()
    wanted[places.column("place").to_numpy()] = True

    hits = (_seeds(texts, masks, wanted).join(item_seeds, "seed")
            .select("key", "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    laid = (hits.join(items.withColumnRenamed("key", "item_key"), "item_key")
            .groupBy("key", "item_key").agg(F.any_value("item_id").alias("item_id"), F.any_value("text").alias("item"),
                                            F.collect_set("shift").alias("shifts"))
            .groupBy("key").agg(F.collect_list(F.struct("item_key", "item_id", "item", "shifts")).alias("items")))

    def verify(batches):
        for batch in batches:
            rows, found = [], []
            for i, (text, candidates) in enumerate(zip(batch.column("text"), batch.column("items"))):
                tokens = token_hashes(text.as_py())
                for candidate in candidates.as_py():
                    item = token_hashes(candidate["item"])
                    best = max((overlap(tokens, item, shift) for shift in candidate["shifts"]),
                               key=lambda o: (o[2], -o[0]))
                    if best[2] >= min(equal_tokens, len(item)):
                        rows.append(i)
                        found.append((candidate["item_key"], candidate["item_id"], *best))
            item_key, item_id, first, n, equal = zip(*found) if found else ((), (), (), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), pa.array(item_key, pa.int64()),
                 batch.column("doc_id").take(at), pa.array(item_id, pa.int64()),
                 pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(equal, pa.int64())],
                names=["key", "item_key", "doc_id", "item_id", "first_token", "n_tokens", "equal_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(laid, "key").select("key", "doc_id", "text", "items")
            .mapInArrow(verify, f"key long, item_key long, doc_id {kind}, item_id long, first_token long, "
                                "n_tokens long, equal_tokens long")
            .dropDuplicates(["key", "item_key"]))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, equal_tokens: int = EQUAL_TOKENS,
                      item_letters: int = ITEM_LETTERS) -> DataFrame:
    """The documents sharing no passage with the benchmark, all columns kept.

    Rows are told apart by ``doc_id`` and ``text``, so a row goes only for its
    own text. Items of fewer than ``item_letters`` letters and digits are no
    evidence: clean documents hold such words too.
    """
    telling = benchmark.where(F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")) >= item_letters)
    found = _passages(docs, telling, equal_tokens).select(F.col("key").alias("_row")).distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["_row"], "left_anti")
