"""Groups the spellings of one word: typing errors beside the form most people write.

Two words are near if one letter was added, left out or replaced. Near words
have nearly the same letters: their letter counts lie at a squared distance of
one or two. So words are laid out in blocks, and one matrix product per block
gives the distances of all its pairs; the few pairs that close are then compared
letter by letter.

Blocks come from the words' own letters. A word is cut into three; one change
touches one third, so near words agree in the two others and are sent to the
same block at least once. Blocks keep their size however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

MIN_LETTERS = 6
MIN_COUNT = 5
# A form is written at least this many times as often as its variant.
DOMINANCE = 5
BLOCK_WORDS = 512
_THIRDS = 3
_TALLY_WORDS = 500_000
_TILE = 1024

# Columns of the letters a-z and U+00C0 to U+00FF in a table of letter counts.
_COLUMN = np.zeros(256, np.int64)
_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_COLUMN[_LETTERS] = np.arange(len(_LETTERS))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, long and frequent enough."""
    # the letters from U+00C0 on take two bytes, of which the first is C3
    run = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % min_letters)

    def tally(batches):
        def rows(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(run.findall((text.as_py() or b"").lower()))
                if len(counts) > _TALLY_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _letter_counts(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    cells = np.bincount(row * len(_LETTERS) + _COLUMN[letters], minlength=len(words) * len(_LETTERS))
    return cells.reshape(len(words), -1).astype(np.float64)


def one_change(a: str, b: str) -> bool:
    """Whether one letter added, left out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Near pairs among the words of one block, from products of their letter counts."""
    block = block.drop_duplicates("word")
    words, n = block["word"].tolist(), block["n"].to_numpy()
    counts = _letter_counts(words)
    lengths, squares = counts.sum(axis=1), (counts * counts).sum(axis=1)
    found = []
    for start in range(0, len(words), _TILE):
        tile = slice(start, start + _TILE)
        distance = squares[tile, None] + squares - 2 * counts[tile] @ counts.T
        close = (distance <= 2) & (np.abs(lengths[tile, None] - lengths) <= 1)
        left, right = np.nonzero(close)
        found += [(i, j) for i, j in zip((left + start).tolist(), right.tolist()) if i < j and one_change(words[i], words[j])]
    i, j = np.array(found, np.int64).reshape(-1, 2).T
    named = block["word"].to_numpy()
    a_first = named[i] < named[j]
    i, j = np.where(a_first, i, j), np.where(a_first, j, i)
    return pd.DataFrame({"a": named[i], "a_n": n[i], "b": named[j], "b_n": n[j]})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(a, a_n, b, b_n): every pair of near words of ``words`` (word, n) once, a before b."""
    blocks = max(1, words.count() * 2 * _THIRDS // block_words)
    # A word meets those of its own length and, cut as if it had one letter less, those that lack one.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    thirds = F.explode(F.sequence(F.lit(0), F.lit(_THIRDS - 1))).alias("third")
    cut = words.select("word", "n", lengths).select("*", thirds)
    before = F.expr(f"left(word, length * third div {_THIRDS})")
    after = F.expr(f"right(word, length - length * (third + 1) div {_THIRDS})")
    placed = cut.select("word", "n", F.pmod(F.xxhash64("length", "third", before, after), F.lit(blocks)).alias("block"))
    pairs = placed.groupBy("block").applyInPandas(_near_in_block, "a string, a_n long, b string, b_n long")
    return pairs.distinct()


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where following ``links`` (word, form) from each word ends.

    Each step doubles the distance looked ahead. Forms grow more frequent along the way, so chains are short.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_output_dir(spark, "roots"))

    roots = stored(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` that is long and frequent enough.

    n counts the word, n_near its near words. form is the most frequent near
    word (the first in code-point order of equal ones) if it occurs at least
    ``dominance`` times as often, form_n times; else both are null. root is the word that
    following forms leads to, the word itself if it has none.

    Only ``text`` is read. Null, empty and letterless texts hold no words, repeated
    rows count each time, and an empty table gives no row.
    """
    spark = docs.sparkSession
    words = write_table(count_words(docs, min_letters, min_count), fresh_output_dir(spark, "words"))
    pairs = near_words(words)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= dominance * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(leads, -F.col("best.less")).alias("form_n"))
    judged = write_table(judged, fresh_output_dir(spark, "forms"))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
