"""The strongest phrases of two to four words in each language.

A phrase is strong when its words occur together about as often as apart: cut
in two at its weakest place, it scores 2,000,000 x count / (count of the first
part + count of the rest). Phrases that are nearly always part of a longer one
are left out.

Phrases grow from their first two words, best first. No phrase occurs more
often than the pair it starts with, which bounds the score of all that grows
from the pair. A pass over the texts grows only pairs whose bound reaches
what a language's leading pairs score. If enough phrases above that line survive, no
other can be among the first; else the line is lowered, and more pairs grow.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emiscope.llm.buckets import chunks
from emiscope.llm.sieve import bit_table, passes, slot, slots
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

SCALE = 2_000_000
MIN_COUNT = 30
TOP = 2000
COVERED_PERCENT = 80
UNKNOWN = "und"

# Lower-cases A-Z, makes every character that ends a piece a full stop and a tab a space.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_ROWS = 500
_CHUNK_BYTES = 2 << 20
_BLOCK_TOKENS = 1_000_000
# Phrases written out as text at a time.
_SLICE = 50_000
_COUNTS = "lang string, phrase string, n long"


class _Block:
    """Tokens of one language as numbers; 0 stands between pieces."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.numbers[b"."]
        self.parts = []

    def add(self, texts: list[bytes]) -> int:
        tokens = (b".".join(texts) + b".").translate(_CLEAN).replace(b".", b" . ").split()
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens)))
        return len(tokens)

    def close(self) -> tuple[np.ndarray, np.ndarray]:
        """(words, tokens): the distinct words, and the place of each token's word there."""
        words = np.empty(len(self.numbers), object)
        words[:] = list(self.numbers)
        return words, np.concatenate(self.parts)


def _chunks(texts: list[bytes]):
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _counted(docs: DataFrame, count_block) -> DataFrame:
    """(lang, phrase, n) summed over the tallies ``count_block(lang, words, tokens)`` of all blocks.

    Tokens of one task are gathered into blocks of bounded size, whatever the length of the texts.
    """
    def tally(batches):
        def close(blocks):
            for lang, block in blocks.items():
                for phrases, n in count_block(lang, *block.close()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(n, pa.int64())], ["lang", "phrase", "n"])

        blocks, size = defaultdict(_Block), 0
        for batch in chunks(batches, _ROWS):
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                rows = pa.compute.equal(langs.indices, i)
                texts = batch.column("text").filter(rows).cast(pa.binary()).to_pylist()
                for chunk in _chunks(texts):
                    size += blocks[lang].add(chunk)
                    if size >= _BLOCK_TOKENS:
                        yield from close(blocks)
                        blocks, size = defaultdict(_Block), 0
        yield from close(blocks)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(tally, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _checksums(words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _count_words(lang, words, tokens):
    n = np.bincount(tokens, minlength=len(words))
    n[0] = n[1:].sum()   # under the empty phrase: all words of the language
    words[0] = b""
    yield words, n


def _phrases(words: np.ndarray, tokens: np.ndarray, size: int, at: np.ndarray, first: np.ndarray, n: np.ndarray):
    """The phrases of ``size`` words that start at the tokens ``at[first]``, with their counts, slice by slice."""
    for start in range(0, len(first), _SLICE):
        heads = at[first[start:start + _SLICE]]
        phrases = words[tokens[heads]]
        for step in range(1, size):
            phrases = phrases + b" " + words[tokens[heads + step]]
        yield phrases, n[start:start + _SLICE]


def _pair_counter(frequent):
    """Counts pairs of words that both may be frequent."""
    def count_pairs(lang, words, tokens):
        ok = passes(frequent.value, slots(zlib.crc32(lang.encode()), _checksums(words)))
        ok[0] = False
        at = np.flatnonzero(ok[tokens[:-1]] & ok[tokens[1:]])
        first, n = np.unique(tokens[at] << 32 | tokens[at + 1], return_index=True, return_counts=True)[1:]
        yield from _phrases(words, tokens, 2, at, first, n)
    return count_pairs


def _longer_counter(pairs, growing):
    """Counts phrases of three and four words that start with a growing pair and hold frequent pairs only."""
    def count_longer(lang, words, tokens):
        sums = _checksums(words)
        places = slots(zlib.crc32(lang.encode()), sums[tokens[:-1]], sums[tokens[1:]])
        linked = (tokens[:-1] > 0) & (tokens[1:] > 0) & passes(pairs.value, places)
        at = np.flatnonzero(linked[:-1] & linked[1:] & passes(growing.value, places[:-1]))
        pair = np.unique(tokens[at] << 32 | tokens[at + 1], return_inverse=True)[1]
        first, triple, n = np.unique(pair << 32 | tokens[at + 2], return_index=True, return_inverse=True, return_counts=True)[1:]
        yield from _phrases(words, tokens, 3, at, first, n)
        # every block ends between two pieces, so there is a token after each triple
        goes_on = linked[at + 2]
        at, triple = at[goes_on], triple[goes_on]
        first, n = np.unique(triple << 32 | tokens[at + 3], return_index=True, return_counts=True)[1:]
        yield from _phrases(words, tokens, 4, at, first, n)
    return count_longer


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) by the weakest cut, the first of equal ones.

    A phrase with a part that ``counts`` lacks is left out.
    """
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), size.alias("size"),
                           F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # decimals: the product may pass 64 bits
    score = F.expr(f"{SCALE}BD * a div (l + r)").alias("score")
    known = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select("*", score)
    weakest = known.groupBy("lang", "phrase", "a", "size").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("cuts"))
    return weakest.where("cuts = size - 1").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _growing(pairs: DataFrame, lines: DataFrame, covered_percent: int) -> DataFrame:
    """The pairs that phrases scoring at least ``line`` can need, as (lang, first, second).

    A phrase of that score occurs at least line * l / (SCALE - line) times, l being
    the count of its first word: its rest occurs as often as the phrase or more. So
    a pair must grow if it occurs often enough to start such a phrase, to
    cover one that follows its first word, or to start the rest of one.
    """
    exact = [F.col(c).cast("decimal(20,0)").alias(c) for c in ("a", "l", "r")]
    words = (F.expr("substring_index(phrase, ' ', 1)").alias("first"), F.expr("substring_index(phrase, ' ', -1)").alias("second"))
    held = (pairs.select("lang", *words, *exact).join(lines, "lang", "left")
            .withColumn("line", F.coalesce("line", F.lit(0)).cast("decimal(10,0)")))
    starts = F.expr(f"a * ({SCALE} - line) >= line * l")
    rests = held.where(starts).groupBy("lang", F.col("second").alias("first")).agg(F.min("l").alias("before"))
    needed = (starts | F.expr(f"100 * a * ({SCALE} - line) >= {covered_percent} * line * r")
              | F.coalesce(F.expr(f"a * ({SCALE} - line) >= line * before"), F.lit(False)))
    return held.join(rests, ["lang", "first"], "left").where(needed).select("lang", "first", "second")


def _uncovered(candidates: DataFrame, longer: DataFrame, covered_percent: int) -> DataFrame:
    """Candidates that aren't part of a longer phrase nearly as often as they occur at all.

    Looking one word further is enough: what lies between a phrase and a longer one occurs as often or more.
    """
    inner = [F.expr("substring(phrase, locate(' ', phrase) + 1)"),
             F.expr("substring(phrase, 1, length(phrase) - locate(' ', reverse(phrase)))")]
    covers = (longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("cover")))
    covered = F.expr(f"100BD * cover >= {covered_percent} * a")
    return candidates.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("cover")


def strongest_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT,
                      covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are what white space separates, with A-Z in lower case; phrases don't
    cross ``. , ; : ! ?`` or line ends. Of the phrases of two to four words
    that occur ``min_count`` times or more, those go that are part of a longer one at least
    ``covered_percent`` % as often. a, l and r count the phrase, its first part
    and its rest at the weakest cut; n counts all words of the language. Ties in
    score go to the more frequent phrase, then by the text's bytes.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A null text is
    empty, a null language counts as ``und``, repeated rows count each time. A
    language without such phrases, or an empty table, gives no row.

    The texts are read once to count words, once for pairs and once or more for
    longer phrases. Only tallies leave the tasks, and the driver gets bit tables of a fixed size.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_output_dir(spark, "phrases"))

    def sieve(df: DataFrame, *key: str):
        return spark.sparkContext.broadcast(bit_table(df, slot(*[F.col(c) for c in key])))

    counted = stored(_counted(docs, _count_words).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    words = counted.where("phrase != ''")
    two = stored(_counted(docs, _pair_counter(sieve(words, "lang", "phrase"))).where(F.col("n") >= min_count))
    pairs = stored(_scored(two, words))
    all_pairs = sieve(_growing(pairs, pairs.select("lang", F.lit(0).alias("line")).limit(0), covered_percent),
                      "lang", "first", "second")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    leading = 2 * top
    while True:
        lines = stored(pairs.select("lang", F.col("score").alias("line"), F.row_number().over(by_score).alias("place"))
                       .where(F.col("place") == leading).drop("place"))
        growing = sieve(_growing(pairs, lines, covered_percent), "lang", "first", "second")
        longer = stored(_counted(docs, _longer_counter(all_pairs, growing)).where(F.col("n") >= min_count))
        scored = pairs.unionByName(_scored(longer, words.union(two).union(longer)))
        above = scored.join(lines, "lang", "left").where("line is null or score >= line").drop("line")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(_uncovered(above, longer, covered_percent)
                      .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        settled = best.where(F.col("rank") == top).select("lang")
        if lines.join(settled, "lang", "left_anti").isEmpty():
            break
        leading *= 4
    total = counted.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
