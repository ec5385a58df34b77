"""Exact token counts at every prefix of a text.

The number of tokens of a prefix is the number at the end of the last whole
word before it plus the number of tokens of the cut word. Counts at word ends
are a running sum, and the counts inside a word are worked out once per
distinct word, so truncation and budget questions are answered from stored
numbers; no text is encoded again.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from emiscope.llm.word_encoder import PLAIN_WORD, SPACED_WORD, WordMemo, load_tokenizer, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
DOCS_PER_BATCH = 256


class PrefixCounts:
    """Token counts of the prefixes of one text.

    ``ends[k]`` is the length in characters up to the end of word k and
    ``counts[k]`` the number of tokens of that prefix.
    """

    def __init__(self, words: list[str], counts: list[int], inside):
        self.words, self.inside = words, inside
        self.counts = counts
        self.ends = None

    def _ends(self) -> list[int]:
        if self.ends is None:
            self.ends = list(accumulate(map(len, self.words)))
        return self.ends

    @property
    def total(self) -> int:
        return self.counts[-1] if self.counts else 0

    def at(self, length: int) -> int:
        """Tokens of the first ``length`` characters."""
        k = bisect_right(self._ends(), length)
        before, start = (self.counts[k - 1], self.ends[k - 1]) if k else (0, 0)
        return before + (self.inside[self.words[k]][length - start] if k < len(self.words) else 0)

    def longest_within(self, limit: int) -> int:
        """Characters of the longest prefix of at most ``limit`` tokens.

        A longer prefix can have fewer tokens, as letters merge, so every
        prefix of the words around the limit is compared. Whole words never
        lower the count, hence nothing after the first word that starts over
        the limit can qualify.
        """
        if self.total <= limit:
            return sum(map(len, self.words))
        k = bisect_right(self.counts, limit)
        before, start = (self.counts[k - 1], self._ends()[k - 1]) if k else (0, 0)
        within = self.inside[self.words[k]]
        return start + max(j for j, n in enumerate(within) if before + n <= limit)


@functools.lru_cache(maxsize=2)
def _tables(path: str):
    """Per worker: token count of each distinct word, and of each prefix of the words that get cut."""
    tokenizer = load_tokenizer(path)

    def whole(word: str) -> int:
        return len(tokenizer.encode(word, add_special_tokens=False))

    # in the byte-level vocabulary a space before a word is written as this letter
    letters = WordMemo(lambda word: len(tokenizer.model.tokenize(word.replace(" ", "\u0120"))))
    marks = WordMemo(whole)

    def size(word: str) -> int:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return whole(word)
        space, core, mark = plain.groups()
        letters.trim()
        lead = marks[space] if space.strip(" ") else 0
        return lead + letters[core if lead else space + core] + (marks[mark] if mark else 0)

    def prefixes(word: str) -> list[int]:
        cut = [word[:j] for j in range(1, len(word) + 1)]
        return [0, *map(len, tokenizer.encode_batch(cut, add_special_tokens=False))]

    return WordMemo(size), WordMemo(prefixes)


def prefix_counts(text: str, tokenizer: str) -> PrefixCounts:
    """The prefix counts of one text under the tokenizer file at ``tokenizer``."""
    sizes, inside = _tables(tokenizer)
    sizes.trim()
    inside.trim()
    words = SPACED_WORD.findall(text)
    return PrefixCounts(words, list(accumulate(map(sizes.__getitem__, words))), inside)


def count_tokens(docs: DataFrame, limit: int, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document and where a budget of ``limit`` tokens cuts it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer file (default: the 50k
    one in TOKENIZER_DIR). Returns one row per input row, repeated rows
    included: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    and ``fit_chars``, the length of the longest prefix of at most ``limit``
    tokens. A null text counts as empty: 0 bytes, 0 tokens.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()), T.StructField("fit_chars", T.LongType()),
    ])

    def count(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_PER_BATCH):
                part = batch.slice(first, DOCS_PER_BATCH)
                texts = [t or "" for t in part.column("text").to_pylist()]
                counts = [prefix_counts(t, path) for t in texts]
                totals = [c.total for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_()),
                     pa.array([c.longest_within(limit) for c in counts], pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return docs.select("doc_id", "text").mapInArrow(count, schema)
