"""Scores texts for quality by a regularised quadratic discriminant.

A text is described by a few statistics of its characters and words. The texts of
each class are taken to be normally distributed around the class mean, each
class with its own covariance. A text's score is the probability of the good
class, from the difference of both log densities at its statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shares that describe a text: (count, out of, texts are padded with so many typical units).
# Padding keeps a short text from looking extreme.
PAD_WORDS = 5
SHARES = (("capitals", "letters", 25), ("digits", "visible", 25), ("marks", "visible", 25), ("symbols", "visible", 25),
          ("repeated", "words", PAD_WORDS), ("distinct", "words", PAD_WORDS), ("short", "words", PAD_WORDS), ("lines", "words", PAD_WORDS))
COUNTS = ("words", "letters", "capitals", "digits", "marks", "symbols", "lines", "visible", "repeated", "distinct", "short")
FEATURES = [f"x{i}" for i in range(len(SHARES) + 2)]
# A class covariance is mixed with the common one as if so many more texts had that one.
COMMON_TEXTS = 100
# Share of the common variances that is added to every class, so that no class is too sure of itself.
RIDGE = 0.2


def _byte_classes() -> np.ndarray:
    """Which of letters, capitals, digits, marks, symbols and lines each byte counts for; other scripts are letters."""
    table = np.zeros((256, 6), np.int64)
    for value in range(256):
        char = chr(value)
        if value >= 128 or char.isalpha():
            table[value, 0] = 1
            table[value, 1] = value < 128 and char.isupper()
        elif char.isdigit():
            table[value, 2] = 1
        elif char in ".,;:!?'\"-()":
            table[value, 3] = 1
        elif char == "\n":
            table[value, 5] = 1
        elif not char.isspace():
            table[value, 4] = 1
    return table


_CLASSES = _byte_classes()


def _describe(text: bytes) -> list[int]:
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [len(words), *(histogram @ _CLASSES).tolist(), int(lengths.sum()), sum(map(eq, words, words[1:])),
            len(set(words)), int((lengths <= 3).sum())]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts COUNTS of every row's whole text; a null text is empty."""
    def describe(batches):
        for batch in batches:
            rows = [_describe(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


def typical_shares(statistics: DataFrame) -> dict[str, float]:
    """Each count's share in all texts together, and the mean length of a word."""
    total = statistics.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]).first()
    shares = {count: total[count] / max(1, total[whole]) for count, whole, _ in SHARES}
    return shares | {"visible": total["visible"] / max(1, total["words"])}


def features(typical: dict[str, float]) -> list[Column]:
    """The columns FEATURES: transformed so that their spread depends little on their size."""
    def share(count: str, whole: str, pad: int) -> Column:
        padded = (F.col(count) + F.lit(pad * typical[count])) / (F.col(whole) + F.lit(pad))
        return F.asin(F.sqrt(F.least(padded, F.lit(1.0))))

    word = (F.col("visible") + F.lit(PAD_WORDS * typical["visible"])) / (F.col("words") + F.lit(PAD_WORDS))
    columns = [F.log1p("words"), F.log1p(word), *[share(*s) for s in SHARES]]
    return [c.alias(name) for c, name in zip(columns, FEATURES)]


@dataclass(frozen=True)
class QualityModel:
    """Typical shares, and of both classes (bad, good) the mean, inverse Cholesky factor and log weight."""

    typical: dict[str, float]
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    weights: tuple[float, float]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of features."""
        bad, good = (weight - ((x - mean) @ factor.T) ** 2 @ np.full(len(mean), 0.5)
                     for mean, factor, weight in zip(self.means, self.factors, self.weights))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality_model(labelled: DataFrame, typical: dict[str, float], label: str = "quality") -> QualityModel:
    """Learn from :func:`text_statistics` with a ``label`` of 1 (good) or 0 (bad); other labels are ignored.

    Spark sums up means and covariances of each class, so any number of texts
    can be used and a fixed few numbers reach the driver. A class without
    texts is described by all texts; without any label every score is 0.5.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(label, *features(typical))
    size = len(FEATURES)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    moments = {r[0]: r for r in rows.groupBy(label).agg(
        F.count(F.lit(1)), F.array(*[F.avg(f) for f in FEATURES]),
        F.array(*[F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in upper])).collect()}
    n = np.array([moments[c][1] if c in moments else 0 for c in (0, 1)], float)
    means, spreads = np.zeros((2, size)), np.zeros((2, size, size))
    for c, row in moments.items():
        means[c] = row[2]
        for (i, j), value in zip(upper, row[3]):
            spreads[c, i, j] = spreads[c, j, i] = value
    total = max(1.0, n.sum())
    common_mean, common = n @ means / total, np.tensordot(n, spreads, 1) / total
    means[n == 0] = common_mean
    factors, weights = [], []
    for c in (0, 1):
        mixed = (n[c] * spreads[c] + COMMON_TEXTS * common) / (n[c] + COMMON_TEXTS)
        if not n[c] or not n[1 - c]:
            mixed = common
        root = np.linalg.cholesky(mixed + RIDGE * np.diag(np.diag(common)) + 1e-6 * np.eye(size))
        factors.append(np.linalg.inv(root))
        weights.append(float(np.log((n[c] + 1) / (n.sum() + 2)) - np.log(np.diag(root)).sum()))
    return QualityModel(typical, tuple(means), tuple(factors), tuple(weights))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with ``score``, the probability that the text is good (0 to 1).

    Every row of :func:`text_statistics` gets a score: an empty text is scored as a text of typical shares without words.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(model.probabilities(np.column_stack(columns)))

    return statistics.withColumn("score", probability(*features(model.typical)))
