"""Phrases, spelling variants and quality scores, on made-up texts and against full counts."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from emiscope.llm import collocations, jobs, quality, sieve, spelling

SQL = (Path(collocations.__file__).parent / "sql" / "strongest_phrases.sql").read_text()


def from_sql(table: str, top: int = 2000, least: int = 30):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM {table}")
    return sorted(con.sql(SQL.replace("<= 2000", f"<= {top}").replace("n >= 30", f"n >= {least}")).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_match_a_full_count(spark, data_root, folder):
    got = sorted(map(tuple, jobs.strongest_phrases(spark, f"{data_root}/{folder}").collect()))
    assert got == from_sql(f"'{data_root}/{folder}/documents.parquet'")


@pytest.mark.parametrize("top", [1, 3, 20])
def test_the_first_phrases_are_right_however_few_are_grown(spark, data_root, top):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    got = sorted(map(tuple, collocations.strongest_phrases(docs, top, 5).collect()))
    assert got == from_sql(f"'{data_root}/odd/documents.parquet'", top, 5)


def test_phrases_of_odd_rows(spark, documents, odd_rows):
    assert collocations.strongest_phrases(documents([])).count() == 0
    assert collocations.strongest_phrases(documents(odd_rows), min_count=50_000).count() == 0
    rows = [(1, "New York, new york! NEW\tYORK new\nyork"), (1, "new york"), (2, None), (3, "Ñu a")]
    got = collocations.strongest_phrases(documents(rows).withColumn("lang", F.lit(None).cast("string")), min_count=4).collect()
    assert [tuple(r) for r in got] == [("und", 1, "new york", 4, 5, 5, 12, 800_000)]


def test_bit_table_holds_what_was_marked(spark):
    words = [f"w{i}" for i in range(500)]
    df = spark.createDataFrame([("en", w) for w in words[:250]], "lang string, word string")
    table = sieve.bit_table(df, sieve.slot(F.col("lang"), F.col("word")))
    sums = np.array([zlib.crc32(w.encode()) for w in words])
    assert sieve.passes(table, sieve.slots(zlib.crc32(b"en"), sums)).tolist() == [True] * 250 + [False] * 250
    assert not sieve.bit_table(df.limit(0), sieve.slot(F.col("word"))).any()


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    """What the operator returns, by comparing every pair of words."""
    near = {w: {v for v in counts if spelling.one_change(w, v)} for w in counts}
    form = {}
    for w, n in counts.items():
        if near[w]:
            best = min(near[w], key=lambda v: (-counts[v], v))
            if counts[best] >= 5 * n:
                form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_one_change_is_one_letter():
    rng = random.Random(3)

    def changed(word):   # every text one letter away
        for i in range(len(word) + 1):
            yield from (word[:i] + c + word[i:] for c in "abé")
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in "abé" if i < len(word))
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(60)]
    for a in words:
        reach = set(changed(a)) - {a}
        assert all(spelling.one_change(a, b) == (b in reach) for b in words)


def test_spelling_variants_match_all_pairs(documents):
    rng = random.Random(8)
    stems = ["".join(rng.choice("aeinrstéü") for _ in range(rng.randint(6, 11))) for _ in range(40)]
    counts = Counter()
    for stem in stems:
        word, n = stem, 5 * 7 ** rng.randint(0, 3)
        while n >= 5 and len(word) >= 6:
            counts[word] += n
            at = rng.randrange(len(word))
            word, n = word[:at] + rng.choice(["", "e", "sé"]) + word[at + 1:], n // rng.randint(3, 8)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    text = [w.upper() if w.isascii() and k % 2 else w for w, n in counts.items() for k in range(n)]
    rng.shuffle(text)
    rows = [(k, " 1".join(text[k::7])) for k in range(7)]
    got = {r.word: tuple(r) for r in spelling.spelling_variants(documents(rows)).collect()}
    want = variants(counts)
    assert got == want and sum(r[1] is not None for r in want.values()) > 10
    # chains of forms of forms occur
    assert any(r[1] != r[2] for r in want.values() if r[1])


def test_words_of_odd_rows(documents, odd_rows):
    assert spelling.spelling_variants(documents([])).count() == 0
    assert spelling.spelling_variants(documents(odd_rows)).count() == 0   # "very" and "long" are short
    long = "ab" * 20_000
    got = spelling.spelling_variants(documents([(None, f"{long} {long}é " * 5), (None, f"x{long}" + "  ÀÉÎÕÜß× " * 5)])).collect()
    assert {(r.word, r.n, r.n_near) for r in got} == {(long, 5, 1), (long + "é", 5, 1), ("ÀÉÎÕÜß×", 5, 0)}


def test_blocks_of_any_size_give_the_same_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(6, 8))) for _ in range(900)}
    df = spark.createDataFrame([(w, 7) for w in words], "word string, n long")
    want = {(a, b) for a in words for b in words if a < b and spelling.one_change(a, b)}
    for size in (20, 10_000):
        pairs = spelling.near_words(df, size).collect()
        assert len(pairs) == len(want) and {(r.a, r.b) for r in pairs} == want


def test_statistics_count_characters_and_words(documents, odd_rows):
    row = quality.text_statistics(documents([(1, "Go go GO go, 42 é%\n\n(the) the the")])).first().asDict()
    assert row == {"doc_id": 1, "words": 9, "letters": 19, "capitals": 3, "digits": 2, "marks": 3, "symbols": 1, "lines": 2,
                   "visible": 25, "repeated": 1, "distinct": 8, "short": 8}
    assert quality.text_statistics(documents(odd_rows)).count() == len(odd_rows)


def test_scores_equal_the_normal_densities(spark, documents):
    rng = np.random.default_rng(1)
    words = re.findall("..", "onanreinthattoerisofandle")
    texts = [" ".join(rng.choice(words, 40)) + ("%%% 12" * int(rng.integers(2, 9)) if k % 3 == 0 else ".") for k in range(90)]
    stats = quality.text_statistics(documents(list(enumerate(texts)))).withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    typical = quality.typical_shares(stats)
    model = quality.fit_quality_model(stats, typical)
    scored = quality.score_quality(stats, model).orderBy("doc_id")
    x = np.array(scored.select(*quality.features(typical)).collect())
    y = np.array([r.quality for r in scored.collect()])
    common = sum(np.cov(x[y == c].T, bias=True) * (y == c).sum() for c in (0, 1)) / len(y)
    density = []
    for c in (0, 1):
        n = (y == c).sum()
        spread = (n * np.cov(x[y == c].T, bias=True) + 100 * common) / (n + 100) + 0.2 * np.diag(np.diag(common)) + 1e-6 * np.eye(x.shape[1])
        off = x - x[y == c].mean(axis=0)
        density.append(np.log((n + 1) / (len(y) + 2)) - np.linalg.slogdet(spread)[1] / 2 - (off @ np.linalg.inv(spread) * off).sum(axis=1) / 2)
    got = np.array([r.score for r in scored.collect()])
    assert np.allclose(got, 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700))), atol=1e-7)
    assert ((got > 0.5) == (y == 1)).all()


def test_scores_without_labels_or_with_one_class(spark, documents, odd_rows):
    stats = quality.text_statistics(documents(odd_rows))
    typical = quality.typical_shares(stats)
    for label, score in ((None, 0.5), (7, 0.5), (1, 10 / 11), (0, 1 / 11)):
        model = quality.fit_quality_model(stats.withColumn("quality", F.lit(label).cast("int")), typical)
        got = [r.score for r in quality.score_quality(stats, model).collect()]
        assert len(got) == len(odd_rows) and np.allclose(got, score)
    empty = stats.limit(0)
    model = quality.fit_quality_model(empty.withColumn("quality", F.lit(1)), quality.typical_shares(empty))
    assert quality.score_quality(empty, model).count() == 0


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    held = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").toPandas()
    assert len(held) > 500 and (held["predicted"] == held["quality"]).mean() > 0.98
