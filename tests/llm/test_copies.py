"""Exact copies, repeated passages and near copies against brute force on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emiscope.llm import exact_dedup, repeated_passages, similarity_join
from emiscope.llm.components import connected_components

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "e", "in", "or", "ust", "elt")]


def made_up_texts(seed: int) -> list[tuple[int, str]]:
    """Texts with exact copies, near copies, shared passages and periodic stretches."""
    rng = random.Random(seed)
    fresh = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage, texts = fresh(45), []
    for _ in range(25):
        texts.append(fresh(rng.randint(1, 120)))
    for _ in range(25):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [fresh(20) + " " + passage + " " + fresh(9) for _ in range(4)] + ["tick tock " * 60, "é" * 300]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_exact_copies_against_grouping(documents, odd_rows):
    rows = made_up_texts(1) + [(i and i + 1000, t) for i, t in odd_rows]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter((i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                       for text, ids in groups.items() for i in ids)
    got = exact_dedup.mark_copies(documents(rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(documents(rows))
    assert left.columns == documents(rows).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_texts_sharing_a_digest_are_not_merged(documents):
    docs = documents([(1, "a"), (2, "b"), (3, "a")])
    weak = lambda content: F.lit("same")
    assert {r.doc_id: r.keep_id for r in exact_dedup.mark_copies(docs, weak).collect()} == {1: 1, 2: 2, 3: 1}
    assert {(r.doc_id, r.text) for r in exact_dedup.drop_copies(docs, weak).collect()} == {(1, "a"), (2, "b")}


def cut(texts: list[bytes], window: int) -> list[bytes]:
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = {i + k for i in range(len(t) - window + 1) if seen[t[i:i + window]] > 1 for k in range(window)}
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


@pytest.mark.parametrize("window, gram", [(60, 30), (60, 10), (200, 100)])
def test_repeated_passages_against_brute_force(documents, window, gram):
    rows = made_up_texts(2) + [(900, None), (901, ""), (902, "short")]
    got = {r.doc_id: r for r in
           repeated_passages.remove_repeated_passages(documents(rows), window, gram).collect()}
    texts = [(t or "").encode() for _, t in rows]
    for (i, _), text, kept in zip(rows, texts, cut(texts, window)):
        assert bytes(got[i].kept) == kept and got[i].n_bytes == len(text)
        assert sum(s["end"] - s["start"] for s in got[i].spans) == len(text) - len(kept)


def test_rows_repeating_id_and_text_are_copies_of_each_other(documents):
    got = repeated_passages.remove_repeated_passages(documents([(1, "ab" * 9 + "c"), (1, "ab" * 9 + "c")]), 10, 5)
    assert [bytes(r.kept) for r in got.collect()] == [b"", b""]


def groups_by_brute_force(rows, percent=75):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    smallest = defaultdict(lambda: 10 ** 9)
    for k, (i, _) in enumerate(rows):
        smallest[root(k)] = min(smallest[root(k)], i)
    return {(i, len(sets[k]), smallest[root(k)]) for k, (i, _) in enumerate(rows)}


@pytest.mark.parametrize("seed", [3, 4])
def test_near_copies_against_brute_force(documents, seed):
    rows = made_up_texts(seed) + [(900, None), (901, ""), (902, "One two"), (903, "one\ttwo"), (903, "one\ttwo")]
    got = similarity_join.near_duplicate_groups(documents(rows)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == groups_by_brute_force(rows)
    left = similarity_join.drop_near_copies(documents(rows).dropDuplicates(["doc_id"]))
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in got}


def test_large_clusters_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 300)
    rows = made_up_texts(5)
    got = similarity_join.near_duplicate_groups(documents(rows)).collect()
    assert {tuple(r) for r in got} == groups_by_brute_force(rows)


def test_a_large_group_of_near_copies_is_not_sent_to_every_pair_of_blocks(documents, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 4000)
    sent = []
    search = similarity_join._search_blocks

    def watched(sets, blocks, percent):
        sent.append(blocks.count())
        return search(sets, blocks, percent)
    monkeypatch.setattr(similarity_join, "_search_blocks", watched)
    rng = random.Random(8)
    words = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(300):
        text = list(words)
        text[rng.randrange(100)] = f"new{i}"
        rows.append((i, " ".join(text)))
    got = similarity_join.near_duplicate_groups(documents(rows)).collect()
    assert {r.component_id for r in got} == {0}
    assert sent == [similarity_join.DEALS * 300, 0]


def test_common_passages_do_not_bring_unlike_texts_together(documents, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 300)
    sent = []
    search = similarity_join._search_blocks

    def watched(sets, blocks, percent):
        sent.append(blocks.count())
        return search(sets, blocks, percent)
    monkeypatch.setattr(similarity_join, "_search_blocks", watched)
    passages = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(21)]
    texts = [f"{passages[i]} {' '.join(f't{i}w{k}' for k in range(40))} {passages[i + 1]}" for i in range(20)]
    rows = list(enumerate(texts + texts))
    got = similarity_join.near_duplicate_groups(documents(rows)).collect()
    assert {tuple(r) for r in got} == groups_by_brute_force(rows)
    assert sent == []


def test_empty_tables_and_null_ids(documents):
    none = documents([])
    assert exact_dedup.mark_copies(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert similarity_join.near_duplicate_groups(none).count() == 0
    alone = similarity_join.near_duplicate_groups(documents([(None, "a b c d e f"), (3, "a b c d e f")])).collect()
    assert {(r.doc_id, r.component_id) for r in alone} == {(None, 3), (3, 3)}


def test_near_copies_of_a_table_without_words(documents):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, None)]
    got = similarity_join.near_duplicate_groups(documents(rows)).collect()
    assert {(r.doc_id, r.n_shingles) for r in got} == {(1, 0), (2, 0), (3, 0), (None, 0)}
    assert similarity_join.drop_near_copies(documents(rows)).count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.range(0, 40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 99)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}
