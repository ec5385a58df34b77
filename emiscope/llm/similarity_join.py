"""Groups of near-duplicate documents by an exact join on shared word sequences.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches a threshold t. A partner of a document with n
shingles shares at least t*n of them (a T-occurrence search: find documents on
T or more of the n inverted lists). The search runs in three steps:

1. Documents that cannot have a partner leave: fewer than t*n of their
   shingles occur in any other document.
2. The rest is split into clusters that no link can cross. Only a document's
   n - t*n + 1 first shingles in one common order need to be looked at, since
   partners always meet in one of them. The order goes from rare to frequent,
   by counts among these documents, so that unlike documents seldom meet.
3. Inside a cluster each document is looked up with DivideSkip: its short
   inverted lists are merged and counted, and only documents with enough hits
   there are probed by binary search in the long lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.llm.buckets import bucket_count, deal, exchange, gather, packed_schema
from emiscope.llm.components import connected_components
from emiscope.llm.rolling_hash import RollingHash
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

WORDS = 5
PERCENT = 75
SHINGLES_PER_SEND = 1_000_000
# Shingles a search task holds at most; larger clusters are compared block by block.
BLOCK_SHINGLES = 4_000_000
# Times a large cluster is dealt to random blocks before what is left is compared pair by pair of blocks.
DEALS = 2
# Share of the required hits that may come from the long lists.
LONG_SHARE = 0.5


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    A-Z are lower-cased and words are separated by ASCII white space. A text of
    fewer words has one shingle, the whole; one without words has none.
    """
    data = np.frombuffer(b" ".join((text or "").encode().lower().split()), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(data == 32)
    run = min(words, len(spaces) + 1) - 1
    first = np.concatenate([[0], spaces + 1])
    last = np.concatenate([spaces, [len(data)]])
    return np.unique(RollingHash(data).of(first[:len(first) - run], last[run:]))


def required(n, percent: int):
    """Shingles a document of ``n`` shares with any partner at least."""
    return -(-n * percent // 100)


COUNTED = {"code": np.uint32, "row": np.int64, "many": np.int32, "own_row": np.int64, "own_balance": np.int64,
           "own_size": np.int32}
SUMS = {"row": np.int64, "balance": np.int64, "size": np.int32}
# Records with a size tell a document's own; the others name one of its shingles.
HELD = {"id": np.int64, "code": np.uint32, "size": np.int32}
SHARED = {**HELD, "bucket_of": np.int32, "many": np.int32}


def _count_repeated(texts: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Rows (row, balance, size).

    The balance of a document is the number of its shingles found in other
    documents less the number required for a partner.
    """
    def send(rows: list[int], sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        rows = np.array(rows, np.int64)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        # texts without words may leave no shingle at all
        new = np.flatnonzero(np.concatenate([[True], shingles[order][1:] != shingles[order][:-1]])[:len(order)])
        many = np.diff(np.concatenate([new, [len(order)]]))
        # shingles that several documents of this task hold are settled here and sent once
        balance = np.bincount(owner[order], np.repeat(many > 1, many), len(sets)) - required(sizes, percent)
        sent = shingles[order][new]
        bucket = np.concatenate([sent % np.uint64(buckets), rows.view(np.uint64) % np.uint64(buckets)])
        # one bucket holds few enough shingles for their upper 32 bits to tell them apart;
        # a rare mix-up only keeps a document in the search that has no partner
        parts = {"code": (sent >> np.uint64(32)).astype(np.uint32), "row": rows[owner[order][new]],
                 "many": many.astype(np.int32)}
        own = {"own_row": rows, "own_balance": balance.astype(np.int64), "own_size": sizes.astype(np.int32)}
        first = deal(bucket[:len(sent)].astype(np.int32), parts)
        second = deal(bucket[len(sent):].astype(np.int32), own)
        empty = lambda batch: pa.array([b""] * batch.num_rows, pa.binary())
        for batch in (first, second):
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) if name in batch.schema.names else empty(batch) for name in ("bucket", *COUNTED)],
                names=["bucket", *COUNTED])

    def read(batches):
        rows, sets, held = [], [], 0
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                rows.append(row)
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held >= SHINGLES_PER_SEND:
                    yield from send(rows, sets)
                    rows, sets, held = [], [], 0
        if rows:
            yield from send(rows, sets)

    def count(batches):
        got = gather(batches, COUNTED)
        codes, group = np.unique(got["code"], return_inverse=True)
        held = np.bincount(group, got["many"], len(codes)).astype(np.int64)
        # those sent for several documents are counted already
        lone = (held[group] > 1) & (got["many"] == 1)
        rows, found = np.unique(got["row"][lone], return_counts=True)
        found = {"row": np.concatenate([rows, got["own_row"]]),
                 "balance": np.concatenate([found, got["own_balance"]]).astype(np.int64),
                 "size": np.concatenate([np.zeros(len(rows)), got["own_size"]]).astype(np.int32)}
        yield deal((found["row"].view(np.uint64) % np.uint64(buckets)).astype(np.int32), found)

    def add_up(batches):
        got = gather(batches, SUMS)
        rows, own = np.unique(got["row"], return_inverse=True)
        sizes = np.zeros(len(rows), np.int32)
        np.maximum.at(sizes, own, got["size"])
        balance = np.bincount(own, got["balance"], len(rows)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(balance), pa.array(sizes)],
                                         names=["row", "balance", "size"])

    packed = exchange(texts.mapInArrow(read, packed_schema(COUNTED)), buckets)
    sums = exchange(packed.mapInArrow(count, packed_schema(SUMS)), buckets)
    return sums.mapInArrow(add_up, "row long, balance long, size int")


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            found = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], names=["row", "id", "size", "shingles"])

    return texts.select("row", "id", "text").mapInArrow(sets, "row long, id long, size long, shingles binary")


def _first_shingles(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(id, shingle) of each document's first shingles, rarest first; partners share one of them.

    Shingles of one document alone come first in the order and are left out.
    Documents with too few others to have a partner have no rows.
    """
    def bucket_of(numbers: np.ndarray) -> np.ndarray:
        return (numbers.view(np.uint64) % np.uint64(buckets)).astype(np.int32)

    def send(ids: list[int], shingles: list[np.ndarray]) -> pa.RecordBatch:
        ids, sizes, shingles = np.array(ids, np.int64), np.array([len(s) for s in shingles]), np.concatenate(shingles)
        return deal(np.concatenate([bucket_of(shingles), bucket_of(ids)]), {
            "id": np.concatenate([np.repeat(ids, sizes), ids]),
            "code": np.concatenate([shingles >> np.uint64(32), np.zeros(len(ids), np.uint64)]).astype(np.uint32),
            "size": np.concatenate([np.zeros(len(shingles)), sizes]).astype(np.int32)})

    def read(batches):
        ids, shingles, held = [], [], 0
        for batch in batches:
            for id, data in zip(batch.column("id").to_pylist(), batch.column("shingles")):
                ids.append(id)
                shingles.append(np.frombuffer(data.as_py(), np.uint64))
                held += len(shingles[-1])
                if held >= SHINGLES_PER_SEND:
                    yield send(ids, shingles)
                    ids, shingles, held = [], [], 0
        if ids:
            yield send(ids, shingles)

    def count(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        got = gather(batches, HELD)
        own = got["size"] > 0
        _, group, held = np.unique(got["code"][~own], return_inverse=True, return_counts=True)
        many = np.zeros(len(own), np.int32)
        many[~own] = held[group]
        kept = own | (many > 1)
        found = {name: values[kept] for name, values in got.items()} | {
            # a bucket's number and the upper half of a shingle name it
            "bucket_of": np.full(kept.sum(), batches[0].column("bucket")[0].as_py(), np.int32), "many": many[kept]}
        yield deal(bucket_of(found["id"]), found)

    def first(batches):
        got = gather(batches, SHARED)
        own = got["size"] > 0
        ids, sizes = got["id"][own], got["size"][own].astype(np.int64)
        order = np.argsort(ids)
        ids, sizes = ids[order], sizes[order]
        shingle = got["code"][~own].astype(np.int64) * buckets + got["bucket_of"][~own]
        order = np.lexsort((shingle, got["many"][~own], got["id"][~own]))
        shingle, holder = shingle[order], np.searchsorted(ids, got["id"][~own][order])
        shared = np.bincount(holder, minlength=len(ids))
        place = np.arange(len(holder)) - np.repeat(np.cumsum(shared) - shared, shared)
        near = place <= (shared - required(sizes, percent))[holder]
        yield pa.RecordBatch.from_arrays([pa.array(ids[holder[near]]), pa.array(shingle[near])], names=["id", "shingle"])

    held = exchange(sets.select("id", "shingles").mapInArrow(read, packed_schema(HELD)), buckets)
    shared = exchange(held.mapInArrow(count, packed_schema(SHARED)), buckets)
    return shared.mapInArrow(first, "id long, shingle long")


def _clusters(lists: DataFrame) -> DataFrame:
    """(node, component) of documents that may have partners; partners share a component."""
    heads = lists.groupBy("shingle").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b != most")
    return connected_components(lists.join(heads, "shingle").select(F.col("id").alias("a"), "b"))


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all documents connected by similarity: each with the first of its group.

    Every document looks for partners among those of its size or smaller. Ones
    already in its group are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    n = len(ids)
    _, rank, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    shared = df[rank] > 1
    # inverted lists, one after the other, each sorted by document
    postings = np.sort(rank[shared] * n + owner[shared])
    group = np.arange(n)
    members = {i: [i] for i in range(n)}
    for doc in range(1, n):
        need = required(int(sizes[doc]), percent)
        smallest = int(np.searchsorted(sizes, need))
        own = rank[bounds[doc]:bounds[doc + 1]]
        own = own[df[own] > 1]
        if smallest >= doc or len(own) < need:
            continue
        start = np.searchsorted(postings, own * n + smallest)
        length = np.searchsorted(postings, own * n + doc) - start
        own, start, length = own[length > 0], start[length > 0], length[length > 0]
        if len(own) < need:
            continue
        by_length = np.argsort(length, kind="stable")
        long_lists = int((need - 1) * LONG_SHARE)
        short = by_length[:len(own) - long_lists]
        ends = np.cumsum(length[short])
        at = np.arange(ends[-1]) + np.repeat(start[short] - ends + length[short], length[short])
        hits = np.bincount(postings[at] % n - smallest)
        found = np.flatnonzero(hits >= need - long_lists)
        hits, found = hits[found], found + smallest
        other = group[found] != group[doc]
        hits, found = hits[other], found[other]
        if len(found) and long_lists:
            probe = (own[by_length[len(own) - long_lists:], None] * n + found).ravel()
            place = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
            hits = hits + (postings[place] == probe).reshape(long_lists, -1).sum(axis=0)
        alike = 100 * hits >= percent * (sizes[doc] + sizes[found] - hits)
        for k in np.unique(group[found[alike]]):
            small, large = sorted((int(k), int(group[doc])), key=lambda g: len(members[g]))
            group[members[small]] = large
            members[large] += members.pop(small)
    a, b = [], []
    for group_members in members.values():
        if len(group_members) > 1:
            own = np.sort(ids[group_members])
            a.append(own[1:])
            b.append(np.full(len(own) - 1, own[0]))
    none = [np.empty(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def _in_blocks(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """The documents of each cluster with the number of ``blocks`` it needs; a pair of blocks fits one search."""
    members = sets.select("id", "size").join(clusters, F.col("id") == F.col("node"))
    blocks = members.groupBy("component").agg(
        F.when(F.sum("size") <= BLOCK_SHINGLES, 1).otherwise(F.ceil(2 * F.sum("size") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    return write_table(members.join(blocks, "component").select("id", "component", "blocks"),
                       fresh_output_dir(sets.sparkSession, "cluster_blocks"))


def _links(ids: list[int], shingles: pa.ChunkedArray | list, percent: int) -> pa.Table:
    a, b = linked_pairs(np.array(ids, np.int64), [np.frombuffer(s.as_py(), np.uint64) for s in shingles], percent)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _search_whole(sets: DataFrame, members: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) within the clusters of one block; a task takes many small clusters at once."""
    dealt = sets.join(members.where("blocks = 1"), "id").select(
        "id", "shingles", F.pmod(F.xxhash64("component"), F.lit(buckets)).cast("int").alias("bucket"))

    def search(batches):
        ids, shingles = [], []
        for batch in batches:
            ids += batch.column("id").to_pylist()
            shingles += batch.column("shingles")
        if ids:
            yield from _links(ids, shingles, percent).to_batches()

    return exchange(dealt, buckets).mapInArrow(search, "a long, b long")


def _search_blocks(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each block, named by the columns of ``blocks`` besides id; a task holds one at a time."""
    def search(block: pa.Table) -> pa.Table:
        return _links(block.column("id").to_pylist(), block.column("shingles"), percent)

    names = [name for name in blocks.columns if name != "id"]
    # blocks can hold many rows a document: they are never sent whole to every task
    return (sets.select("id", "shingles").join(blocks.hint("merge"), "id").groupBy(*names)
            .applyInArrow(search, "a long, b long"))


def _unsettled(lists: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): documents of large clusters that may have a partner outside their group, each with one such."""
    grouped = (lists.join(members.where("blocks > 1"), "id").join(groups, F.col("id") == F.col("node"), "left")
               .select("id", "shingle", F.coalesce(groups["component"], "id").alias("group")))
    mixed = (grouped.groupBy("shingle").agg(F.min("id").alias("b"), F.min("group").alias("low"),
                                            F.max("group").alias("high")).where("low != high").select("shingle", "b"))
    return grouped.join(mixed, "shingle").select(F.col("id").alias("a"), "b")


def _search(sets: DataFrame, clusters: DataFrame, lists: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each cluster.

    A cluster too large for one task is first dealt to random blocks, anew in
    each of ``DEALS`` deals. That joins a large group of near copies while
    sending each set a few times only. Documents can then lack a link only to
    another group with which they share one of their first shingles; these
    alone are clustered again and compared block by block.
    """
    spark = sets.sparkSession
    members = _in_blocks(sets, clusters)
    links = _search_whole(sets, members, percent, buckets)
    if members.where("blocks > 1").isEmpty():
        return links
    deals = members.where("blocks > 1").select(
        "id", "component", F.explode(F.sequence(F.lit(1), F.lit(DEALS))).alias("deal"), "blocks").select(
        "id", "component", "deal", F.pmod(F.xxhash64("id", "deal"), F.col("blocks")).alias("block"))
    dealt = write_table(_search_blocks(sets, deals, percent), fresh_output_dir(spark, "block_links"))
    left = _in_blocks(sets, connected_components(_unsettled(lists, members, connected_components(dealt))))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = (left.where("blocks > 1").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own != other")
             .select("id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return (links.union(dealt).union(_search_whole(sets, left, percent, buckets))
            .union(_search_blocks(sets, pairs, percent)))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (row, doc_id, id, n_shingles, component_id); ``row`` names an id and text."""
    spark = docs.sparkSession
    buckets = bucket_count(docs)
    stand_in = F.xxhash64("text").bitwiseAND(F.lit(2 ** 61 - 1)) + F.lit(2 ** 62)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("id"), "text")

    counted = write_table(_count_repeated(texts.select("row", "text"), words, percent, buckets),
                          fresh_output_dir(spark, "shingle_counts"))
    sizes = counted.select("row", F.col("size").cast("long").alias("n_shingles"), "balance")
    hopeful = sizes.where("balance >= 0 AND n_shingles > 0").select("row")
    sets = write_table(_shingle_sets(texts.join(hopeful, "row", "left_semi"), words),
                       fresh_output_dir(spark, "shingle_sets"))

    # documents with the same set stand together from here on, one of their rows for all
    sets = sets.withColumn("same", F.sha2("shingles", 256))
    distinct = write_table(sets.groupBy("same").agg(F.min("row").alias("id"), F.any_value("size").alias("size"),
                                                    F.any_value("shingles").alias("shingles")),
                           fresh_output_dir(spark, "distinct_sets"))
    lists = write_table(_first_shingles(distinct, percent, buckets), fresh_output_dir(spark, "first_shingles"))
    groups = connected_components(_search(distinct, _clusters(lists), lists, percent, buckets))

    members = (sets.select("row", "id", "same").join(distinct.select("same", F.col("id").alias("first")), "same")
               .join(groups, F.col("first") == F.col("node"), "left")
               .select("row", "id", F.coalesce("component", "first").alias("component")))
    smallest = members.groupBy("component").agg(F.min("id").alias("smallest"))
    named = members.join(smallest, "component").groupBy("row").agg(F.min("smallest").alias("smallest"))
    return (texts.select("row", "doc_id", "id").join(sizes.select("row", "n_shingles"), "row")
            .join(named, "row", "left")
            .select("row", "doc_id", "id", "n_shingles", F.coalesce("smallest", "id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with the group of documents it is connected to by similarity.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Documents are linked when 100 * shared shingles >= ``percent`` *
    all their shingles; groups are what links connect, directly or through
    others. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id of the group. Null texts and texts
    without words have 0 shingles and are linked with nothing. A null doc_id
    counts as a number above all ids, made from the text.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, all columns kept.

    Rows repeating both id and text count as one document and stay or go together.
    """
    others = _grouped(docs, words, percent).where("id != component_id").select(F.col("row").alias("_row")).distinct()
    return docs.join(others, F.xxhash64(docs["doc_id"], docs["text"]) == others["_row"], "left_anti")
