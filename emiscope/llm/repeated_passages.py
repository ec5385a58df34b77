"""Removal of passages that occur more than once, found by grouping equal windows.

Every byte of a text starts a window of ``window`` bytes. Windows that occur
again are repeated, and every byte they cover is removed. Groups are
refined in two steps, and a window is let go once it is alone:

1. The first key of a window is its lowest-hashed ``GRAM`` bytes. Neighbouring
   windows mostly share it, so one record stands for a run of about fifty. Runs equal as a whole are repeated; runs alone in their group are
   done.
2. For what is left, mostly the edges of repeated passages, the key is a hash
   of the whole window, one record per window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emiscope.llm.buckets import bucket_count, chunks, deal, exchange, gather, in_groups, packed_schema
from emiscope.llm.rolling_hash import RollingHash
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

WINDOW = 200
GRAM = 100
RECORDS_PER_SEND = 1_000_000
DOCS_PER_BATCH = 256

# Packed records. A settled one is known to be repeated already and only on its way to its text.
RUNS = {"digit": np.uint64, "content": np.uint64, "row": np.int64, "start": np.int32, "end": np.int32,
        "shared": np.bool_, "settled": np.bool_}
SUFFIXES = {"digit": np.uint64, "content": np.uint32, "row": np.int64, "start": np.int32,
            "shared": np.bool_, "settled": np.bool_}
# What a text learns about its windows first..last (both included).
FOUND = "row long, first int, last int, repeated boolean"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    to_right = np.minimum.accumulate(blocks, axis=1).ravel()
    to_left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_left[:len(values) - width + 1], to_right[width - 1:len(values)])


def window_runs(data: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same first digit at the same place.

    Returns digit, hash of all the bytes in the run's windows, first and last
    window start. In a periodic text the digit's bytes come again and again;
    a run ends where their first occurrence leaves the window, so that equal
    windows of one text are in different runs.
    """
    hashes = RollingHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    digit = sliding_minimum(grams, window - gram + 1)
    left = grams[:len(digit) - 1] == digit[:-1]
    first = np.flatnonzero(np.concatenate([[True], left | (digit[1:] != digit[:-1])]))
    last = np.concatenate([first[1:], [len(digit)]]) - 1
    return digit[first], hashes.of(first, last + window), first, last


def _send(records: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Pack a task's records by digit, one for each group of equal ones.

    The one sent is marked as shared; all members of its group are settled and
    go to buckets by their text. So a passage that a task meets in thousands
    of documents weighs on its digit's bucket once.
    """
    order, group = in_groups(records["digit"], records["content"])
    records = {name: values[order] for name, values in records.items()}
    many = np.bincount(group)[group] > 1
    first = np.concatenate([[True], group[1:] != group[:-1]])
    no = np.zeros(len(order), bool)
    sent = {name: values[first] for name, values in (records | {"shared": many, "settled": no}).items()}
    settled = {name: values[many] for name, values in (records | {"shared": many, "settled": ~no}).items()}
    bucket = np.concatenate([sent["digit"], settled["row"].view(np.uint64)]) % np.uint64(buckets)
    return deal(bucket.astype(np.int32),
                {name: np.concatenate([sent[name], settled[name]]) for name in sent})


def _send_all(found, kinds: dict, buckets: int):
    """Pack the records of an iterator of column tuples, RECORDS_PER_SEND or so at a time."""
    names = [name for name in kinds if name not in ("shared", "settled")]
    held, size = [], 0

    def packed():
        return _send({name: np.concatenate([np.asarray(part[k], kinds[name]) for part in held])
                      for k, name in enumerate(names)}, buckets)

    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size >= RECORDS_PER_SEND:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


def _joined(row, first, last) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges first..last of each row with neighbouring and overlapping ones made one."""
    order = np.lexsort((last, first, row))
    row, first, last = row[order], first[order], last[order]
    if not len(row):
        return row, first, last
    begins = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (first[1:] > last[:-1] + 1)]))
    return row[begins], first[begins], np.maximum.reduceat(last, begins)


def _found(row, first, last, repeated: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(row, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
         pa.array(np.full(len(row), repeated), pa.bool_())], names=["row", "first", "last", "repeated"])


def _sort_runs(texts: DataFrame, window: int, gram: int, buckets: int) -> DataFrame:
    """First pass: runs of windows that are repeated, and runs that share a digit with another one."""
    def runs(batches):
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                if len(data) >= window:
                    digit, content, first, last = window_runs(data, window, gram)
                    yield digit, content, np.full(len(first), row), first, last

    def sort(batches):
        got = gather(batches, RUNS)
        done = got.pop("settled")
        yield _found(*_joined(*(got[c][done] for c in ("row", "start", "end"))), True)
        got = {name: values[~done] for name, values in got.items()}
        order, group = in_groups(got["digit"], got["content"])
        if not len(order):
            return
        got = {name: values[order] for name, values in got.items()}
        shared = (np.bincount(group) > 1) | (np.bincount(group, got["shared"]) > 0)
        again = shared[group]
        yield _found(*_joined(*(got[c][again] for c in ("row", "start", "end"))), True)
        # a digit with several contents stays in the sort, with one run of each
        one = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        _, of_digit, contents = np.unique(got["digit"][one], return_inverse=True, return_counts=True)
        one = one[contents[of_digit] > 1]
        yield _found(got["row"][one], got["start"][one], got["end"][one], False)

    packed = texts.mapInArrow(lambda batches: _send_all(runs(batches), RUNS, buckets), packed_schema(RUNS))
    return exchange(packed, buckets).mapInArrow(sort, FOUND)


def _sort_suffixes(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Last pass over texts with the column ``open`` (runs still in the sort): the repeated windows."""
    def suffixes(batches):
        for batch in batches:
            for row, text, still in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("open")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in still.as_py()])
                yield (RollingHash(data).of(at, at + window),
                       RollingHash(data, 1).of(at, at + window) >> np.uint64(32), np.full(len(at), row), at)

    def sort(batches):
        got = gather(batches, SUFFIXES)
        order, group = in_groups(got["digit"], got["content"], got["settled"])
        if not len(order):
            return
        got = {name: values[order] for name, values in got.items()}
        again = ((np.bincount(group) > 1) | (np.bincount(group, got["shared"]) > 0))[group]
        yield _found(*_joined(got["row"][again], got["start"][again], got["start"][again]), True)

    packed = texts.mapInArrow(lambda batches: _send_all(suffixes(batches), SUFFIXES, buckets),
                              packed_schema(SUFFIXES))
    return exchange(packed, buckets).mapInArrow(sort, FOUND)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Cut from every text the bytes covered by a ``window``-byte string that starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are compared as UTF-8 bytes, a null text as an empty one. The other place
    may be in the same text, also overlapping; matches never span two texts.
    All copies are cut, the first one included. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the removed byte ranges, end exclusive)
    and ``kept`` (the remaining bytes; a cut can fall inside a character).
    Rows repeating id and text count as copies of each other.
    """
    spark = docs.sparkSession
    buckets = bucket_count(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    texts = docs.select(F.xxhash64(docs["doc_id"], text).alias("row"), docs["doc_id"], text.alias("text"))

    runs = write_table(_sort_runs(texts.select("row", "text"), window, gram, buckets),
                       fresh_output_dir(spark, "passage_runs"))
    ranges = F.collect_list(F.struct("first", "last"))
    still_open = runs.where("NOT repeated").groupBy("row").agg(ranges.alias("open"))
    # all columns of texts, so that both joins share one exchange of the texts
    edges = _sort_suffixes(texts.join(still_open, "row").select(*texts.columns, "open"), window, buckets)
    repeated = (runs.where("repeated").unionByName(edges)
                .groupBy("row").agg(ranges.alias("repeated")))

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                         T.StructField("end", T.IntegerType())]))),
        T.StructField("kept", T.BinaryType())])
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches):
        for part in chunks(batches, DOCS_PER_BATCH):
            sizes, spans, kept = [], [], []
            for text, found in zip(part.column("text"), part.column("repeated")):
                data = text.as_py().encode()
                removed, rest, at = [], [], 0
                for r in sorted(found.as_py() or [], key=lambda r: r["first"]):
                    start, end = r["first"], r["last"] + window
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(end, removed[-1]["end"])
                    else:
                        removed.append({"start": start, "end": end})
                for r in removed:
                    rest.append(data[at:r["start"]])
                    at = r["end"]
                sizes.append(len(data)), spans.append(removed), kept.append(b"".join([*rest, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span_type),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(repeated, "row", "left").select("doc_id", "text", "repeated").mapInArrow(cut, schema))
