"""Exact de-duplication of documents with bounded work per key.

Texts are equal when they match after every run of ASCII white space becomes
one space. Copies are combined in three steps: each task merges the copies it
reads, the survivors of groups of tasks meet under a salted key, and the salt
winners are combined once more. Every step groups by the digest and by the
full text, so a digest shared by different texts merges nothing, and a text
held by a third of all rows reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32
# Runs that differ from a single space; a lone space stays as it is.
SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def text_digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _keyed(docs: DataFrame, digest) -> DataFrame:
    content = normalized(docs["text"])
    return (docs.select(docs["doc_id"].alias("id"), content.alias("content"))
            .withColumn("digest", digest(F.col("content"))))


def _lookup_key() -> list[Column]:
    """What stands for a text once it need not be compared any more."""
    return [F.col("digest"), F.xxhash64("content").alias("check"), F.length("content").alias("chars")]


def copy_groups(docs: DataFrame, digest=text_digest, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, check, chars, keep_id, group_size."""
    salted = (_keyed(docs, digest)
              .withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy("digest", "content")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .select(*_lookup_key(), "keep_id", "group_size"))


def mark_copies(docs: DataFrame, digest=text_digest, salts: int = SALTS) -> DataFrame:
    """Every document with the copy group it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` (hex digest of
    the normalised text). Of rows repeating both id and text one is kept. A
    null text is an empty one; null ids lose against any other id.
    """
    key = ["digest", "check", "chars"]
    rows = (_keyed(docs, digest).select("id", *_lookup_key())
            .groupBy("id", *key).agg(F.count(F.lit(1)).alias("repeats")))
    groups = copy_groups(docs, digest, salts)
    return (rows.join(groups, key)
            .select("id", "digest", "keep_id", "group_size",
                    F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("copy"))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, digest=text_digest, salts: int = SALTS) -> DataFrame:
    """The documents without exact copies, all columns kept.

    Of equal texts the row with the smallest doc_id stays, exactly one even if
    rows repeat. The whole row travels with its text through the combining
    steps, so no join is needed afterwards.
    """
    names = docs.columns
    text = names.index("text")
    content = normalized(docs["text"])
    # the text itself is left out of the row where the grouping key holds it already
    fields = [F.when(docs["text"] != content, docs["text"]).alias(f"c{i}") if i == text
              else docs[name].alias(f"c{i}") for i, name in enumerate(names)]
    rows = docs.select(content.alias("content"),
                       F.struct(docs["doc_id"].isNull(), docs["doc_id"], docs["text"].isNull()).alias("rank"),
                       F.struct(*fields).alias("row"))
    salted = (rows.withColumn("digest", digest(F.col("content")))
              .withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "salt")
              .agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank")))
    winners = (salted.groupBy("digest", "content")
               .agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank")))
    was_null = F.col("rank")["col3"]
    back = F.when(~was_null, F.coalesce(F.col("row")[f"c{text}"], F.col("content")))
    return winners.select(*[(back if i == text else F.col("row")[f"c{i}"]).alias(name)
                            for i, name in enumerate(names)])
