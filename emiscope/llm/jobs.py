"""One function per job on the stored document tables.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.
Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emiscope.llm import (collocations, decontamination, exact_dedup, html_text, language_id, packing, personal_data,
                          quality, repeated_passages, sharding, similarity_join, token_counts)
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import read_table, write_table

CONTEXT_TOKENS = 1024
SHARDS = [f"shard-{k:03d}" for k in range(256)]
HELD_OUT_FOLDS = 5
GOOD_SCORE = 0.3


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group, group size and survivor of every document."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    model = language_id.fit_language_model(docs.where(fold != 0))
    return (language_id.label_languages(docs, model)
            .select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, over 256 shards."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document against a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into sequences of binary lengths, ids given by their checksum."""
    packed = packing.pack_binary(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes found elsewhere too."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity of 0.75 or more."""
    return similarity_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that share a passage."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans told by form, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.strongest_phrases(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``; a fifth of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    statistics = write_table(quality.text_statistics(docs), fresh_output_dir(spark, "text_statistics"))
    fold = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality_model(statistics.where(fold != 0).join(labels, "doc_id"), quality.typical_shares(statistics))
    return quality.score_quality(statistics, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
