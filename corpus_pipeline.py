"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame: the documents
it keeps, with the columns of ``documents``, or at the end the packed
sequences. Results are written as Parquet and read back between stages, so a
stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emiscope.llm.decontamination import drop_contaminated
from emiscope.llm.exact_dedup import drop_copies
from emiscope.llm.language_id import fit_language_model, keep_identified
from emiscope.llm.packing import pack_binary
from emiscope.llm.similarity_join import drop_near_copies
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import read_table, write_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the known languages; those are learned from the labelled ones."""
    return keep_identified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents holding passages of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of binary lengths."""
    return pack_binary(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("benchmark_passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on the stored ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_output_dir(spark, f"stage-{name}"))
    return docs
