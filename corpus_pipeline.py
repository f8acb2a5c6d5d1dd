"""From raw documents to packed training sequences in four stages.

Each stage takes (spark, docs, table_dir) and returns the documents that go on,
with all their columns; the last one returns the sequences. ``run`` writes what a
stage returns to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import language_id, near_duplicates, packing, personal_data
from wellspring.session import ScratchTables, with_row_key

#: Share of the way from a random guess to certainty that the score of a text's language has to cover.
LEAST_CERTAINTY = 0.13


def identify_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: nulls, texts without letters, and those no language fits.

    Without a single labelled text there is nothing to learn from and only the
    former two go.
    """
    network = language_id.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, guess = language_id.language_of(F.col("text"), network), 1 / len(network.languages)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED)
                      & (found["score"] > guess + LEAST_CERTAINTY * (1 - guess) - 1e-6))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id, or the first row if ids are not unique.

    Documents without words belong to no group and stay, and so do different texts that share an id.
    """
    keyed, key = with_row_key(docs, "doc_id")
    groups = near_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    rejected = groups.where(~F.col("kept")).select(F.col("doc_id").alias("id"))
    return near_duplicates.without(keyed, key, rejected).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data in all texts by their kind in brackets; no document goes."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pack all documents into training sequences of the permitted lengths."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the training sequences.

    What a stage has written is removed once the next one has read it.
    """
    docs, before = spark.read.parquet(f"{table_dir}/documents.parquet"), None
    for name, stage in STAGES:
        tables = ScratchTables(spark)
        docs = tables.write(stage(spark, docs, table_dir), name)
        if before:
            before.remove()
        before = tables
    return docs
