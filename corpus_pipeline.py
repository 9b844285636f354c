"""From raw documents to packed training sequences: each stage reads what the one before it wrote.

Null and empty texts fail the quality rules and go no further, so do texts of fewer than 50 words. Of repeated
rows one stays. Null languages and sources are branches of the mix like others. Empty tables give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.exact_dedup import exact_duplicates
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.queries import MIX_SEED, MIX_WEIGHTS, mix_levels, vocabulary_path
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table

# Share of the clean corpus's words that the mix keeps; no document is used twice.
MIX_SHARE = 0.9


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return judge_quality(docs, trusted).where("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical text: the one with the smallest id."""
    return exact_duplicates(docs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that links by sharing at least 80 percent of 5-word shingles: the one with the smallest id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources near their target weights."""
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS, total_share=MIX_SHARE, max_epochs=1, seed=MIX_SEED).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mix to weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
