"""The operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import exact_duplicates
from ledgerlake.llm.filter_audit import audit_filters
from ledgerlake.llm.html_extract import extract_main_text
from ledgerlake.llm.jaccard_join import jaccard_groups
from ledgerlake.llm.language_id import identify_language
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality_model import score_quality
from ledgerlake.llm.quality_rules import judge_quality
from ledgerlake.llm.ranked_search import rank_documents
from ledgerlake.llm.substring_dedup import drop_repeated_passages
from ledgerlake.sources.tables import read_table

# Relative weights of the mix; branches that are not listed weigh 1.
MIX_WEIGHTS = {"domain": {"d0": 2.0, "d1": 1.0, "d2": 1.0, "d3": 0.5}, "lang": {"en": 3.0}}
MIX_SEED = 2024


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_levels() -> dict[str, Column]:
    """The source tree: sources are dealt into four domains by hash, then split by language."""
    domain = F.concat(F.lit("d"), F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(4)).cast("string"))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the id's decimal digits modulo ``divisor``: which rows are held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix as large as the corpus, with sources read up to four times, as drawn document ids."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, mix_levels(), MIX_WEIGHTS, total_share=1.0, max_epochs=4, seed=MIX_SEED,
                       carry=["doc_id"]).select("doc.doc_id", "domain", "lang", "source", "epoch", "tokens", "budget")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                           learn=id_remainder(5) != 0)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; documents labelled good are the trusted text."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    judged = judge_quality(read_table(spark, data_dir, "documents"), trusted, carry=["doc_id"])
    return judged.select("doc.doc_id", "*").drop("doc")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), carry=["page_id", "url"]).select(
        "doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    found = identify_language(read_table(spark, data_dir, "documents"), learn=id_remainder(4) != 2)
    return found.select("doc_id", (~F.col("learned_from")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; the newest (largest id) stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"), carry=["doc_id"], keep_largest=True)
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that also stand earlier in the corpus."""
    found = drop_repeated_passages(read_table(spark, data_dir, "documents"), width=20)
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see which items the corpus gives away."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common text filters remove per source, in every order of applying them."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
