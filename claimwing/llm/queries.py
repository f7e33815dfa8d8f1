"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwing.llm import recipe
from claimwing.llm.exact_dedup import find_exact_copies
from claimwing.llm.extraction.line_blocks import extract_main_text
from claimwing.llm.line_dedup import remove_cross_site_lines
from claimwing.llm.mixing.rates import MixTargets, plan_mix
from claimwing.llm.near_dedup.dedup import find_near_copies
from claimwing.llm.near_dedup.minhash import SimilaritySettings
from claimwing.llm.packing.best_fit import assign_chunks_to_sequences
from claimwing.llm.packing.pieces import tokenize_into_chunks
from claimwing.llm.pii.pseudonyms import pseudonymize
from claimwing.llm.quality import assess_quality
from claimwing.llm.sharding.shards import assign_shards
from claimwing.llm.tables import read_corpus_table


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, plus the sampling rate and copy count for the target domain mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = recipe.fit_domain_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    plan = plan_mix(docs, classifier, MixTargets(recipe.DOMAIN_WEIGHTS))
    posteriors = {
        f"p_{name}": F.coalesce(F.col("posteriors")[name], F.lit(0.0))
        for name in recipe.DOMAIN_WEIGHTS
    }
    return plan.withColumns(posteriors).select(
        "doc_id", "n_tokens", "domain", *posteriors, "rate", "n_copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return find_near_copies(
        _read_document_texts(spark, data_dir),
        SimilaritySettings(shingle_words=3, min_percent=85),
    ).drop("row_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts in the same shard.

    `law` names the balancing metric, bytes. Adding a shard would move every boundary, so `grown_shard` is null.
    """
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    shards = assign_shards(_read_document_texts(spark, data_dir), recipe.N_SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the replacement spans."""
    return pseudonymize(
        _read_document_texts(spark, data_dir), recipe.get_pseudonym_key(spark)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, and return each chunk's position and token id checksum."""
    chunks = tokenize_into_chunks(
        _read_document_texts(spark, data_dir), recipe.load_vocabulary()
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    cleaned_docs = remove_cross_site_lines(
        read_corpus_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned_docs.select("doc_id", "source", "text", "n_lines_removed")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are exact duplicates apart from whitespace."""
    return find_exact_copies(_read_document_texts(spark, data_dir)).drop("row_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality from its word statistics and compression ratios."""
    return assess_quality(_read_document_texts(spark, data_dir)).drop("text")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
