"""Queries that run each operator on the tables in a data directory, returning checksums in place of large outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from aidloom.llm.decontamination import find_leaks
from aidloom.llm.documents import TEXT_BYTES
from aidloom.llm.exact_dedup import group_exact_duplicates, normalize_content
from aidloom.llm.language import identify_languages, train_language_network
from aidloom.llm.licenses import scan_licenses
from aidloom.llm.near_dedup import SimilarityConfig, group_near_duplicates
from aidloom.llm.packing import pack_documents
from aidloom.llm.quality import QualityNetwork, score_quality, train_quality_network
from aidloom.llm.sharding import shuffle_into_shards
from aidloom.llm.substring_dedup import remove_duplicate_substrings
from aidloom.llm.token_files import read_token_files, write_token_files
from aidloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    classify_urls,
    write_url_rules,
)
from aidloom.operators.grouping import summarise
from aidloom.runtime.scratch import new_scratch_path
from aidloom.runtime.sizing import create_local_df
from aidloom.sources.tables import read_table

# Holdout split: one third of the documents is excluded from training and used to measure accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"

# Allow and block rules, keyed by domain and path prefix.
PAGE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents uniformly into 24 shards balanced by row count, and return each one's shard and slot."""
    return shuffle_into_shards(_read_texts(spark, data_dir), shards=24).selectExpr(
        "doc_id",
        f"length({TEXT_BYTES}) + 8L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files with end token id 0, then read them back and checksum the token ids."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(_read_texts(spark, data_dir), output_dir, end_id=0)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the holdout split."""
    model = train_language_network(
        read_table(spark, data_dir, "documents").where(f"NOT {IS_HELD_OUT}")
    )
    predictions_df = identify_languages(_read_texts(spark, data_dir), model)
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document removal counts and a hash of the remaining text."""
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), width=100
    ).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_network(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality classifier on the labeled documents outside the holdout split."""
    train_labels_df = read_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    return train_quality_network(_read_texts(spark, data_dir), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), quality_network(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any licenses each document names or quotes, with the highest containment score and the evidence."""
    docs_df = _read_texts(spark, data_dir)
    licenses_expr = "array_join(sort_array(collect_list(license)), ', ')"
    evidence_expr = (
        "array_join(sort_array(collect_list(struct(license, evidence))).evidence, ', ')"
    )
    matches_df = summarise(
        scan_licenses(docs_df),
        ["doc_id"],
        licenses=licenses_expr,
        containment="max(containment)",
        evidence=evidence_expr,
    )
    matches_df = matches_df.withColumnRenamed("doc_id", "found_in")
    return docs_df.join(matches_df, expr("doc_id <=> found_in"), "left").selectExpr(
        "doc_id",
        "licenses IS NOT NULL AS has_license",
        "licenses",
        "containment",
        "evidence",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences with little padding, using end token id 1."""
    return pack_documents(
        _read_texts(spark, data_dir), end_id=1, window=2048, max_slack=0.01
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the one to keep in each group."""
    text_hash_col = sha2(normalize_content(col("text")), 256).alias("text_sha256")
    return group_exact_duplicates(_read_texts(spark, data_dir), carry=[text_hash_col])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items, with the matched items and the minimum word edit distance."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ', ') AS items",
        "array_min(leaks.edits) AS least_edits",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's raw URL by the longest matching rule in `PAGE_RULES`. Unmatched pages are allowed."""
    rules = write_url_rules(
        create_local_df(spark, PAGE_RULES.items(), RULES_SCHEMA),
        new_scratch_path(spark, "rules"),
    )
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
