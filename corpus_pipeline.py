"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last return a subset of their input rows with the same columns,
regardless of column names. Every stage processes the full text, treats null text as empty, and returns no rows for
empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidloom.llm.decontamination import drop_contaminated
from aidloom.llm.exact_dedup import drop_exact_duplicates
from aidloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from aidloom.llm.packing import pack_documents
from aidloom.llm.quality import drop_low_quality
from aidloom.llm.queries import quality_network
from aidloom.runtime.files import exists
from aidloom.runtime.scratch import remove_scratch, stage, workspace
from aidloom.runtime.session import build_session
from aidloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.5 on a quality classifier trained on the labelled documents in ``sf_dir``.

    Filtering ignores IDs, and duplicate rows are kept or dropped together. All rows are kept unless the labels include
    both classes.
    """
    return drop_low_quality(docs, quality_network(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences, and keep the row with the smallest ID (nulls last).

    Fully identical rows are also reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold.

    Rows with the same ID are kept or dropped together. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 15% of its words edited.

    Matching ignores IDs, and duplicate rows are kept or dropped together. All rows are kept if the benchmark is empty.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per chunk, with its token IDs and their checksum.

    Each document ends with token ID 1. Duplicate rows and rows with a null ID are packed like any other, and ties in
    length are broken by document ID.
    """
    return pack_documents(docs, end_id=1, window=2048, max_slack=0.01).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is staged as Parquet and freed once the next one is written."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for _, apply_filter in filter_stages:
            previous_docs, docs = docs, scratch.stage(apply_filter(spark, docs, sf_dir))
            scratch.free(previous_docs)
        return stage(last_stage(spark, docs, sf_dir), last_name)


def run_and_write(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the packed chunks as Parquet. Fail fast if ``output_dir`` already exists."""
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    run(spark, input_dir).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Build a Spark session and call `run_and_write`. This is the ``spark-submit`` entry point."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "source", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run_and_write(spark, args.source, args.target)
    finally:
        remove_scratch(spark)


if __name__ == "__main__":
    main()
