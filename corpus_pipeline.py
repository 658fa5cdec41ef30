"""Prepare a training corpus: quality filtering, near-deduplication, decontamination, secret redaction, source mixing.

Every stage takes a SparkSession, the previous stage's output, and the directory containing `labels` and `benchmark`.
All but the last preserve their input columns, including any extra ones. Null and empty texts are treated as having
no words, duplicate rows are deduplicated in the second stage, and empty input produces empty output.

When run as a script, it checkpoints each stage's table and row counts to an output folder and resumes from there.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.errors import StopclockError
from stopclock.llm.decontamination import decontaminate
from stopclock.llm.frames import checkpoint_and_free_shuffle, unused_column_name
from stopclock.llm.mixing import training_order, with_training_positions
from stopclock.llm.quality import filter_by_quality_score
from stopclock.llm.queries import train_quality_model, read_table, rotating_schedules
from stopclock.llm.resumable import run_stages
from stopclock.llm.secret_scan import redact_secrets
from stopclock.llm.simhash import drop_near_duplicates
from stopclock.session import build_session

SIDE_TABLES = ("labels", "benchmark")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop the documents it rejects."""
    return filter_by_quality_score(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and recompute `n_chars` for the rows that changed."""
    original_col = unused_column_name(docs)
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, sorted by training position."""
    return training_order(
        with_training_positions(docs, rotating_schedules).drop(
            "source_size", "target", "taken"
        )
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run or resume the pipeline, print each stage's row counts and output path, and return the exit status."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--raw",
        required=True,
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder that keeps each stage's table and row counts",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    try:
        results = run_stages(
            build_session(), PIPELINE_STAGES, options.raw, options.output, SIDE_TABLES
        )
    except StopclockError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    for result in results:
        print(
            f"{result.stage}: {result.rows_in:,} rows in, {result.rows_out:,} out, stored in {result.table}"
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
