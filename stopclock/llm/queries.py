"""Queries that run the corpus operators with production settings, given a session and a directory of Parquet tables."""

import os
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.functions.sql import named_columns
from stopclock.llm.decontamination import with_benchmark_matches
from stopclock.llm.mixing import Schedules, with_training_positions
from stopclock.llm.quality import fit_quality_model, with_quality_scores
from stopclock.llm.rule_ensemble import RuleEnsemble
from stopclock.llm.secret_scan import DETECTORS, with_secrets
from stopclock.llm.simhash import near_duplicate_groups
from stopclock.llm.substrings import remove_repeated_spans
from stopclock.llm.texts import clean_text
from stopclock.llm.token_counts import with_token_counts
from stopclock.llm.url_filter import ALLOW, BLOCK, with_url_verdicts

URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)

# Weights over the course of training, averaging 5, 2 and 1: decreasing, peaking midway and increasing.
SOURCE_SCHEDULES = ((7.0, 3.0), (1.0, 3.0, 1.0), (0.25, 1.75))

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# Whitespace other than a single space. Java regexes run faster with a leading character class than with an alternation.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def rotating_schedules(sources: list[str | None]) -> Schedules:
    """Assign SOURCE_SCHEDULES to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_SCHEDULES)))


def train_quality_model(docs: DataFrame, input_dir: str) -> RuleEnsemble:
    """Train a quality model on `docs` using the labels in `input_dir`, excluding the 20% holdout set."""
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, input_dir, "labels").filter(
            f"NOT ({IS_HELD_OUT})"
        ),
    )


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, along with the matching benchmark items and their locations."""
    matched = with_benchmark_matches(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return matched.select(
        "doc_id",
        "contaminated",
        *named_columns(n_items="bigint(size(matches))"),
        "matches",
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words removed from each document as duplicate spans, and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, input_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace(clean_text(), _IRREGULAR_WHITESPACE, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate URL_RULES for each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    verdicts = with_url_verdicts(read_table(spark, input_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, and the spans of all secrets, encoded or not."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda match: F.concat_ws(":", match.kind, match.start, match.end),
            ),
            ",",
        )

    scanned = with_secrets(read_table(spark, input_dir, "documents"))
    return scanned.withColumn(
        "plain", F.filter("secrets", lambda match: F.size(match.encodings) == 0)
    ).select(
        "doc_id",
        *named_columns(
            **{
                f"n_{kind}": f"bigint(size(filter(plain, one -> one.kind = '{kind}')))"
                for kind in DETECTORS
            }
        ),
        F.sha2(format_spans(F.col("plain")), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    planned = with_training_positions(
        read_table(spark, input_dir, "documents"), rotating_schedules
    )
    report = planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        *named_columns(position="get(positions, 0)"),
    )
    return report.orderBy(F.asc_nulls_last("position"), "doc_id")


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses the TOKENIZER_DIR tokenizer."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = with_token_counts(
        read_table(spark, input_dir, "documents"), tokenizer_path
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *named_columns(over_limit=f"n_tokens > {CONTEXT_TOKENS}"),
    )


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    docs = read_table(spark, input_dir, "documents")
    scored = with_quality_scores(docs, train_quality_model(docs, input_dir))
    return scored.select(
        "doc_id", *named_columns(held_out=IS_HELD_OUT), "score", "predicted"
    )


def simhash_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.select(
        "doc_id",
        *named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )
