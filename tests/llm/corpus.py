"""Helpers for building small synthetic test corpora."""

import random

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Extra columns whose names collide with the operators' internal temporary columns.
COLLIDING_COLUMNS = (
    "_spare_0",
    "_key_hash",
    "count",
    "version",
    "shard",
    "lane",
    "draw",
    "own_0",
    "root",
    "label",
    "odd.name",
)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
    ]

    def make_word(word_id):
        return syllables[word_id % 72] + syllables[word_id // 72 % 72] * (word_id % 3)

    return " ".join(
        make_word(rng.randrange(vocab_size)) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def documents(spark, rows, ddl=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from the rows and add COLLIDING_COLUMNS, each set to its own name."""
    df = create_dataframe(spark, ddl, list(rows)).repartition(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def collect_records(df):
    """Collect the rows as dicts, asserting that COLLIDING_COLUMNS passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def collect_by_doc_id(df, column):
    return {row["doc_id"]: row[column] for row in collect_records(df)}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
