import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopclock.llm import decontamination
from stopclock.llm.decontamination import decontaminate, with_benchmark_matches
from stopclock.llm.edit_distance import best_occurrence, substring_edit_distances
from stopclock.sources.scratch import make_scratch_folder, short_lived
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
    collect_records,
)
from tests.support import create_dataframe

ITEM_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark question.
QUESTION = "Which of the following rivers flows through the most capital cities?"


def reference_edit_distances(pattern, text, free_start=True):
    """Return the last row of the standard dynamic programming table for edit distance."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distances_match_reference(pattern, text):
    assert (
        list(substring_edit_distances(pattern, text))
        == reference_edit_distances(pattern, text)[1:]
    )
    if best := best_occurrence(pattern, text, len(pattern) - 1):
        assert best.edits == min(reference_edit_distances(pattern, text))
        assert (
            best.edits
            == reference_edit_distances(
                pattern, text[best.start : best.end], free_start=False
            )[-1]
        )


@pytest.mark.parametrize("shard_bytes", [2**20, 300])
def test_matches_equal_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    items = [rng.choices("abcdefgh", k=rng.randint(6, 30)) for _ in range(15)]

    def apply_random_edits(item):
        words = list(item)
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "axy", k=rng.randint(0, 1)
            )
        return words

    texts = [
        sum(
            (
                apply_random_edits(item)
                for item in rng.choices(items, k=rng.randint(1, 3))
            ),
            [],
        )
        for _ in range(150)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = create_dataframe(
        spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items)))
    )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min(reference_edit_distances(item, text))) <= len(item) // 5
    }
    actual = collect_by_doc_id(
        with_benchmark_matches(docs, benchmark, shard_bytes=shard_bytes), "matches"
    )
    assert {
        (doc_id, m["item_id"], m["edits"])
        for doc_id, matches in actual.items()
        for m in matches
    } == expected

    clean_df = decontaminate(docs, benchmark, shard_bytes=shard_bytes)
    assert clean_df.columns == docs.columns
    assert (
        set(collect_by_doc_id(clean_df, "text"))
        == set(range(150)) - {doc_id for doc_id, _, _ in expected}
        != set()
    )


def test_verifies_only_quoted_item_when_items_share_a_template(monkeypatch):
    template = "Which of the following is"
    verify_calls = []
    items = [f"{template} {generate_text(i, 35)}" for i in range(2000)]
    shard = decontamination._build_shard(
        pa.table({"item_id": range(2000), "text": items}), 0.2, 6
    )

    def best_occurrence_spy(*args):
        verify_calls.append(args)
        return best_occurrence(*args)

    monkeypatch.setattr(decontamination, "best_occurrence", best_occurrence_spy)
    text = " ".join(
        [*(f"{template} {generate_text(5000 + i, 100)}" for i in range(20)), items[7]]
    )
    assert [match[:2] for match in decontamination._find_matches(text, shard, 6)] == [
        (7, 0)
    ]
    assert len(verify_calls) <= 21


@pytest.mark.parametrize("replacement", [[], ["x"]], ids=["deleted", "substituted"])
def test_matches_up_to_max_edits_when_each_edit_breaks_two_bigrams(spark, replacement):
    item = [f"w{i}" for i in range(40)]

    def apply_edits(edits):
        return " ".join(
            sum(
                (
                    replacement if pos in range(1, 4 * edits, 4) else [item[pos]]
                    for pos in range(40)
                ),
                [],
            )
        )

    docs = documents(spark, [(edits, apply_edits(edits)) for edits in range(10)])
    actual = collect_by_doc_id(
        with_benchmark_matches(
            docs, create_dataframe(spark, ITEM_SCHEMA, [(1, " ".join(item))])
        ),
        "matches",
    )
    assert [[match["edits"] for match in actual[edits]] for edits in range(10)] == [
        *([n] for n in range(9)),
        [],
    ]


@pytest.mark.parametrize("shard_bytes", [2**20, 30])
def test_edge_case_documents_and_items(spark, shard_bytes):
    reworded = "WHICH of the following\n“rivers” runs through the most capital cities"
    long_text = f"{generate_text(1, 200_000)} {reworded}!"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "Yes, he said."),
        (5, "yes"),
        (None, QUESTION),
        (None, QUESTION),
    ]
    benchmark = create_dataframe(
        spark,
        ITEM_SCHEMA,
        [(7, QUESTION), (7, QUESTION), (None, "Yes."), (8, None), (9, " ")],
    )
    docs = documents(spark, rows).selectExpr("*", "1 AS matches")
    result = with_benchmark_matches(docs, benchmark, shard_bytes=shard_bytes)
    start = long_text.index(reworded)
    assert collect_by_doc_id(result, "matches") == {
        1: [],
        2: [],
        3: [{"item_id": 7, "edits": 1, "start": start, "end": start + len(reworded)}],
        4: [],
        5: [{"item_id": None, "edits": 0, "start": 0, "end": 3}],
        None: [{"item_id": 7, "edits": 0, "start": 0, "end": len(QUESTION) - 1}],
    }
    assert (
        sorted(row["contaminated"] for row in collect_records(result))
        == [False] * 3 + [True] * 4
    )


def test_multi_shard_benchmark_materializes_matches_not_documents(spark):
    items = [(i, generate_text(i, 30)) for i in range(8)]
    rows = [*items, *((i, generate_text(i, 5000)) for i in range(100, 140))]
    with short_lived(spark):
        assert (
            decontaminate(
                documents(spark, rows),
                create_dataframe(spark, ITEM_SCHEMA, items),
                shard_bytes=500,
            ).count()
            == 40
        )
        scratch_files = Path(urlparse(make_scratch_folder(spark)).path).parent.rglob(
            "*.parquet"
        )
        assert (
            0
            < sum(path.stat().st_size for path in scratch_files)
            < sum(len(text) for _, text in rows) / 20
        )


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [(1, QUESTION)]), create_dataframe(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        collect_records(
            with_benchmark_matches(
                documents(spark, []),
                create_dataframe(spark, ITEM_SCHEMA, [(1, QUESTION)]),
            )
        )
        == []
    )


def test_documents_are_searched_once_and_not_shuffled(spark, small_dir):
    docs, benchmark = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for transform in (decontaminate, with_benchmark_matches):
        plan = get_physical_plan(transform(docs, benchmark))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
