import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopclock.llm import witnesses
from stopclock.llm.substrings import remove_repeated_spans
from stopclock.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    collect_records,
)


def brute_force_deduplicate(rows, window_size):
    """Yield each row's document ID, original word count and the words left after removing repeated spans."""
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window_size]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_ids[tuple(words[i : i + window_size])] < doc_id
            for offset in range(window_size)
        }
        yield doc_id, len(words), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = collect_records(
        remove_repeated_spans(documents(spark, rows), window_size, **options)
    )
    actual = [
        (row["doc_id"], row["n_words"], tuple((row["text"] or "").encode().split()))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, window_size))
    assert all(
        row["n_removed"] == row["n_words"] - len(remaining_words)
        for row, (_, _, remaining_words) in zip(result, actual)
    )


def collect_shuffle_windows(batches, window_size):
    return np.concatenate(
        list(
            witnesses._mitigate_skew(
                witnesses._build_windows(batch, window_size) for batch in batches
            )
        )
    )


@given(
    st.lists(st.tuples(st.integers(-2, 3), st.text("ab", max_size=12))),
    st.text("abc", max_size=20),
)
def test_matching_statistics_count_only_earlier_documents(passages, text):
    automaton = SuffixAutomaton.of(
        (doc_id, " ".join(passage).encode()) for doc_id, passage in passages
    )
    earlier_text = "|".join(passage for doc_id, passage in passages if doc_id < 1)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    restored = SuffixAutomaton.from_bytes(automaton.to_bytes())
    assert (
        list(restored.matching_statistics(" ".join(text).encode().split(), 1))
        == expected
    )


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_matches_brute_force_with_many_small_shards(spark, broadcast_words):
    rng = random.Random(2)
    ids = rng.sample(range(-200, 200), 150)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 60)))) for doc_id in ids
    ]
    assert_matches_brute_force(
        spark, rows, 6, shard_words=150, broadcast_words=broadcast_words
    )


def test_edge_case_documents(spark):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (None, generate_text(3, 30)),
        (3, generate_text(3, 30)),
        (4, "echo " * 3000),
    ]
    rows += [(5, "echo " * 3000), (-(2**63), long_text)]
    rows += [(2**63 - 1, f"{long_text[:150_000]} new {long_text[150_000:]}")]
    rows += [
        (6, generate_text(4, 40)),
        (6, generate_text(4, 40)),
        (7, generate_text(4, 40)),
        (7, generate_text(4, 40)),
        (7, generate_text(5, 40)),
    ]
    rows += [
        (100 + i, f"{generate_text(100 + i, 20)} {shared_text}") for i in range(120)
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_periodic_texts(spark):
    rng = random.Random(3)
    patterns = ["la ", "tick tock ", "a b c d e ", f"{generate_text(1, 20)} "]

    def generate_periodic_text(doc_id):
        parts = (
            rng.choice(patterns) * rng.randrange(400)
            + generate_text(doc_id * 10 + i, i)
            for i in range(4)
        )
        return " ".join(parts)

    assert_matches_brute_force(
        spark,
        [(doc_id // 2, generate_periodic_text(doc_id)) for doc_id in range(2, 40)],
        13,
    )


def test_single_repeated_word_shuffles_two_windows_per_chunk():
    docs = pa.record_batch(
        {"doc_id": [1], "text": ["la " * (100 * witnesses.CHUNK_WORDS + 12)]}
    )
    assert len(collect_shuffle_windows([docs], 13)) == 200


def test_hot_window_is_shuffled_to_its_original_bucket_once_per_task():
    docs = pa.record_batch(
        {"doc_id": range(1000), "text": [generate_text(1, 13)] * 1000}
    )
    shuffled = collect_shuffle_windows(
        [docs[start : start + 20] for start in range(0, 1000, 20)], 13
    )
    assert len(shuffled) == 1001
    assert shuffled["doc_id"][
        shuffled["hash"] == witnesses._build_windows(docs, 13)["hash"][0]
    ].tolist() == [0]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.text("abc", max_size=12)), min_size=30),
    st.integers(1, 20),
)
def test_links_cover_every_repeat_regardless_of_batch_size(rows, batch_size):
    rows = sorted(rows)
    docs = pa.record_batch(
        {"doc_id": [row[0] for row in rows], "text": [" ".join(row[1]) for row in rows]}
    )
    shuffled = collect_shuffle_windows(
        [docs[start : start + batch_size] for start in range(0, len(rows), batch_size)],
        2,
    )
    links = defaultdict(list)
    for duplicate, original in zip(
        *(
            shuffled[indices]
            for indices in witnesses._find_cross_document_repeats(
                shuffled, witnesses._find_duplicate_windows(shuffled)
            )
        )
    ):
        links[duplicate["doc_id"], original["doc_id"], original["position"]].append(
            duplicate["position"]
        )
    windows = witnesses._build_windows(docs, 2).tolist()
    for window_hash, doc_id, pos in windows:
        earlier_links = [
            links[doc_id, other_id, other_pos]
            for other_hash, other_id, other_pos in windows
            if other_hash == window_hash and other_id < doc_id
        ]
        assert not earlier_links or any(
            min(positions) <= pos <= max(positions)
            for positions in earlier_links
            if positions
        )


def test_preserves_remaining_whitespace_and_short_repeats(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\t\ta\nb  c y\u00a0z\n"),
        (3, "a b"),
        (4, None),
        (5, "A b c"),
    ]
    result = remove_repeated_spans(documents(spark, rows), 3)
    assert collect_by_doc_id(result, "text") == dict(rows) | {2: " x\t\ty\u00a0z\n"}
    assert collect_by_doc_id(result, "removed_spans")[2] == [{"start": 1, "end": 4}]


def test_empty_table(spark):
    assert collect_records(remove_repeated_spans(documents(spark, []))) == []
