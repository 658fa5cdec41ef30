import numpy as np
import pytest

from stopclock.llm.minhash import OnePermutationMinHash, as_hex
from tests.llm.corpus import documents, generate_text, collect_records
from tests.support import create_dataframe


def estimate_similarities(spark, minhash, pairs):
    df = create_dataframe(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in df.select(
            minhash.likeness(*map(minhash.fingerprint, df.columns))
        ).collect()
    ]


def jaccard_similarity(*texts):
    left, right = (
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    ("bits", "words"), [(4, 12), (4, 2000), (1, 30), (1, 2000), (16, 200)]
)
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, bits, words):
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * 3 // 4)} {generate_text(n + 1000, words // 4)}",
        )
        for n in range(150)
    ]
    errors = np.subtract(
        estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs),
        [jaccard_similarity(*pair) for pair in pairs],
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.07 if bits == 1 else 0.045)


def test_unrelated_texts_have_low_similarity_even_with_a_single_shingle(spark):
    pairs = [(f"word{i}", f"other{i}") for i in range(200)]
    pairs += [("", "text"), (generate_text(1, 900), generate_text(2, 900))]
    assert all(
        0 <= similarity < 0.1
        for similarity in estimate_similarities(spark, OnePermutationMinHash(), pairs)
    )


def test_identical_normalized_texts_have_similarity_one(spark):
    long_text = generate_text(1, 300_000)
    pairs = [(None, ""), ("", " \n"), ("One  TWO", "one\ttwo"), (long_text, long_text)]
    assert estimate_similarities(spark, OnePermutationMinHash(), pairs) == [1.0] * 4


def test_preserves_rows_and_packs_fingerprints(spark):
    minhash = OnePermutationMinHash()
    fingerprinted_df = minhash.with_fingerprints(
        documents(
            spark, [(None, None), (1, "a b"), (1, "a b"), (2, generate_text(1, 50))]
        )
    )
    hex_values = sorted(
        row["hex"]
        for row in collect_records(
            fingerprinted_df.withColumn("hex", as_hex("fingerprint"))
        )
    )
    assert (
        hex_values[0] == "0" * 256
        and len(set(hex_values)) == 3
        and list(map(len, hex_values)) == [256] * 4
    )
    assert collect_records(minhash.with_fingerprints(documents(spark, []))) == []


def test_rejects_bin_count_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        OnePermutationMinHash(bins=100)
