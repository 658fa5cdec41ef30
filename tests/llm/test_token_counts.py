import os
import random

import pytest
from tokenizers import Tokenizer

from stopclock.errors import ValidationError
from stopclock.llm.token_counts import with_token_counts
from stopclock.llm.vocabulary import read_vocabulary
from tests.llm.corpus import documents, generate_text, collect_records


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def assert_counts_match_tokenizer(spark, texts):
    rows = collect_records(
        with_token_counts(
            documents(spark, [(None, text) for text in texts]), get_tokenizer_path()
        )
    )
    row_texts = [row["text"] or "" for row in rows]
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        row_texts, add_special_tokens=False
    )
    assert len(rows) == len(texts)
    for row, text, tokens in zip(rows, row_texts, encodings):
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            len(tokens),
        ), repr(text[:200])


def test_random_mix_of_edge_case_characters_and_special_tokens(spark):
    rng = random.Random(6)
    parts = [
        *"'''stremvldS  \n\t\r\x0b\x1c\x85\u00a0\u3000\x00019²Ⅷ.-!é\u0301中😀\u088f\U00011de0",
        "'ll",
        "'re",
        " the",
    ]
    parts += ["<|endoftext|>", "<|endoftext", "aaa", "ing", "===="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    assert_counts_match_tokenizer(spark, texts)


def test_code_points_from_all_planes(spark):
    chars = [
        chr(code_point)
        for code_point in range(0, 0x110000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_counts_match_tokenizer(
        spark, ["'s".join(chars[i : i + 50]) for i in range(0, len(chars), 50)]
    )


def test_null_empty_duplicate_and_very_long_texts(spark):
    long_word = "".join(random.Random(7).choices("etaoinshr", k=20_000))
    long_texts = [
        generate_text(1, 800_000),
        "a" * 100_001,
        " " * 50_000,
        "=" * 70_003,
        long_word,
    ]
    assert_counts_match_tokenizer(spark, [None, "", "same", "same", *long_texts])


def test_long_runs_without_spaces_in_several_scripts(spark):
    scripts = [
        range(0x61, 0x7B),
        range(0x430, 0x450),
        range(0x3041, 0x3097),
        range(0x4E00, 0x5000),
    ]
    rng = random.Random(8)
    assert_counts_match_tokenizer(
        spark, ["".join(map(chr, rng.choices(script, k=200_000))) for script in scripts]
    )


@pytest.mark.parametrize("texts", [[], [None], ["<|endoftext|>"]])
def test_inputs_without_bpe_merges(spark, texts):
    assert_counts_match_tokenizer(spark, texts)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValidationError):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
