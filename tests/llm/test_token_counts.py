"""Test token counting and its digest-keyed cache against direct tokenizer calls."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.token_counts import TokenizerFile, count_tokens, load_counter
from tests.building import collect_sorted_rows
from tests.llm.building import documents

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "🪁",
    "12",
    "!",
    "\0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
    min_size=1,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def both_counters():
    path = get_tokenizer_path("byte_bpe_50k.json")
    return load_counter(*TokenizerFile.read(path)), Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_per_word_counting_matches_full_text_encoding(both_counters, texts):
    count_fn, tokenizer = both_counters
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert count_fn(pa.array(texts)).tolist() == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    cache_dir = str(tmp_path)
    first_df = count_tokens(
        documents(spark, ["a b", "a b", None, ""]), tokenizer_path, cache_dir
    )
    assert (
        collect_sorted_rows(first_df, "n_tokens", "cached")
        == [(0, False)] * 2 + [(2, False)] * 2
    )
    assert spark.read.parquet(cache_dir).count() == 2

    second_df = count_tokens(
        documents(spark, ["a b", "a  b"]), tokenizer_path, cache_dir
    )
    assert collect_sorted_rows(second_df, "n_tokens", "cached") == [
        (2, True),
        (3, False),
    ]
    assert spark.read.parquet(cache_dir).count() == 3


def test_counts_are_cached_per_tokenizer(spark, tmp_path):
    text = "Unbelievable  tokenisation, 🪁 again"
    sentencepiece_path = get_tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = get_tokenizer_path("word_bpe_49k.json")
    expected = {
        sentencepiece_path: len(
            SentencePieceProcessor(model_file=sentencepiece_path).encode(text)
        ),
        word_bpe_path: len(
            Tokenizer.from_file(word_bpe_path).encode(text, add_special_tokens=False)
        ),
    }
    for path, n_tokens in expected.items():
        counts_df = count_tokens(documents(spark, [text]), path, str(tmp_path))
        assert collect_sorted_rows(counts_df, "n_tokens", "cached") == [
            (n_tokens, False)
        ]
    assert len(list(Path(tmp_path).iterdir())) == 2


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="is not one of"):
        TokenizerFile.read("ranks.txt")
