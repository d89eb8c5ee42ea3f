"""Test token IDs from reused chunks and counts from distinct pre-tokens against ``tokenizers``."""

from __future__ import annotations

import os
import random
import struct
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from orderlake.llm import queries
from orderlake.llm.bpe import decode_documents, encode_documents
from orderlake.llm.pre_tokens import SPECIAL_TOKEN_MARKER
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.tokenizer import BpeTokenizer
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_stored_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *("a", "Z", "7", ".", "'s", "'", "é", "\u0301", "Σ", "İ", "字", "😀"),
    *("，", "٣", "²", "\u0958", "\u0338", "\u1100", "\u1161", "\u2019", "<", "ll", "_"),
    *("\x00", "\x1c", "\x7f", " ", " ", "  ", "\n", "\t", "\r\n"),
    *("\x85", "\u00a0", "\u2003", "\u3000"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "oftext|>"),
]


@cache
def library(name: str) -> Tokenizer:
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    reference.no_truncation()
    reference.no_padding()
    return reference


@cache
def tokenizer(name: str) -> BpeTokenizer:
    return BpeTokenizer(library(name).to_str())


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def round_trip(name: str, text: str | None) -> tuple[int, bytes, str]:
    ids = reference_token_ids(name, text)
    decoded = library(name).decode(ids, skip_special_tokens=False)
    return len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded


def make_overlapping_rows() -> list[tuple]:
    """Build rows sharing passages at random offsets: prose, edge-case characters, and one long word."""
    rng = random.Random(6)
    passages = [
        generate_text(1, 150),
        "".join(rng.choices(TEXT_FRAGMENTS, k=600)),
        generate_text(2, 80).replace(" ", ""),
    ]
    sampled = rng.choices(passages, k=60)
    parts = [
        passage[rng.randrange(200) : -rng.randrange(1, 200)] for passage in sampled
    ]
    texts = [first + second for first, second in zip(parts[::2], parts[1::2])]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = tokenizer(name).encode(pa.array(texts, pa.string())).to_pylist()
    expected = [reference_token_ids(name, text) for text in texts]
    assert actual == [struct.pack(f"<{len(ids)}H", *ids) for ids in expected]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=16
    ).map("".join)
)
def test_pre_tokens_match_reference(name, text):
    pre_tokens = tokenizer(name).pre_tokens(pa.array([text])).values.to_pylist()
    encoding = library(name).encode(text, add_special_tokens=False)
    grouped = groupby(zip(encoding.word_ids, encoding.tokens), itemgetter(0))
    expected_tokens = [[token for _, token in group] for _, group in grouped]
    expected_pre_tokens = [
        "".join(tokens).removesuffix("</w>").encode() for tokens in expected_tokens
    ]
    assert [
        pre_token.removeprefix(SPECIAL_TOKEN_MARKER) for pre_token in pre_tokens
    ] == expected_pre_tokens
    assert tokenizer(name).count(pre_tokens) == list(map(len, expected_tokens))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_latin_character_encoding_matches_reference(name):
    texts = [f"{char} a{char}{char} {char}É" for char in map(chr, range(0x370))]
    expected = tokenizer(name).encode_whole([text.encode() for text in texts])
    assert tokenizer(name).encode(pa.array(texts)).to_pylist() == expected


def generate_cjk_text(num_chars: int, punctuation: str) -> str:
    """Generate three-byte CJK ideographs with a ``punctuation`` mark about every 12 characters."""
    rng = random.Random(8)
    alphabet = [
        chr(0x4E00 + offset) for offset in range(110 * max(1, len(punctuation)))
    ] + [*punctuation] * 10
    return "".join(rng.choices(alphabet, k=num_chars))


@pytest.mark.parametrize(("stops", "share"), [("，。", 0.5), ("", 1.0)])
def test_chunk_repair_is_linear_for_large_duplicate_text_without_spaces(
    spark, stops, share
):
    text = generate_cjk_text(350_000, stops)
    _, ids, _ = round_trip(WORDS, text)
    duplicates_df = documents(spark, [(1, text), (2, text)])
    for row in encode_documents(duplicates_df, tokenizer(WORDS)).collect():
        assert bytes(row.token_ids) == ids
        assert row.reused_bytes == len(text.encode())
        assert 0 < row.repaired_bytes <= share * len(text.encode())


def test_text_without_spaces_is_split_into_short_keys_for_counting(spark):
    text = generate_cjk_text(40_000, "，。")
    keys = tokenizer(WORDS).pre_tokens(pa.array([text])).values.to_pylist()
    assert keys == [
        pre_token.encode()
        for pre_token, _ in library(WORDS).pre_tokenizer.pre_tokenize_str(text)
    ]
    assert len(keys) > 5000
    counts_df = count_tokens(documents(spark, [(1, text)]), tokenizer(WORDS))
    assert counts_df.first().n_tokens == len(reference_token_ids(WORDS, text))


def test_rejects_added_token_that_strips_whitespace():
    modified_tokenizer = Tokenizer.from_str(library(BYTES).to_str())
    modified_tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="<mask>"):
        BpeTokenizer(modified_tokenizer.to_str())


@pytest.mark.parametrize(
    ("name", "chunk_bytes"), [(WORDS, 24), (WORDS, 512), (BYTES, 24)]
)
def test_repaired_chunks_match_full_text_encoding(spark, name, chunk_bytes):
    rows = make_overlapping_rows()
    encoded = encode_documents(
        documents(spark, rows), tokenizer(name), True, chunk_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_tokens, bytes(row.token_ids), row.decoded) for row in encoded
    ]
    expected = [(doc_id, *round_trip(name, text)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(row.reused_bytes > 0 for row in encoded) > 10


def test_byte_level_ids_decode_to_original_text(spark):
    rows = [(1, "It's 字\n\n 😀 "), (2, ""), (3, None)]
    encoded_df = encode_documents(documents(spark, rows), tokenizer(BYTES))
    decoded_df = decode_documents(encoded_df, tokenizer(BYTES)).select(
        "doc_id", "decoded"
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


@pytest.mark.parametrize(
    ("name", "frequent_limit"), [(WORDS, 1), (WORDS, 1 << 21), (BYTES, 500)]
)
def test_token_counts_are_independent_of_broadcast_limit(spark, name, frequent_limit):
    rows = make_overlapping_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(documents(spark, rows), tokenizer(name), frequent_limit), expected
    )


def test_empty_input_or_null_text_returns_no_tokens(spark):
    for transform in (encode_documents, count_tokens):
        assert transform(documents(spark, []), tokenizer(WORDS)).collect() == []
        assert (
            transform(documents(spark, [(1, None)]), tokenizer(WORDS)).first().n_tokens
            == 0
        )


def test_queries_match_reference(spark, small):
    round_trips = [
        (doc_id, text, *round_trip(WORDS, text))
        for doc_id, text in read_stored_rows(small)
    ]
    assert_rows(
        queries.token_round_trips(spark, small),
        [
            (doc_id, count, brute.sha256(ids), brute.sha256(decoded.encode()))
            for doc_id, _, count, ids, decoded in round_trips
        ],
    )
    assert_rows(
        queries.token_counts(spark, small),
        [
            (doc_id, len((text or "").encode()), count, count > 2048)
            for doc_id, text, count, _, _ in round_trips
        ],
    )
