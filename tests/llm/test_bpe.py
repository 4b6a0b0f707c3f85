from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.bpe import (
    BytePairVocabulary,
    Codec,
    decode_documents,
    encode_documents,
)
from matinee.llm.merge_tree import PairMerger
from matinee.llm.queries import RANK_FILE, token_round_trips
from matinee.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    open_corpus_duckdb,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, data_dir

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def make_codec(vocabulary):
    return Codec(pa.array(vocabulary.tokens), vocabulary.pairs, vocabulary.pattern)


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.read(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary).encode_ordinary


@pytest.fixture(scope="module")
def codec(vocabulary):
    return make_codec(vocabulary)


def test_report_matches_tiktoken(spark, expected):
    def compute_count_and_digests(text):
        token_ids = np.array(expected(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = (
        open_corpus_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert bag(token_round_trips(spark, data_dir("sf0.01"))) == bag(
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in rows
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("aab 's\n\t\x1c\x85\xa0 ﻿1é"), max_size=40))
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, expected, texts):
    token_ids = codec.encode(pa.array(texts, pa.binary()))
    assert token_ids.to_pylist() == list(map(expected, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_single_and_batch_merges_pick_leftmost_lowest_rank_pair():
    vocabulary = BytePairVocabulary(
        (*BYTE_TOKENS, b"aab", b"aa", b"ba", b"ab", b"abab", b"aaaa", b"baa")
    )
    merger = PairMerger(vocabulary.pairs, len(vocabulary.tokens))
    tokens = vocabulary.tokens
    for seed in range(200):
        parts = random.Random(seed).choices([b"a", b"a", b"b"], k=seed % 31 + 1)
        token_ids = np.array([*b"".join(parts), *[merger.blank] * (32 - len(parts))])
        while candidates := [
            (tokens.index(a + b), i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in tokens
        ]:
            rank, position = min(candidates)
            parts[position : position + 2] = [tokens[rank]]
        for merged in (
            merger.merge_one(token_ids),
            *merger.merge_many(np.stack([token_ids, token_ids])),
        ):
            assert [tokens[i] for i in merged if i != merger.blank] == parts


def test_exact_token_match_skips_merges():
    vocabulary = BytePairVocabulary((*BYTE_TOKENS, b"xyz"))
    assert make_codec(vocabulary).encode(pa.array([b"xyz xyz"])).to_pylist() == [
        [256, *b" xyz"]
    ]
    with pytest.raises(ValueError):
        BytePairVocabulary(tuple(BYTE_TOKENS[1:]))


def test_round_trips_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, vocabulary, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 0),
        generate_text(8_000, 1).replace(" ", ""),
        "=" * 30_000,
        "<|endoftext|>",
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)),
        "encoded",
        "token_ids",
        "decoded",
    )
    rows = decode_documents(
        encode_documents(documents_df, vocabulary), vocabulary
    ).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        expected_ids = expected(row.text or "")
        assert (row.token_ids, row.n_tokens, row.encoded) == (
            expected_ids,
            len(expected_ids),
            "clash",
        )
        assert row.decoded.decode() == (row.text or "")


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([10**6],), ([],), ([0],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in decode_documents(token_ids_df, vocabulary).collect()
    ] == [None] * 4 + [b"", b"!"]


def test_empty_table(spark, vocabulary):
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []
