import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import bpe, queries
from playledger.llm.corpus import read
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def library(tokenizer):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 1 << 30))
def test_join_is_associative_and_matches_merge_for_any_ranks(seed):
    rng = random.Random(seed)
    merges = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30))
    )
    tok = bpe.Tokenizer(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *merges]
            )
        }
    )
    parts = [bytes(rng.choices(b"aab", k=rng.randint(0, 40))) for _ in range(3)]
    first, second, third = map(tok.reduce, parts)
    expected = tok.merge(b"".join(parts))
    assert (
        tok.join(tok.join(first, second), third)
        == tok.join(first, tok.join(second, third))
        == expected
    )


def test_encoding_matches_tiktoken_for_every_character(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    probes = [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    texts = ["".join(probes[start : start + 64]) for start in range(0, len(probes), 64)]
    encoded = tokenizer.encode_texts(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, encoded) if ids != library(text)
    ] == []


def test_edge_case_and_long_texts_round_trip_without_truncation(
    spark, tokenizer, library
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's   <|endoftext|>  \n",
        "a" * 30_001,
        "-" * 9_999,
        generate_text(rng, 5_000).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, generate_text(rng, 60_000))]
    tokens_df = bpe.tokenize(create_documents_df(spark, rows), tokenizer).withColumn(
        "bytes", bpe.decode("token_ids", tokenizer)
    )
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), *row[2:4], bytes(row.bytes))
        for row in tokens_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library(text)), len(library(text)), True, (text or "").encode())
        for doc_id, text in rows
    )
    assert create_documents_df(spark, [(1, "Hi there")]).select(
        bpe.encode("text", tokenizer)
    ).first()[0] == library("Hi there")


def test_round_trip_query_returns_expected_digests_for_sample(
    spark, sample_dir, library
):
    expected = []
    for doc_id, text in sorted(
        read(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = library(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_empty_table(spark, tokenizer):
    assert bpe.tokenize(create_documents_df(spark, []), tokenizer).collect() == []


def test_decode_returns_null_for_unknown_token_id(spark, tokenizer):
    valid_id = tokenizer.ranks[b"a"]
    id_lists = [
        [valid_id] * 5,
        None,
        [],
        [valid_id, -1],
        [valid_id] * 4 + [len(tokenizer.ranks)],
        [None, valid_id, valid_id],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    assert [data for data, in df.select(bpe.decode("ids", tokenizer)).collect()] == [
        b"aaaaa",
        b"",
        b"",
        *[None] * 3,
    ]
