"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from mimicwatch.llm import bpe, queries
from mimicwatch.llm.pretokenize import PreTokenizer
from mimicwatch.llm.texts import build_character_table, from_utf8_buffer, to_utf8_buffer
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    to_sorted_tuples,
    generate_prose,
)


@pytest.fixture(scope="module")
def ranks():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=plain.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_split_regex():
    alphabet, rng = "' \nslre1!", random.Random(0)
    texts = [
        "".join(text) for size in range(6) for text in product(alphabet, repeat=size)
    ]
    texts += [
        "".join(rng.choices(alphabet + "tvmdSé½😀　\x1c", k=60)) for _ in range(2_000)
    ]
    data, bounds = to_utf8_buffer(pa.array(texts))
    pieces = from_utf8_buffer(
        data, PreTokenizer().piece_bounds(data, bounds)
    ).to_pylist()
    pattern = regex.compile(plain.SPLIT_PATTERN)
    assert pieces == [
        piece.encode() for text in texts for piece in pattern.findall(text)
    ]


def test_unicode_letter_and_number_categories_match_tiktoken():
    characters = build_character_table()[:0x40000].to_pylist()
    for category, prefix in (("L", "a"), ("N", "1")):
        data, bounds = to_utf8_buffer(
            pa.array([prefix + character for character in characters])
        )
        pieces = from_utf8_buffer(data, PreTokenizer().piece_bounds(data, bounds)).cast(
            pa.large_string()
        )
        actual = "".join(piece[1:] for piece in pieces.to_pylist())
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        category_encoding = tiktoken.Encoding(
            category,
            pat_str=rf"\p{{{category}}}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        assert actual == category_encoding.decode(
            category_encoding.encode_ordinary("".join(characters))
        )


def test_token_ids_are_independent_of_cache_and_piece_length(
    ranks, library, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 150)
    encoder = bpe._Encoder(ranks)
    rng = random.Random(0)
    for seed in range(4):
        texts = [
            generate_prose(seed, 100, vocabulary=300),
            "",
            " " * 99,
            "ab" * (31 + seed),
        ]
        texts += [
            "".join(rng.choices("aeinté漢", k=size)) for size in (30, 64, 65, 900)
        ]
        actual = encoder(pa.array(texts)).field("ids").to_pylist()
        assert actual == [library.encode_ordinary(text) for text in texts]


def test_piece_in_vocabulary_skips_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"-" * 99: 257}
    actual = (
        bpe._Encoder(ranks)(pa.array(["abc", "abcd", "-" * 99]))
        .field("ids")
        .to_pylist()
    )
    assert actual == [[256], list(b"abcd"), [257]]


def test_round_trip_job_matches_tiktoken(spark, folder, texts, library):
    actual = collect_by_id(queries.bpe_round_trip(spark, folder))
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        digests = plain.digest(",".join(map(str, ids))), plain.digest(text)
        assert actual[doc_id][1:] == (len(ids), *digests)


def test_edge_case_rows_round_trip_with_correct_offsets(odd, empty, ranks, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        offsets = [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
        return doc_id, ids, offsets, (text or "").encode()

    actual = (
        bpe.encode(odd, ranks).withColumn("decoded", bpe.decode("ids", ranks)).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        build_expected_row(*row) for row in EDGE_CASE_ROWS
    )
    assert bpe.encode(empty, ranks).collect() == []


def test_decode_returns_empty_for_null_and_raises_on_unknown_ids(spark):
    ranks = {b"a": 0, b"bc": 2}
    df = spark.createDataFrame([(None,), ([2, 0],), ([1],)], "ids array<int>").coalesce(
        1
    )
    assert df.limit(2).select(bpe.decode("ids", ranks)).collect() == [(b"",), (b"bca",)]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        df.select(bpe.decode("ids", ranks)).collect()
