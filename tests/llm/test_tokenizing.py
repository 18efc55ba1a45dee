"""Test encoding, decoding and token counting against reference tokenizers run on unchunked text."""

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from learngain.llm import queries
from learngain.llm.batches import BATCH_BYTES, split_batches_by_bytes
from learngain.llm.byte_bpe import decode_ids, encode_texts
from learngain.llm.encoder import Encoder
from learngain.llm.token_counts import count_tokens
from learngain.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Pre-tokenization regex for the BPE rank files.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (3, "a shared id"),
    (3, "a shared id"),
]
FRAGMENTS = [
    *" \n\t\r\x0b\x1f\x85\xa0  　'sdtaZ09.,|<>_éà日🦊",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
fragment_texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def rank_ids():
    lines = Path(resolve_tokenizer_path(queries.TOKEN_RANKS)).read_bytes().splitlines()
    token_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def tiny_chunk_encoders(vocabulary, ranks):
    return Encoder(vocabulary, chunk_bytes=7), Encoder(ranks, chunk_bytes=7)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=fragment_texts_strategy)
def test_chunking_preserves_token_ids(
    tiny_chunk_encoders, library_encoding, rank_ids, texts
):
    for encoder, reference in zip(
        tiny_chunk_encoders,
        (lambda text: library_encoding(text).ids, rank_ids),
        strict=True,
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
            map(reference, texts)
        )
        assert (
            encoder.count(pa.array(texts, pa.string())).tolist()
            == np.diff(offsets).tolist()
        )


def test_pretokenizer_treats_all_isalpha_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    assert (
        len(
            pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(
                f" {letters}"
            )
        )
        == 1
    )


def test_splits_batches_by_bytes_and_isolates_oversized_text():
    lengths = [BATCH_BYTES // 2, BATCH_BYTES // 2, 1, 2 * BATCH_BYTES, 1, 0]
    batch = pa.record_batch({"text": ["x" * length for length in lengths] + [None]})
    assert [
        len(sub_batch) for sub_batch in split_batches_by_bytes([batch], "text")
    ] == [2, 1, 1, 3]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, rank_ids, packed):
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ranks, packed
    )
    unpack = (lambda ids: np.frombuffer(ids, "<u4").tolist()) if packed else list
    actual = [
        (row.doc_id, row.n_tokens, unpack(row.token_ids), row["a.b"])
        for row in encoded_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(rank_ids(text)), rank_ids(text), "a.b")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    decoded = decode_ids(encoded_df, ranks).select("doc_id", "text").collect()
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_offsets_match_reference_tokenizer(spark, vocabulary, library_encoding):
    encoded = encode_texts(
        documents(spark, EDGE_CASE_ROWS), vocabulary, offsets=True
    ).collect()
    expected = [
        (doc_id, library_encoding(text).offsets) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.offsets))) for row in encoded], expected
    )


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, ranks, rank_ids
):
    ids = rank_ids("a🦊")
    rows = [ids, ids[:2], ids[2:], [-1, None, 50_256, 10**6], [], None]
    df = spark.createDataFrame([(row,) for row in rows], "token_ids array<int>")
    full, head, tail, unknown, empty, null = decode_ids(df, ranks).collect()
    assert (full.text, head.text, unknown.text, empty.text, null.text) == (
        "a🦊",
        "a�",
        "�" * 4,
        "",
        "",
    )
    assert head.text_bytes + tail.text_bytes == "a🦊".encode()


def test_counts_tokens_for_edge_case_rows_and_at_limit_boundary(
    spark, vocabulary, library_encoding
):
    rows = [*EDGE_CASE_ROWS, (20, " the" * 512), (21, " the" * 513)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library_encoding(text)))
        for doc_id, text in rows
    ]
    actual = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert_same_rows(actual, [(*row, row[2] > 512) for row in expected_counts])


def test_text_exceeding_batch_size_is_fully_counted_and_encoded(
    spark, vocabulary, library_encoding
):
    sentence = " Déjà vu, it's 🦊.\nMore"
    n_repeats = BATCH_BYTES // 10
    df = documents(spark, [(1, sentence * n_repeats)])
    assert (
        count_tokens(df, vocabulary).first().n_tokens
        == len(library_encoding(sentence)) * n_repeats
    )
    assert (
        decode_ids(encode_texts(df, vocabulary, packed=True), vocabulary).first().text
        == sentence * n_repeats
    )


def test_counts_unchunked_text_for_vocabularies_without_safe_split_points(spark):
    sp_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    reference_encoders = {
        "piece_bpe_32k.model": sp_tokenizer.encode,
        "word_bpe_49k.json": lambda text: hf_tokenizer.encode(
            text, add_special_tokens=False
        ),
    }
    for name, encode in reference_encoders.items():
        counts_df = count_tokens(
            documents(spark, EDGE_CASE_ROWS),
            Vocabulary.load(resolve_tokenizer_path(name)),
        )
        expected = [
            (doc_id, len(encode(text or ""))) for doc_id, text in EDGE_CASE_ROWS
        ]
        assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
    assert decode_ids(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_queries_match_reference_tokenizers(
    spark, small_folder, library_encoding, rank_ids
):
    round_trips, counts = [], []
    for doc_id, text in read_parquet_rows(small_folder, "documents", "doc_id", "text"):
        ids = np.array(rank_ids(text), "<u4")
        n_tokens = len(library_encoding(text))
        round_trips.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert_same_rows(queries.bpe_round_trip(spark, small_folder).collect(), round_trips)
    assert_same_rows(queries.token_counts(spark, small_folder).collect(), counts)
