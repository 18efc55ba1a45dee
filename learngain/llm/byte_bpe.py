"""Byte-level BPE encoding and decoding, with optional character offsets.

Token ids are stored as an ``array<int>`` or packed into a binary value as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.llm.arrays import (
    lengths_to_offsets,
    build_binary_column,
    flatten_binary_column,
    build_list_column,
    build_spans_column,
)
from learngain.llm.batches import map_arrow_column
from learngain.llm.encoder import Encoder, sanitise_text
from learngain.llm.vocabulary import Vocabulary

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Intermediate segment and token arrays use roughly 20 times the memory of the input slice.
_SLICE_BYTES = 2**20


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    offsets: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, without BOS or EOS tokens. Requires no shuffle.

    A vocabulary loaded from a rank file has no special tokens, so their strings are encoded as ordinary text.
    ``offsets`` adds each token's half-open code point range; tokens that split a character all include it.
    ``verify`` decodes the ids in the same task and adds ``lossless``, which is true if the text round-trips.

    Rows are encoded independently, regardless of id and without truncation or deduplication. Null and empty texts
    yield no tokens. Other columns pass through unless they share a name with an output. Empty input gives no rows.
    """
    encoder = Encoder(vocabulary)
    token_table = _build_token_bytes_table(vocabulary) if offsets or verify else None

    def encode_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        ids, row_offsets = encoder.encode(texts)
        columns = [np.diff(row_offsets), build_ids_column(ids, row_offsets, packed)]
        if offsets:
            columns.append(
                _compute_character_offsets(
                    texts, pc.binary_length(token_table).to_numpy()[ids], row_offsets
                )
            )
        if verify:
            columns.append(
                pc.equal(
                    _decode(token_table, ids, row_offsets), texts.cast(pa.binary())
                )
            )
        return columns

    output_ddl = f"n_tokens bigint, token_ids {get_ids_type(packed)}"
    output_ddl += ", offsets array<struct<start: int, end: int>>" if offsets else ""
    output_ddl += ", lossless boolean" if verify else ""
    return map_arrow_column(
        documents.withColumn("text", sanitise_text()),
        "text",
        encode_batch,
        output_ddl,
        _SLICE_BYTES,
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, column: str = "token_ids"
) -> DataFrame:
    """Replace a column of packed or unpacked token ids with the exact ``text_bytes`` and the decoded ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved. A character
    truncated at either end of a row appears as U+FFFD in ``text``; concatenating the ``text_bytes`` of consecutive
    rows restores it. A null or unknown id decodes to U+FFFD, and a null or empty sequence to an empty string.
    Packed values must be a multiple of four bytes. Rows and other columns are handled as in :func:`encode_texts`.
    """
    token_table = _build_token_bytes_table(vocabulary)
    decoded_df = map_arrow_column(
        encoded_df,
        column,
        lambda values: [_decode(token_table, *_flatten_ids(values))],
        "text_bytes binary",
        _SLICE_BYTES,
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text_bytes").cast("string"))
    )


def get_ids_type(packed: bool) -> str:
    """Return the Spark SQL type of the column built by :func:`build_ids_column`."""
    return "binary" if packed else "array<int>"


def build_ids_column(
    ids: np.ndarray, row_offsets: np.ndarray, packed: bool
) -> pa.Array:
    """Build a packed binary or list column from flat token ids and row offsets."""
    if packed:
        return build_binary_column(ids.astype("<u4", copy=False), 4 * row_offsets)
    return build_list_column(ids.astype(np.int32), row_offsets)


def _flatten_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().cast(pa.int64()).fill_null(
            -1
        ).to_numpy(), lengths_to_offsets(lengths)
    data, byte_offsets = flatten_binary_column(values)
    if (byte_offsets % 4).any():
        raise ValueError("Packed ids take four bytes each.")
    return data.view("<u4"), byte_offsets // 4


def _decode(
    token_table: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    unknown_id = len(token_table) - 1
    data, token_offsets = flatten_binary_column(
        token_table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return build_binary_column(data, token_offsets[row_offsets])


def _build_token_bytes_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final fallback entry for unknown ids."""
    bytes_by_id = vocabulary.token_bytes()
    return pa.array(
        [bytes_by_id.get(i, _REPLACEMENT_BYTES) for i in range(vocabulary.n_ids + 1)],
        pa.large_binary(),
    )


def _compute_character_offsets(
    texts: pa.Array, token_lengths: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Return each token's code point span within its text.

    Tokens cover the text bytes contiguously, and every byte other than 10xxxxxx starts a UTF-8 character.
    """
    data, text_offsets = flatten_binary_column(texts)
    chars_before = lengths_to_offsets(data & 0xC0 != 0x80)
    token_offsets = lengths_to_offsets(token_lengths)
    text_char_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(row_offsets))
    starts = chars_before[token_offsets[:-1] + 1] - 1
    ends = chars_before[token_offsets[1:]]
    return build_spans_column(
        starts - text_char_starts, ends - text_char_starts, row_offsets
    )
