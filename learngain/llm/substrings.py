"""Deduplicate substrings across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover is a set of residues modulo a period whose differences give every residue. For any two copies
of a passage, some shift smaller than the period therefore aligns both with the cover (Burkhardt and
Kaerkkaeinen, CPM 2003). Only short anchors at cover positions need to be hashed across the corpus, three in every
seven positions by default. Duplicate anchors are then extended in both directions to the windows containing them.

Matches are found by grouping on hashes, without pairwise document comparison. Each batch resolves its own
duplicates first and emits each distinct hash once, so a passage shared by most documents causes no skew.
Hashes are packed and shuffled into buckets. The bucket count scales with the corpus, and each is processed as one array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learngain.distributed.checkpoints import materialise
from learngain.llm.arrays import (
    lengths_to_offsets,
    build_binary_column,
    build_interval_mask,
    argsort_hashes,
    build_list_column,
    mark_run_starts,
    mix_hash64,
    build_spans_column,
)
from learngain.llm.batches import split_batches_by_bytes, named
from learngain.llm.parcels import PACKED_RECORDS_SCHEMA, pack, unpack_records
from learngain.llm.words import WordBatch

# Rows with the same id are distinguished by a hash of their text.
_TEXT_KEY = ["doc_id", "variant"]
_LOCATION_DTYPE = np.dtype([("position", "<i4"), ("doc_id", "<i8"), ("variant", "<i8")])
_ANCHOR_DTYPE = np.dtype([("key", "<u8"), *_LOCATION_DTYPE.descr, ("repeated", "?")])
_WINDOW_DTYPE = np.dtype([("check", "<u8"), *_ANCHOR_DTYPE.descr])
_POSITIONS_SCHEMA = "doc_id bigint, variant bigint, positions array<int>"
_DEDUPLICATED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"

_TEXT_BYTES_PER_BUCKET = 8 * 2**20


def build_difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose pairwise differences cover every residue modulo ``period``."""
    cover, missing = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return missing & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while missing:
        best = max(range(period), key=lambda residue: len(get_new_differences(residue)))
        missing -= get_new_differences(best)
        cover.append(best)
    return sorted(cover)


def remove_duplicate_spans(
    documents: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``,
    ``removed_spans`` as half-open ranges of word indices, and the other input columns in the ``others`` struct.
    N-grams are taken from the original input and compared by 128-bit hashes. Words are removed with their trailing
    whitespace; all other text is preserved. ``period`` defaults to half the window and affects only performance.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Duplicates within a
    document, or between rows with the same id, are ignored. Rows with a null id are excluded from matching and
    returned unchanged. Empty input returns an empty result.
    """
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window's length.")
    n_buckets, has_duplicate_ids = _profile_documents(documents)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        (
            F.xxhash64(F.col("text").cast("string"))
            if has_duplicate_ids
            else F.lit(0).cast("bigint")
        ).alias("variant"),
        F.col("text").cast("string"),
        F.struct(*map(named, documents.drop("text").columns)).alias("others"),
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL").drop("others")

    anchors = _scan_and_pack(
        texts_with_id,
        partial(_extract_anchors, window=window, period=period),
        n_buckets,
    )
    shared_anchors = _select_positions(anchors, _find_shared_anchors, n_buckets)

    windows = _scan_and_pack(
        texts_with_id.join(shared_anchors, _TEXT_KEY),
        partial(_extract_candidate_windows, window=window, period=period),
        n_buckets,
    )
    duplicate_windows = _select_positions(windows, _find_duplicate_windows, n_buckets)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans_from_batch(batch, window)
            for batch in split_batches_by_bytes(batches, "text")
        )

    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL(_DEDUPLICATED_SCHEMA),
            texts.schema["others"],
        ]
    )
    return texts.join(duplicate_windows, _TEXT_KEY, "left").mapInArrow(
        remove_spans, schema.toNullable()
    )


def deduplicate_substrings(documents: DataFrame, window: int = 13) -> DataFrame:
    """Apply :func:`remove_duplicate_spans`, keeping the input columns and dropping documents with all words removed."""
    remaining = remove_duplicate_spans(documents, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return remaining.select("text", "others.*").select(*map(named, documents.columns))


def _profile_documents(documents: DataFrame) -> tuple[int, bool]:
    """Return the bucket count for the corpus size, and whether there are duplicate ids."""
    sizes = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "octet_length(string(text)) AS n_bytes"
    )
    per_id = sizes.filter("doc_id IS NOT NULL").groupBy("doc_id")
    totals = per_id.agg(F.expr("sum(n_bytes) AS n_bytes"), F.expr("count(*) AS n_rows"))
    n_bytes, has_duplicate_ids = totals.selectExpr(
        "coalesce(sum(n_bytes), 0)", "count_if(n_rows > 1) > 0"
    ).first()
    n_shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        max(n_shuffle_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET + 1),
        has_duplicate_ids,
    )


def _scan_and_pack(
    texts: DataFrame, extract_fn: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int
) -> DataFrame:
    """Apply ``extract_fn`` to each batch and pack the resulting records by bucket.

    Sorting within partitions puts smaller ids first and makes batches deterministic across task retries.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pack(records, records["key"], n_buckets)
            for records in map(extract_fn, split_batches_by_bytes(batches, "text"))
        )

    return texts.sortWithinPartitions(*_TEXT_KEY).mapInArrow(
        process_partition, PACKED_RECORDS_SCHEMA
    )


def _select_positions(
    packed_records: DataFrame,
    select_fn: Callable[[pa.Table], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """Apply ``select_fn`` to each bucket and group the selected ``positions`` by text."""

    def rebucket_by_text(bucket: pa.Table) -> pa.Table:
        locations = select_fn(bucket)[list(_LOCATION_DTYPE.names)].astype(
            _LOCATION_DTYPE
        )
        return pa.table(
            pack(
                locations,
                mix_hash64(locations["doc_id"] ^ locations["variant"]),
                n_buckets,
            )
        )

    selected = packed_records.groupBy("bucket").applyInArrow(
        rebucket_by_text, PACKED_RECORDS_SCHEMA
    )
    return materialise(
        selected.groupBy("bucket").applyInArrow(
            _group_positions_by_text, _POSITIONS_SCHEMA
        )
    ).hint("merge")


def _find_shared_anchors(bucket: pa.Table) -> np.ndarray:
    """Return anchors that occur more than once, within a batch or across batches."""
    anchors = unpack_records(bucket, _ANCHOR_DTYPE)
    order = argsort_hashes(anchors["key"])
    is_first = mark_run_starts(anchors["key"][order])
    return anchors.take(
        order[anchors["repeated"][order] | ~(is_first & np.roll(is_first, -1))]
    )


def _find_duplicate_windows(bucket: pa.Table) -> np.ndarray:
    """Return windows that also occur in a text with a smaller id, within a batch or across batches."""
    windows = _sort_by_fields(unpack_records(bucket, _WINDOW_DTYPE), "key", "check")
    is_first = mark_run_starts(windows["key"], windows["check"])
    min_doc_ids = np.minimum.reduceat(windows["doc_id"], np.flatnonzero(is_first))
    return windows.compress(
        windows["repeated"] | (windows["doc_id"] > min_doc_ids[np.cumsum(is_first) - 1])
    )


def _group_positions_by_text(bucket: pa.Table) -> pa.Table:
    """Return one row per text with its distinct positions."""
    locations = _sort_by_fields(
        unpack_records(bucket, _LOCATION_DTYPE), *_TEXT_KEY, "position"
    )
    locations = locations.compress(
        mark_run_starts(*(locations[name] for name in _LOCATION_DTYPE.names))
    )
    starts = np.flatnonzero(mark_run_starts(*(locations[name] for name in _TEXT_KEY)))
    positions = build_list_column(
        locations["position"].copy(), np.append(starts, len(locations))
    )
    return pa.table(
        {
            **{name: locations[name][starts] for name in _TEXT_KEY},
            "positions": positions,
        }
    )


def _sort_by_fields(records: np.ndarray, *fields: str) -> np.ndarray:
    """Sort records by the hashes of ``fields`` so that records with equal values are adjacent."""
    order = np.arange(len(records))
    for field in reversed(fields):
        order = order[argsort_hashes(mix_hash64(records[field])[order])]
    return records.take(order)


def _extract_anchors(batch: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    """Extract anchors at cover positions, sized to fit in a window after any shift smaller than ``period``."""
    words = WordBatch(batch["text"])
    anchor_length = window - period + 1
    on_cover = np.isin(np.arange(period), build_difference_cover(period))[
        words.positions % period
    ]
    starts = np.flatnonzero(
        on_cover
        & words.begins_run(anchor_length)
        & (words.counts >= window)[words.owners]
    )
    keys = words.hash_runs(starts, anchor_length)

    order = argsort_hashes(keys)
    is_first = mark_run_starts(keys[order])
    already_seen = np.empty_like(is_first)
    is_duplicate = np.empty_like(is_first)
    already_seen[order], is_duplicate[order] = ~is_first, ~(
        is_first & np.roll(is_first, -1)
    )
    return _build_records(
        _ANCHOR_DTYPE,
        batch,
        words,
        starts,
        key=_salt_resolved_keys(keys, already_seen),
        repeated=is_duplicate,
    )


def _extract_candidate_windows(
    batch: pa.RecordBatch, window: int, period: int
) -> np.ndarray:
    """Extract the windows that contain a shared anchor, deduplicated within each text."""
    words = WordBatch(batch["text"])
    anchors = _positions_to_word_indices(batch, words)
    lookback = np.minimum(words.positions[anchors], period - 1)
    starts = np.flatnonzero(
        build_interval_mask(len(words), anchors - lookback, anchors + 1)
        & words.begins_run(window)
    )
    keys = words.hash_runs(starts, window)
    check_hashes = words.hash_runs(starts, window, family=1)

    order = argsort_hashes(keys)
    doc_ids, variants = (
        batch[name].to_numpy()[words.owners[starts[order]]] for name in _TEXT_KEY
    )
    is_first = mark_run_starts(keys[order], check_hashes[order])
    is_duplicate = np.empty_like(is_first)
    should_emit = np.empty_like(is_first)
    is_duplicate[order] = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
    should_emit[order] = is_first | mark_run_starts(doc_ids, variants)
    hashes = {
        "key": _salt_resolved_keys(keys, is_duplicate),
        "check": check_hashes * ~is_duplicate,
    }
    return _build_records(
        _WINDOW_DTYPE, batch, words, starts, **hashes, repeated=is_duplicate
    ).compress(should_emit)


def _salt_resolved_keys(keys: np.ndarray, is_resolved: np.ndarray) -> np.ndarray:
    """Salt the keys of records that need no further matching, spreading them across buckets to avoid skew."""
    salted_keys = keys.copy()
    indices = np.flatnonzero(is_resolved)
    salted_keys[indices] = mix_hash64(keys[indices] + indices.view(np.uint64))
    return salted_keys


def _build_records(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    words: WordBatch,
    word_indices: np.ndarray,
    **fields: np.ndarray,
) -> np.ndarray:
    """Build one record per word index, containing the word's location and the given fields."""
    row_indices = words.owners[word_indices]
    fields |= {
        "position": words.positions[word_indices],
        **{name: batch[name].to_numpy()[row_indices] for name in _TEXT_KEY},
    }
    return np.asarray(
        np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype)
    )


def _positions_to_word_indices(batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
    """Convert the per-text ``positions`` column to batch-level word indices."""
    n_positions = pc.list_value_length(batch["positions"]).fill_null(0).to_numpy()
    return (
        np.repeat(words.bounds[:-1], n_positions)
        + batch["positions"].flatten().to_numpy()
    )


def _remove_spans_from_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = WordBatch(batch["text"])
    has_duplicates = batch["positions"].is_valid()
    removal_mask = np.zeros(len(words), bool)
    removal_mask[np.repeat(np.asarray(has_duplicates), words.counts)] = (
        _build_removal_mask(batch.filter(has_duplicates), window)
    )
    run_starts = np.flatnonzero(mark_run_starts(removal_mask, words.owners))
    first_words = run_starts[removal_mask[run_starts]]
    last_words = np.append(run_starts, len(words))[1:][removal_mask[run_starts]] - 1
    row_indices = words.owners[first_words]
    span_bounds = np.searchsorted(row_indices, np.arange(len(batch) + 1))

    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_words + 1],
        words.text_bounds[row_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    remaining_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    remaining_text = build_binary_column(
        remaining_bytes,
        words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_bounds],
    ).view(pa.string())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pc.if_else(batch["text"].is_valid(), remaining_text, None),
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(last_words + 1 - first_words)[span_bounds]
            ),
            "removed_spans": build_spans_column(
                words.positions[first_words],
                words.positions[last_words] + 1,
                span_bounds,
            ),
            "others": batch["others"],
        }
    )


def _build_removal_mask(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask of the words in any window listed in ``positions``, or in an identical window of the same text."""
    words = WordBatch(batch["text"])
    flagged_starts = _positions_to_word_indices(batch, words)
    window_starts = np.flatnonzero(words.begins_run(window))
    keys = words.hash_runs(window_starts, window) + mix_hash64(
        words.owners[window_starts]
    )
    duplicate_starts = window_starts[
        np.asarray(
            pc.is_in(
                keys,
                pa.array(keys[np.searchsorted(window_starts, np.sort(flagged_starts))]),
            )
        )
    ]
    return build_interval_mask(len(words), duplicate_starts, duplicate_starts + window)
