"""An on-disk store of raw token ids with constant-time lookup by document key.

``shards/<n>.bin``
    Token ids of whole documents in ascending ``doc_id`` order, as little-endian uint16 if all ids fit, else uint32.
``index/<n>.mph``
    A minimal perfect hash table for the keys whose fingerprint modulo the table count is n: one 32-bit pilot per
    key, then one slot per key. A slot holds the key's fingerprint, to detect unknown keys, and its tokens' location.
``keys``
    A Parquet table of the keys, since a perfect hash cannot enumerate them.
``manifest.json``
    The token id width and the document and table counts. It is written last, so a store without it is incomplete.

The key is ``(doc_id, occurrence)``, where ``occurrence`` numbers rows with the same ``doc_id`` from 0. Tasks write
to a temporary path and rename on completion, so task retries are idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed import filesystem
from learngain.distributed.checkpoints import materialise
from learngain.distributed.ranking import add_running_totals
from learngain.llm.arrays import lengths_to_offsets, mark_run_starts
from learngain.llm.batches import BATCH_BYTES, split_batches_by_bytes
from learngain.llm.byte_bpe import build_ids_column, get_ids_type
from learngain.llm.encoder import sanitise_text, make_worker_encoder_factory
from learngain.llm.perfect_hash import hash_to_buckets, find_pilots, hash_to_slots
from learngain.llm.vocabulary import Vocabulary

_PILOT_DTYPE = np.dtype("<i4")
_SLOT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "shard", "offset", "start", "n_tokens")]
)
_BYTES_PER_KEY = _PILOT_DTYPE.itemsize + _SLOT_DTYPE.itemsize

# Bounds on expected keys per index table: the minimum avoids empty tables, the maximum keeps a build to 1-2 seconds.
_MIN_KEYS_PER_TABLE = 256
_MAX_KEYS_PER_TABLE = 2**20
_SHARDS_PER_TASK = 10**6
_SPARK_HASH_SEED = 42


class TokenStore(NamedTuple):
    """Handle to a token store. ``folder`` is its Spark path and ``root`` its path on the ``files`` filesystem."""

    folder: str
    files: FileSystem
    root: str
    id_bytes: int
    n_documents: int = 0
    n_tables: int = 1

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray:
        """Return a document's token ids using three small reads (pilot, slot, ids). Raise ``KeyError`` if absent."""
        if self.n_documents:
            fingerprint = _compute_fingerprint(doc_id, occurrence)
            with self.files.open_input_file(
                self.table_path(int(fingerprint[0]) % self.n_tables)
            ) as index_file:
                n_keys = index_file.size() // _BYTES_PER_KEY
                pilot = _read_array(
                    index_file, _PILOT_DTYPE, hash_to_buckets(fingerprint, n_keys)[0], 1
                )
                (slot,) = _read_array(
                    index_file,
                    _SLOT_DTYPE,
                    hash_to_slots(fingerprint, pilot, n_keys)[0],
                    1,
                    skip=n_keys * _PILOT_DTYPE.itemsize,
                )
            if slot["fingerprint"] == fingerprint[0]:
                with self.files.open_input_file(
                    self.shard_path(slot["shard"])
                ) as shard_file:
                    return _read_array(
                        shard_file, self.id_type, slot["offset"], slot["n_tokens"]
                    )
        raise KeyError((doc_id, occurrence))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``occurrence`` of every stored document."""
        return spark.read.schema("doc_id bigint, occurrence bigint").parquet(
            f"{self.folder}/keys"
        )

    def fetch(
        self, keys: DataFrame, occurrence: str | None = None, packed: bool = False
    ) -> DataFrame:
        """Look up each distinct key in ``keys``, dropping those that are not in the store.

        ``occurrence`` optionally names a column that selects among rows with the same ``doc_id`` (default: the first).
        Returns the key columns, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.
        """
        occurrence_col = F.col(occurrence) if occurrence else F.lit(0)
        lookup_keys = keys.select(
            F.col("doc_id").cast("bigint"),
            occurrence_col.cast("bigint").alias("occurrence"),
        ).distinct()
        n_partitions = _get_shuffle_partition_count(keys.sparkSession)
        locations = (
            _add_fingerprints(
                lookup_keys.filter(F.lit(self.n_documents > 0)), self.n_tables
            )
            .repartition(n_partitions, "table")
            .sortWithinPartitions("table")
            .mapInArrow(
                self._locate,
                ", ".join(
                    f"{name} bigint"
                    for name in ("doc_id", "occurrence", *_SLOT_DTYPE.names)
                ),
            )
        )
        return (
            locations.withColumn("stretch", F.expr(f"offset DIV {BATCH_BYTES // 4}"))
            .repartition(n_partitions, "shard", "stretch")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda batches: self._read_ids(batches, packed),
                f"doc_id bigint, occurrence bigint, start bigint, n_tokens bigint, token_ids {get_ids_type(packed)}",
            )
        )

    @property
    def id_type(self) -> np.dtype:
        """The on-disk dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    def shard_path(self, shard_id: int) -> str:
        """Return the path of a shard. Shard ids are not contiguous, but the file names sort in document order."""
        return f"{self.root}/shards/{shard_id:013d}.bin"

    def table_path(self, table_id: int) -> str:
        """Return the path of an index table."""
        return f"{self.root}/index/{table_id:07d}.mph"

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_id, slices in groupby(
            _iter_group_slices(batches, "table"), itemgetter(0)
        ):
            with self.files.open_input_file(self.table_path(table_id)) as index_file:
                n_keys = index_file.size() // _BYTES_PER_KEY
                pilots = _read_array(index_file, _PILOT_DTYPE, 0, n_keys)
                slots = _read_array(
                    index_file, _SLOT_DTYPE, 0, n_keys, skip=pilots.nbytes
                )
            for _, batch in slices:
                fingerprints = batch["fingerprint"].to_numpy()
                candidates = slots[
                    hash_to_slots(
                        fingerprints,
                        pilots[hash_to_buckets(fingerprints, n_keys)],
                        n_keys,
                    )
                ]
                key_columns = {name: batch[name] for name in ("doc_id", "occurrence")}
                locations = pa.record_batch(
                    key_columns | {name: candidates[name] for name in _SLOT_DTYPE.names}
                )
                yield locations.filter(
                    pa.array(candidates["fingerprint"] == fingerprints)
                )

    def _read_ids(
        self, batches: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Read token ids, coalescing reads of documents that start in the same offset range (``stretch``) of a shard."""
        for shard_id, slices in groupby(
            _iter_group_slices(batches, "shard", "stretch"), itemgetter(0)
        ):
            with self.files.open_input_file(self.shard_path(shard_id)) as shard_file:
                for _, batch in slices:
                    offsets, lengths = (
                        batch["offset"].to_numpy(),
                        batch["n_tokens"].to_numpy(),
                    )
                    buffer = _read_array(
                        shard_file,
                        self.id_type,
                        offsets[0],
                        offsets[-1] + lengths[-1] - offsets[0],
                    )
                    ids = [
                        buffer[start : start + n]
                        for start, n in zip(offsets - offsets[0], lengths, strict=True)
                    ]
                    ids_column = build_ids_column(
                        np.concatenate(ids), lengths_to_offsets(lengths), packed
                    )
                    yield batch.select(
                        ["doc_id", "occurrence", "start", "n_tokens"]
                    ).append_column("token_ids", ids_column)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open a completed store. The returned handle is picklable, and its ``get`` method works without Spark."""
    fs, root = filesystem.resolve_pyarrow_filesystem(spark, folder)
    with fs.open_input_stream(f"{root}/manifest.json") as manifest:
        return TokenStore(folder, fs, root, **json.loads(manifest.read()))


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 2**27,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the token ids to a new or empty folder on shared storage.

    A shard rolls over once it reaches ``shard_tokens`` tokens; documents are never split across shards. A null or
    empty text is stored as just ``end_id``. Rows with duplicate ``doc_id`` values are all kept, ordered by text
    hash, and a null ``doc_id`` sorts last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must lie between 0 and 2**31 - 1.")
    fs, root = filesystem.resolve_pyarrow_filesystem(spark, folder)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"The folder {folder} is not empty.")
    for subdir in ("shards", "index"):
        fs.create_dir(f"{root}/{subdir}")
    store = TokenStore(
        folder, fs, root, id_bytes=2 if max(vocabulary.n_ids - 1, end_id) < 2**16 else 4
    )

    locations = _write_shards(documents, store, vocabulary, end_id, shard_tokens)
    n_documents = locations.count()
    parallelism = min(
        _get_shuffle_partition_count(spark), n_documents // _MIN_KEYS_PER_TABLE
    )
    store = store._replace(
        n_documents=n_documents,
        n_tables=max(parallelism, n_documents // _MAX_KEYS_PER_TABLE + 1),
    )
    _write_index(locations, store)
    with _open_atomic_writer(fs, f"{root}/manifest.json") as manifest:
        metadata = {
            name: getattr(store, name)
            for name in ("id_bytes", "n_documents", "n_tables")
        }
        manifest.write(json.dumps(metadata).encode())
    return store


def _write_shards(
    documents: DataFrame,
    store: TokenStore,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Eagerly write the shard files and return each document's ``shard``, ``offset`` and ``n_tokens``."""
    get_encoder = make_worker_encoder_factory(documents.sparkSession, vocabulary)

    def iter_shard_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
        shard_id = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        shard_offset = 0
        for batch in split_batches_by_bytes(batches, "text"):
            ids, bounds = get_encoder().encode(batch["text"])
            ids = np.insert(ids.astype(store.id_type), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            start = 0
            while start < len(batch):
                end = int(
                    np.searchsorted(
                        bounds, bounds[start] + shard_tokens - shard_offset
                    ).clip(start + 1, len(batch))
                )
                offsets = shard_offset + bounds[start : end + 1] - bounds[start]
                columns = [
                    batch["doc_id"][start:end],
                    np.full(end - start, shard_id),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                names = ["doc_id", "shard", "offset", "n_tokens"]
                yield shard_id, ids[bounds[start] : bounds[end]], pa.record_batch(
                    columns, names
                )
                shard_id, shard_offset = (
                    (shard_id + 1, 0)
                    if offsets[-1] >= shard_tokens
                    else (shard_id, offsets[-1])
                )
                start = end

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in groupby(iter_shard_chunks(batches), itemgetter(0)):
            with _open_atomic_writer(store.files, store.shard_path(shard_id)) as file:
                for _, ids, locations in chunks:
                    file.write(ids.tobytes())
                    yield locations

    # Range-partition on the text hash and input partition id too, so a skewed doc_id can span several partitions.
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "variant"]
    return materialise(
        texts.selectExpr(
            "*", "xxhash64(text) AS variant", "spark_partition_id() AS origin"
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            write_partition,
            "doc_id bigint, shard bigint, offset bigint, n_tokens bigint",
        )
    )


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    def write_table(entries: pa.Table) -> pa.Table:
        fingerprints = entries["fingerprint"].to_numpy()
        pilots = find_pilots(fingerprints)
        slots = np.empty(len(fingerprints), _SLOT_DTYPE)
        slot_indices = hash_to_slots(
            fingerprints,
            pilots[hash_to_buckets(fingerprints, len(fingerprints))],
            len(fingerprints),
        )
        for name in _SLOT_DTYPE.names:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _open_atomic_writer(
            store.files, store.table_path(entries["table"][0].as_py())
        ) as file:
            file.write(pilots.astype(_PILOT_DTYPE).tobytes() + slots.tobytes())
        return pa.table({"n_keys": [len(fingerprints)]})

    sort_keys = ["shard", "offset"]
    with_start = add_running_totals(locations, ["n_tokens"], sort_keys).selectExpr(
        *locations.columns,
        "n_tokens_running - n_tokens AS start",
        "struct(doc_id) AS same_id",
        "1 AS n",
    )
    with_row_number = add_running_totals(with_start, ["n"], sort_keys, per=["same_id"])
    entries = materialise(
        with_row_number.selectExpr(
            *locations.columns, "start", "n_running - 1 AS occurrence"
        )
    )
    entries.select("doc_id", "occurrence").write.parquet(f"{store.folder}/keys")
    table_sizes = (
        _add_fingerprints(entries, store.n_tables)
        .groupBy("table")
        .applyInArrow(write_table, "n_keys bigint")
    )
    table_sizes.write.format("noop").mode("append").save()


def _add_fingerprints(keys: DataFrame, n_tables: int) -> DataFrame:
    """Add ``fingerprint`` and ``table``. For a given occurrence the hash is injective, so doc ids never collide."""
    with_fingerprint = keys.withColumn(
        "fingerprint", F.xxhash64("doc_id", "occurrence")
    )
    return with_fingerprint.withColumn("table", F.pmod("fingerprint", F.lit(n_tables)))


def _compute_fingerprint(doc_id: int | None, occurrence: int) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` of a key: hash each non-null field, seeded with the previous hash."""
    digest = _SPARK_HASH_SEED
    for field in (doc_id, occurrence):
        if field is not None:
            digest = xxhash.xxh64_intdigest(
                int(field).to_bytes(8, "little", signed=True), digest
            )
    return np.array([digest], np.uint64).view(np.int64)


def _get_shuffle_partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _iter_group_slices(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (first column's value, slice) for each run of rows in a batch with equal values in ``columns``."""
    for batch in batches:
        values = [batch[column].to_numpy() for column in columns]
        starts = np.flatnonzero(mark_run_starts(*values))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield int(values[0][start]), batch.slice(start, end - start)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` elements from index ``start`` of an array stored at byte offset ``skip``."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
        count,
    )


@contextmanager
def _open_atomic_writer(fs: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success."""
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
