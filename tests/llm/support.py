"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row node size count score copies weight others variant digest vector input _0 n_tokens n_words "
    "position component cell a.b c`d"
).split()

# Texts that exercise the tokenizers' split pattern and byte handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's they'll, we'd've 'S ''s",
    "two  spaces,\ttab \n \n line ends \r\n   ",
    "déjà vu   x　 \u0085 y\x1c \x00z",
    "日本語のテキスト、🦊🧑‍🚀!!",
    "before<|endoftext|>after <|endoftext|> x|>",
    "1,250.75e3%; x=(a+b)*c",
    "x" * 3000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_text(seed, n_words):
    """Generate a list of random words that are unique to ``seed``."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(n_words)]


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        n_partitions
    )


def embeddings(spark, rows):
    """Create an embeddings DataFrame from (vec_id, vector) rows."""
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def make_invalid_vectors(n_dims):
    return [
        None,
        [],
        [0.0] * n_dims,
        *([value] + [1.0] * (n_dims - 1) for value in (None, np.nan, np.inf, -np.inf)),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_parquet_rows(folder, table_name, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    table = pq.read_table(Path(folder) / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def cosine_similarities(left, right):
    left, right = np.array(left, float), np.array(right, float)
    dot_products = np.array([(right * row).sum(axis=1) for row in left])
    return dot_products / np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )


def find_connected_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        > (min_neighbour_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return labels.tolist()
