"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``documents`` and ``labels`` tables.
Every stage except the last preserves its input columns. See the operator that a stage calls for its handling of
null, empty and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import new_scratch_path
from learngain.llm.byte_bpe import encode_texts
from learngain.llm.mixing import assign_cyclic_weights, mix_sources
from learngain.llm.near_duplicates import remove_near_duplicates
from learngain.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    TOKEN_RANKS,
    quality_model,
)
from learngain.llm.substrings import deduplicate_substrings
from learngain.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from learngain.session import build_session
from learngain.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``data_dir``."""
    return quality_model(spark, data_dir).keep_good(docs, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    deduped = deduplicate_substrings(docs)
    return deduped.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, preserving their ids."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``source``, ``n_tokens``, ``token_ids`` and a ``lossless`` round-trip flag."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(TOKEN_RANKS))
    return encode_texts(
        docs.select("doc_id", "source", "text"), vocabulary, verify=True
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under its stage name and reading it back for the next.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
