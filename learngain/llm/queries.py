"""Corpus operators exposed as ``(spark, data_folder)`` queries, configured for the standard training mix.

The folder contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Where an operator returns texts
or token ids, these queries return digests instead, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learngain.distributed.checkpoints import new_scratch_path
from learngain.llm.byte_bpe import decode_ids, encode_texts
from learngain.llm.mixing import assign_cyclic_weights, plan_mix
from learngain.llm.multi_index import find_nearest_neighbours
from learngain.llm.near_duplicates import cluster_near_duplicates
from learngain.llm.pivot_index import find_embedding_duplicates
from learngain.llm.quality import QualityModel, fit_quality_model
from learngain.llm.substrings import remove_duplicate_spans
from learngain.llm.token_counts import count_tokens
from learngain.llm.token_store import open_token_store, write_token_store
from learngain.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from learngain.llm.words import normalise_whitespace, text_or_empty
from learngain.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2

# DuckDB SQL equivalent of repeated_passages that enumerates every sliding window.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT row_id, doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
    QUALIFY place + 12 <= n_words
), repeats AS (
    SELECT row_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT row_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""


def source_mix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the number of words the mix takes from each document, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, data_folder, "documents")
    mix_plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove spans seen in earlier documents; return each document's word counts and a digest of its remaining text."""
    digest = F.sha2(normalise_whitespace(text_or_empty()), 256)
    return remove_duplicate_spans(_read_texts(spark, data_folder)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def stored_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all documents to a token store, then fetch each via the index and return a checksum of its token ids."""
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(
        _read_texts(spark, data_folder),
        store_path,
        Vocabulary.load(resolve_tokenizer_path(TOKENIZER)),
        END_ID,
    )
    store = open_token_store(spark, store_path)
    fetched = store.fetch(store.keys(spark), occurrence="occurrence", packed=True)
    return fetched.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(TOKEN_RANKS))
    encoded = encode_texts(_read_texts(spark, data_folder), vocabulary, packed=True)
    decoded = decode_ids(
        encoded.withColumn("ids_sha256", F.sha2("token_ids", 256)), vocabulary
    )
    return decoded.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text_bytes, 256) AS decoded_sha256"
    )


def text_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_folder))


def vector_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each embedding's match count and near-duplicate cluster."""
    return find_embedding_duplicates(read_table(spark, data_folder, "embeddings"))


def token_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(
        _read_texts(spark, data_folder),
        Vocabulary.load(resolve_tokenizer_path(TOKENIZER)),
    )


def nearest_embeddings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_folder, "embeddings")
    return find_nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings)


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    scored = quality_model(spark, data_folder).score(_read_texts(spark, data_folder))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out_document().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, data_folder: str) -> QualityModel:
    """Fit the quality classifier on the folder's labels, holding out a quarter for evaluation."""
    return fit_quality_model(
        _read_texts(spark, data_folder),
        read_table(spark, data_folder, "labels").filter(~_is_held_out_document()),
    )


def _is_held_out_document() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _read_texts(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "documents").select("doc_id", "text")
