"""Count tokens per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learngain.llm.batches import map_arrow_column
from learngain.llm.encoder import sanitise_text, make_worker_encoder_factory
from learngain.llm.vocabulary import Vocabulary


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` (UTF-8 length), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Counts match the tokenizer library's, without BOS/EOS tokens, truncation or padding. Special tokens that appear
    literally in the text follow the library's default handling. No shuffle is needed, and the Python workers return
    counts rather than tokens. Batches are sized by bytes. With a byte-level vocabulary, long texts are also split at
    safe boundaries; otherwise each text is encoded whole.

    Rows are counted independently, regardless of ids or duplicates. Null and empty texts have zero bytes and tokens.
    Other columns pass through unless their names collide with an output column. Empty input returns an empty result.
    """
    get_encoder = make_worker_encoder_factory(documents.sparkSession, vocabulary)
    text = sanitise_text()
    with_byte_counts = documents.withColumns(
        {"text": text, "n_bytes": F.octet_length(text).cast("bigint")}
    )
    with_token_counts = map_arrow_column(
        with_byte_counts,
        "text",
        lambda texts: [get_encoder().count(texts)],
        "n_tokens bigint",
    )
    return with_token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
