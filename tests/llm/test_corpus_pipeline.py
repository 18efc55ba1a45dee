"""End-to-end pipeline tests on a synthetic corpus with low-quality documents, duplicates and repeated spans."""

from collections import Counter

import corpus_pipeline
from learngain.llm.byte_bpe import decode_ids
from tests.llm.support import (
    documents,
    generate_unique_text,
    with_conflicting_columns,
    words_of,
)


def write_corpus(spark, folder, rows, labels):
    corpus_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    corpus_df.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ranks):
    clean = {
        doc_id: " ".join(generate_unique_text(doc_id, 100)) for doc_id in range(40)
    }
    low_quality = {
        doc_id: "$$$ ".join(generate_unique_text(doc_id, 100))
        for doc_id in range(100, 130)
    }
    duplicates = {200: clean[0], 201: clean[1] + " more"}
    overlapping_text = " ".join(
        generate_unique_text("own", 50) + words_of(clean[2])[:55]
    )
    texts = (
        clean
        | low_quality
        | duplicates
        | {
            202: overlapping_text,
            None: " ".join(generate_unique_text("long", 50_000)),
            203: None,
            204: "",
        }
    )
    rows = [
        (doc_id, text, ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 5
    ]
    docs_df = original_df = write_corpus(spark, tmp_path, rows + rows[:3], labels)

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            [row for row in docs_df.collect() if row.doc_id not in (203, 204)]
        )
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} == {*clean, *duplicates, 202, None}
    assert Counter(row.doc_id for row in deduplicated) == Counter([*clean, 202, None])
    assert {row.doc_id: row.text for row in trimmed} == clean | {
        202: " ".join(generate_unique_text("own", 50)) + " ",
        None: texts[None],
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed) and {
        n for row, n in Counter(mixed).items() if row.source != "a"
    } == {3}
    assert all(row.lossless for row in encoded)
    assert Counter(row.text for row in decode_ids(docs_df, ranks).collect()) == Counter(
        row.text for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
