"""End-to-end pipeline tests on hand-crafted cases. The email address and texts are synthetic."""

import struct
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

import corpus_pipeline
from daytally.llm.queries import default_tokenizer
from daytally.llm.workspace import Workspace
from tests.llm.corpus import CONFLICTING_COLUMNS, apply_random_edits, generate_prose

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_pipeline_filters_and_redacts_while_preserving_clean_texts(spark, tmp_path):
    question = generate_prose(0, 25)
    clean_texts = {
        1: generate_prose(1, 300),
        2: generate_prose(2, 5000),
        None: generate_prose(3, 80),
    }
    rows = [
        *clean_texts.items(),
        *[(3, None), (4, ""), (5, "spam and eggs " * 99)],
        *[
            (6, clean_texts[1]),
            (6, clean_texts[1]),
            (7, apply_random_edits(clean_texts[1], 1, 2)),
        ],
        (8, f"{generate_prose(8, 90)} {question}"),
        (9, f"{generate_prose(9, 90)} ann@mail.example"),
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "?") | {"n_chars": 0}
    documents = [
        {"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean_texts | {9: f"{generate_prose(9, 90)} <EMAIL>"}


def test_stages_preserve_schema_on_empty_input(spark, empty_corpus):
    docs = spark.read.parquet(f"{empty_corpus}/documents.parquet")
    *cleaned_dfs, packed = (
        stage(spark, docs, empty_corpus) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes and df.isEmpty() for df in cleaned_dfs)
    assert packed.isEmpty()


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_duplicates", "decontamination", "packing"]
)
def test_stages_limit_arrow_batch_size_for_long_texts(
    spark, settings, empty_corpus, name
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    settings({ARROW_BATCH_BYTES_SETTING: "64MB"})
    docs = spark.read.parquet(f"{empty_corpus}/documents.parquet")
    dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus)
    texts = spark.range(200, numPartitions=1).select(repeat(lit("word "), 10_000))
    assert (
        max(
            row.size
            for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        <= 4 << 20
    )


@pytest.mark.parametrize(("own", "during"), [("64MB", "4000000"), ("512k", "512k")])
def test_run_caps_arrow_batch_limit_and_restores_it(
    spark, settings, monkeypatch, empty_corpus, own, during
):
    def report_limit(spark, docs, sf_dir):
        return spark.range(1).select(
            lit(spark.conf.get(ARROW_BATCH_BYTES_SETTING)).alias("limit")
        )

    stages = [
        ("decontamination", corpus_pipeline.drop_benchmark_quotes),
        ("limit", report_limit),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    settings({ARROW_BATCH_BYTES_SETTING: own})
    assert corpus_pipeline.run(spark, empty_corpus).first().limit == during
    assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == own


def test_workspace_deletes_temporary_tables_and_keeps_outputs(spark):
    with Workspace(spark) as workspace:
        tables = workspace.save(spark.range(3), "passing"), workspace.hand_over(
            spark.range(3), "lasting"
        )
        files = [
            Path(table.inputFiles()[0].removeprefix("file://")) for table in tables
        ]
    assert [file.exists() for file in files] == [False, True]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
