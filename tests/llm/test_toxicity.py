"""All texts and insults are synthetic test data."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from daytally.llm import queries, toxicity
from daytally.llm.toxicity import FtrlConfig, score_toxicity, train_toxicity_model
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOC_SCHEMA, generate_prose, read, write_corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_sharded_training_learns_word_order_with_sparse_weights(frame, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 100_000)
    # Both classes use the same words, so only a skip-gram can distinguish them.
    endings = ["fool x{} you", "you x{} fool"]
    docs = frame(
        DOC_SCHEMA,
        [
            (n, f"{generate_prose(n, 30)} {endings[n % 2].format(n)}")
            for n in range(1200)
        ],
    )
    model = train_toxicity_model(
        docs, frame(LABEL_SCHEMA, [(n, n % 2) for n in range(1000)]), FtrlConfig(16)
    )
    holdout_scores = score_toxicity(docs.filter("doc_id >= 1000"), model).collect()
    assert all(round(score) == doc_id % 2 for doc_id, score in holdout_scores)
    assert len(model.slots) < 1000


def test_holdout_labels_do_not_affect_scores(spark, awkward_corpus, tmp_path):
    labels = read(write_corpus(tmp_path), "labels", "doc_id", "toxic")
    flipped_labels = [
        1 - (t or 0) if zlib.crc32(str(i).encode()) % 4 == 2 else t for i, t in labels
    ]
    table = pa.table(
        {"doc_id": [doc_id for doc_id, _ in labels], "toxic": flipped_labels}
    )
    pq.write_table(table, tmp_path / "labels.parquet")
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, path)
            for path in (awkward_corpus, str(tmp_path))
        )
    )


def test_all_rows_score_one_half_without_valid_labels(frame):
    docs = frame(DOC_SCHEMA, [(1, "a"), (1, "a"), (None, None), (2, "")])
    labels = frame(LABEL_SCHEMA, [(None, 1), (1, None), (9, 1)])
    model = train_toxicity_model(docs, labels, FtrlConfig(epochs=1))
    assert_same_rows(
        score_toxicity(docs, model), [(1, 0.5), (1, 0.5), (None, 0.5), (2, 0.5)]
    )
