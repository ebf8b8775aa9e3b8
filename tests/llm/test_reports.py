"""Compare each corpus report with its brute-force result on sample, edge-case and empty tables."""

import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pytest

from daytally.llm import queries
from daytally.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import read


@pytest.fixture(scope="module")
def under_way(request, spark, corpus):
    """Submit the selected tests' reports to a thread pool and yield futures keyed by test name.

    Reports run concurrently because each uses only one core on small tables.
    """
    test_names = {
        item.originalname
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test_name: pool.submit(
            getattr(queries, test_name.removeprefix("test_")), spark, corpus
        )
        for test_name in sorted(test_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def report(request, under_way):
    """Wait for and return the report that the current test is named after."""
    return under_way[request.node.originalname].result()


def _read_documents(corpus: str) -> list[tuple]:
    return read(corpus, "documents", "doc_id", "text")


def _assert_leading_columns(report, schema: str, expected) -> list:
    """Check the names, types and values of the report's leading columns and return all its rows."""
    names_and_types = [tuple(column.split()) for column in schema.split(",")]
    assert report.dtypes[: len(names_and_types)] == names_and_types
    rows = report.collect()
    assert_same_rows([row[: len(names_and_types)] for row in rows], expected)
    assert not re.search("Cartesian|NestedLoopJoin", get_physical_plan(report))
    return rows


def test_benchmark_contamination(report, corpus):
    _assert_leading_columns(
        report,
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        brute_force.contamination(
            _read_documents(corpus), read(corpus, "benchmark", "item_id", "text")
        ),
    )


def test_license_scan(report, corpus):
    rows = _assert_leading_columns(
        report,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string",
        brute_force.detect_baseline_licenses(_read_documents(corpus)),
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.75 <= row.score <= 1 if row.labels else row.score == 0


def test_toxicity_scores(report, corpus):
    rows = _assert_leading_columns(
        report,
        "doc_id bigint, held_out boolean",
        [(i, zlib.crc32(str(i).encode()) % 4 == 2) for i, _ in _read_documents(corpus)],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = dict(read(corpus, "labels", "doc_id", "toxic"))
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.9 * len(
        eval_rows
    )
    toxic_doc_predictions = [row.predicted for row in eval_rows if labels[row.doc_id]]
    assert sum(toxic_doc_predictions) >= 0.5 * len(toxic_doc_predictions)


def test_url_verdicts(report, corpus):
    expected = list(
        brute_force.match_url_rules(
            read(corpus, "pages", "page_id", "url"), queries.URL_RULES
        )
    )
    rows = _assert_leading_columns(
        report,
        "page_id bigint, host string, path string, rule string",
        [row[:4] for row in expected],
    )
    rule_verdicts = {row[0]: row[4] for row in expected}
    for row in rows:
        assert row.verdict == (
            rule_verdicts[row.page_id] or ("allow", "block")[row.block_score > 0.5]
        )


def test_personal_data(report, corpus):
    _assert_leading_columns(
        report,
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string",
        brute_force.detect_baseline_pii(_read_documents(corpus)),
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(report))


def test_archive_round_trip(report, corpus):
    _assert_leading_columns(
        report,
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint",
        brute_force.build_archive_records(read(corpus, "pages", "page_id", "html")),
    )
    assert_matches_sql(report, load_sql_definition(queries.archive_round_trip), corpus)


def test_quality_verdicts(report, corpus):
    rows = _assert_leading_columns(
        report,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
        brute_force.compute_baseline_quality(_read_documents(corpus)),
    )
    assert not any(row.kept for row in rows if row.base_failed)
    quality_labels = dict(read(corpus, "labels", "doc_id", "quality"))
    assert all(
        row.kept
        for row in rows
        if quality_labels.get(row.doc_id) and not row.base_failed
    )


def test_repeated_spans(report, corpus):
    expected = []
    for doc_id, spans, remaining in brute_force.without_repeats(
        _read_documents(corpus)
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = brute_force.sha256(remaining)
        expected.append(
            (doc_id, len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    _assert_leading_columns(
        report,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        expected,
    )


def test_jaccard_groups(report, corpus):
    _assert_leading_columns(
        report,
        "doc_id bigint, n_shingles bigint, component_id bigint",
        brute_force.cluster_by_jaccard(_read_documents(corpus), 4, Fraction(85, 100)),
    )


def test_sequence_packing(report, corpus):
    rows = _assert_leading_columns(
        report,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
        brute_force.tokenize_and_chunk(
            _read_documents(corpus), queries.default_tokenizer()
        ),
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 1024
    lower_bound = max(
        -(-sum(sequence_lengths.values()) // 1024),
        sum(row.length > 512 for row in rows),
    )
    assert len(sequence_lengths) <= 1.01 * lower_bound + 1
