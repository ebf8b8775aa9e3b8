import random

import numpy as np
import pytest

from daytally.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from daytally.llm.suffix_array import SuffixArray
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_random_texts

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("seed", range(5))
def test_suffix_array_finds_all_occurrences(seed):
    rng = random.Random(seed)
    symbols = [*rng.choices(range(4), [1, 30, 5, 5], k=400), 0]
    source = rng.choices(range(1, 4), [30, 5, 5], k=60)
    lengths = [rng.randint(1, 12) for _ in range(48)]
    suffix_array = SuffixArray(np.array(symbols))
    ranges = zip(*suffix_array.find(np.array(source), np.arange(48), np.array(lengths)))
    for start, (length, (low, high)) in enumerate(zip(lengths, ranges)):
        pattern = source[start : start + length]
        expected_positions = [
            pos for pos in range(400) if symbols[pos : pos + length] == pattern
        ]
        assert sorted(suffix_array.order[low:high]) == expected_positions


def test_matches_include_full_length_and_document_and_item_offsets(frame):
    items = frame(ITEM_SCHEMA, [(1, "a b c d e f"), (2, "x y")])
    docs = frame(
        DOC_SCHEMA, [(7, "z B c, d e z a b c"), (8, "x y"), (9, "b c"), (10, "d e f")]
    )
    result = find_contamination(docs, items, window=3)
    assert result.filter("doc_id = 7").first().matches == [
        (1, 4, "1", 1),
        (6, 3, "1", 0),
    ]
    assert_same_rows(
        longest_matches(result), [("1", 3, 4, 7, 1, 1), ("2", 1, 2, 8, 0, 0)]
    )


def test_multi_block_benchmark_matches_brute_force(frame):
    docs = list(enumerate(generate_random_texts(1, ["a ", "b ", "c, ", "d "], 150, 25)))
    items = list(
        enumerate(
            text + "a d b"
            for text in generate_random_texts(2, ["a ", "B ", "c "], 12, 9)
        )
    )
    expected = list(brute_force.contamination(docs, items, width=5))
    input_dfs = frame(DOC_SCHEMA, docs), frame(ITEM_SCHEMA, items)
    result = find_contamination(*input_dfs, window=5, block_bytes=70)
    result = result.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)")
    assert_same_rows(result, [row[:4] for row in expected])
    clean_docs = [doc for doc, row in zip(docs, expected) if not row[-1]]
    assert_same_rows(
        remove_contaminated(*input_dfs, window=5, block_bytes=70), clean_docs
    )


def test_deduplicates_rows_without_merging_texts_with_same_id(frame):
    docs = frame(
        DOC_SCHEMA, [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, None)]
    )
    items = frame(ITEM_SCHEMA, [(None, "a b")])
    result = find_contamination(docs, items).select("doc_id", "n_hit", "item_ids")
    assert_same_rows(result, [(1, 2, []), (1, 0, []), (None, 2, []), (None, 0, [])])
    assert_same_rows(remove_contaminated(docs, items), [(1, "c"), (None, None)])
