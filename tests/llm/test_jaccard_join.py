from fractions import Fraction

import pytest

from daytally.llm import jaccard_join, workspace
from daytally.llm.jaccard_join import choose_prefix_cutoff, find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    generate_random_texts,
    generate_prose,
)


def generate_near_duplicates() -> list[str]:
    """Generate near-threshold variants, a transitive chain of overlaps and short, similar texts."""
    words = generate_prose(2, 260).split()
    return [
        *(
            apply_random_edits(generate_prose(1, 200), seed, seed % 7)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 160, 8)),
        *(
            apply_random_edits(generate_prose(3, 40), seed, seed % 2)
            + " end" * (seed % 5)
            for seed in range(30)
        ),
        *generate_random_texts(4, ["a ", "b "], 150, 14),
    ]


@pytest.fixture
def rows(monkeypatch) -> list[tuple]:
    """Return near-duplicate documents with non-sequential ids.

    Reduces the block size so that each family of texts spans several blocks.
    """
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 10_000)
    return [
        (index * 7919 % 1009, text)
        for index, text in enumerate(generate_near_duplicates())
    ]


@pytest.mark.parametrize("light_up_to", [0, 1000], ids=["all heavy", "all light"])
def test_groups_match_brute_force_on_either_side_of_prefix_cutoff(
    frame, monkeypatch, rows, light_up_to
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", light_up_to)
    groups = find_near_duplicate_groups(
        frame(DOC_SCHEMA, rows), light_up_to=light_up_to
    )
    assert_same_rows(groups, brute_force.cluster_by_jaccard(rows, 5, Fraction(4, 5)))


def test_link_counts_are_exact_across_prefix_cutoff(frame, rows):
    groups = find_near_duplicate_groups(
        frame(DOC_SCHEMA, rows), 3, 0.6, light_up_to=6, count_links=True
    )
    args = rows, 3, Fraction(3, 5)
    expected = zip(
        brute_force.cluster_by_jaccard(*args), brute_force.count_similar_docs(*args)
    )
    assert_same_rows(groups, [(*row, n_links) for row, n_links in expected])


def test_prefix_cutoff_is_where_subset_cost_exceeds_scan_cost(frame):
    def compute_cutoff(posting_list_length: int) -> int:
        rows = [
            (list(range(size)), size * posting_list_length) for size in range(2, 40)
        ]
        return choose_prefix_cutoff(
            frame("prefix array<bigint>, scan_cost bigint", rows)
        )

    assert (compute_cutoff(2), compute_cutoff(6)) == (4, 12)


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_handled(frame):
    text = "a b c d e f g h"
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} i"),
        (2, None),
        (3, f"{text} x y"),
        (None, text),
    ]
    deduplicated = jaccard_join.remove_near_duplicates(frame(DOC_SCHEMA, rows))
    assert_same_rows(deduplicated, [row for row in rows if row[0] != 2])
