import random

import pytest

from daytally.llm import repeated_spans, workspace
from daytally.llm.repeated_spans import remove_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_random_texts, generate_prose


def generate_overlapping_texts(size: int) -> list[str]:
    """Generate texts with shared or periodic substrings of roughly ``size`` bytes."""
    rng = random.Random(size)
    source = generate_prose(size, 12 * size)

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(size * 3 // 4, size * 3 // 2)]

    boundary_texts = [
        rng.randbytes(size).hex()[:length] for length in range(size - 2, size + 3)
    ]
    return [
        *(
            "".join(sample_substring() for _ in range(rng.randint(1, 4)))
            for _ in range(200)
        ),
        *(
            f"{padding}{text}{padding}"
            for text in boundary_texts
            for padding in ("", "<")
        ),
        *(letter * length for letter, length in zip("xyz", range(size - 1, size + 2))),
        *generate_random_texts(size, ["ab" * (size // 5), "abc", "a"], 30, 12),
    ]


@pytest.mark.parametrize(("size", "block_rows"), [(200, 10_000), (200, 7), (25, 50)])
def test_removed_spans_match_brute_force(frame, monkeypatch, size, block_rows):
    monkeypatch.setattr(repeated_spans, "_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", block_rows)
    rows = list(enumerate(generate_overlapping_texts(size)))
    result = remove_repeated_spans(frame(DOC_SCHEMA, rows), size).select(
        "doc_id", "spans", "kept"
    )
    assert_same_rows(result, brute_force.without_repeats(rows, size))


def test_removes_run_where_every_byte_is_an_anchor(frame):
    result = remove_repeated_spans(frame(DOC_SCHEMA, [(1, f"<{'x' * 120_000}>")]), 24)
    assert_same_rows(result, [(1, 120_002, [(1, 120_001)], b"<>", "<>")])


def test_handles_duplicate_and_null_ids_and_split_multibyte_characters(frame):
    shared = "the same thirty bytes in both."
    unique = "only this id has this long text"
    rows = [
        (1, f"{shared}é"),
        (2, f"{shared}ö"),
        (3, unique),
        (3, unique),
        (3, None),
        (None, unique),
    ]
    result = remove_repeated_spans(frame(DOC_SCHEMA, rows), 24).select(
        "doc_id", "kept", "text"
    )
    assert_same_rows(
        result,
        [(1, b"\xa9", "\ufffd"), (2, b"\xb6", "\ufffd"), (3, unique.encode(), unique)],
    )
