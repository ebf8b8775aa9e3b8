import os
import random
import struct
import tracemalloc
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32

from daytally.llm import packing, tokens
from daytally.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack,
    plan_sequences,
)
from daytally.llm.queries import default_tokenizer
from daytally.llm.tokens import tokenize_and_split
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_random_texts

CHUNK_SCHEMA = "doc_id bigint, piece int, length bigint, offset string"


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_tokenizer(frame, vocabulary):
    whitespace = list("   \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000")
    non_whitespace = ["It", "'s", "<|endoftext|>", *"a'7.é«…\U0001f600<\x7f"]
    rows = list(
        enumerate(generate_random_texts(1, whitespace + non_whitespace, 4000, 14))
    )
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    chunks = tokenize_and_split(
        frame(DOC_SCHEMA, rows), tokenizer_file, 8, 2
    ).withColumn("ids", crc32("ids"))
    assert_same_rows(chunks, brute_force.tokenize_and_chunk(rows, tokenizer_file, 8))


@pytest.mark.parametrize("known_bytes", [0, 2_000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(frame, monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 60)
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", known_bytes)
    texts = [
        None,
        "",
        "long " * 40,
        *generate_random_texts(2, list("   \nab.é7"), 400, 14),
        "long " * 40,
        "",
    ]
    rows = list(enumerate(texts))
    tokenizer_file = default_tokenizer()
    chunks = tokenize_and_split(
        frame(DOC_SCHEMA, rows).coalesce(1), tokenizer_file, 8, 2
    )
    assert_same_rows(
        chunks.withColumn("ids", crc32("ids")),
        brute_force.tokenize_and_chunk(rows, tokenizer_file, 8),
    )


def test_encoder_memory_does_not_grow_with_batch_size():
    encoder = tokens._CachingEncoder(
        Path(default_tokenizer()).read_text(encoding="utf-8")
    )

    def measure_peak_bytes(batch_size: int) -> int:
        texts = pa.array(["so it is " * 500] * batch_size)
        baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            arrow_bytes = (
                max(pa.total_allocated_bytes() for _ in encoder.encode(texts))
                - baseline
            )
            return arrow_bytes + tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(5_000) < 1.2 * measure_peak_bytes(500)


def test_encoder_cache_stays_bounded_as_vocabulary_grows(monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", 50_000)
    encoder = tokens._CachingEncoder(
        Path(default_tokenizer()).read_text(encoding="utf-8")
    )
    baseline = pa.total_allocated_bytes()
    for start in range(0, 30_000, 500):
        list(encoder.encode(pa.array([" ".join(map(str, range(start, start + 500)))])))
    assert pa.total_allocated_bytes() - baseline < 100_000


@pytest.mark.parametrize("seed", range(10))
def test_subset_sum_solution_is_optimal(seed):
    rng = random.Random(seed)
    lengths = rng.choices([7, 11, 18, 30, 41], k=10)
    capacity = rng.randint(0, 120)
    subset_sums = {
        sum(subset) for size in range(11) for subset in combinations(lengths, size)
    }
    solution = solve_subset_sum(Counter(lengths), capacity)
    assert solution <= Counter(lengths)
    assert sum(solution.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_for_billions_of_chunks_is_compact_and_beats_first_fit():
    # First-fit decreasing would pair the length-4 chunks and need one sixth more sequences.
    assert list(plan_sequences({4: 3 * 10**9, 3: 6 * 10**9}, 10)) == [
        ({4: 1, 3: 2}, 3 * 10**9)
    ]


def test_assigns_unique_slot_to_each_row_across_buckets(frame, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 5)
    rows = [
        (index % 50 or None, 0, (4, 3, 3)[index % 3], "stale") for index in range(300)
    ]
    packed = pack(frame(CHUNK_SCHEMA, rows), 10).select(
        "sequence_id", "offset", "length"
    )
    assert_same_rows(
        packed, [(n, *slot) for n in range(100) for slot in ((0, 4), (4, 3), (7, 3))]
    )


def test_rejects_oversized_and_null_length_chunks(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            frame(CHUNK_SCHEMA, [(1, 0, 11, ""), (2, 0, None, ""), (3, 0, 10, "")]), 10
        )


def test_sequences_concatenate_chunk_token_ids_in_order(frame):
    chunks = tokenize_and_split(
        frame(DOC_SCHEMA, [(1, "! ! ! ! !"), (None, None)]), default_tokenizer(), 4, 2
    )
    sequences = assemble_sequences(pack(chunks, 4)).collect()
    unpacked = [
        (struct.unpack(f"<{s.length}I", s.ids), s.doc_ids, s.offsets) for s in sequences
    ]
    expected = [((0, 5145, 2), [1, None], [0, 2]), ((5145, 5145, 5145, 2), [1], [0])]
    assert sorted(unpacked) == expected
