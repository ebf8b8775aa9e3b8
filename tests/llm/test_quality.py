import base64
import random

import pytest

from daytally.llm.quality import (
    QualityRules,
    calibrate_rules,
    evaluate_quality,
    remove_low_quality,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    generate_random_texts,
    generate_prose,
)

NORMAL_DOCS = [(n, generate_prose(n, 280 + n % 160)) for n in range(400)]


def test_compression_ratio_bounds_reject_text_that_passes_word_counts(frame):
    noise = base64.encodebytes(random.Random(1).randbytes(6000)).decode()
    padded = " ".join(f"{'=-' * 30}{number}" for number in range(130))
    text_by_reason = {
        None: generate_prose(1, 2000),
        "too_short": generate_prose(1, 49),
        "repeated_words": "buy it now " * 50,
        "repetitive": padded,
        "incompressible": noise,
        "odd_chunks": padded + noise,
    }
    docs = frame(DOC_SCHEMA, [(None, text) for text in text_by_reason.values()] * 2)
    assert [row.reason for row in evaluate_quality(docs).collect()] == [
        *text_by_reason
    ] * 2
    assert_same_rows(remove_low_quality(docs), [(None, text_by_reason[None])] * 2)


def test_prose_passes_at_every_length(frame):
    docs = frame(
        DOC_SCHEMA,
        [
            (n_words, generate_prose(n_words, n_words))
            for n_words in (50, 80, 200, 3000, 50_000)
        ],
    )
    assert remove_low_quality(docs).count() == 5


def test_counts_match_brute_force_on_random_text(frame):
    rows = list(
        enumerate(generate_random_texts(1, ["é#", *"aA<  \n\r\x1c\u00a0"], 2000, 40))
    )
    actual = [row[:7] for row in evaluate_quality(frame(DOC_SCHEMA, rows)).collect()]
    assert_same_rows(actual, brute_force.compute_baseline_quality(rows))


@pytest.fixture(scope="module")
def calibrated(frame) -> QualityRules:
    return calibrate_rules(frame(DOC_SCHEMA, [*NORMAL_DOCS, (None, None), (1, "")]))


def test_calibrated_thresholds_reject_mild_repetition_and_keep_unseen_prose(
    frame, calibrated
):
    unseen = [(n, generate_prose(n, 280 + n % 160)) for n in range(1000, 1200)]
    # Synthetic boilerplate: ordinary words joined by navigation menu separators.
    menus = [(-n, " ||| ".join(generate_prose(n, 220).split())) for n in range(1, 20)]
    docs = frame(DOC_SCHEMA, unseen + menus)
    assert_same_rows(remove_low_quality(docs), unseen + menus)
    assert_same_rows(remove_low_quality(docs, calibrated), unseen)


def test_calibration_is_robust_to_heavy_duplication(frame, calibrated):
    original = apply_random_edits(generate_prose(7, 340), 0, 40)
    duplicates = [(None, original)] * 1000 + [
        (None, apply_random_edits(original, n, 1)) for n in range(1000)
    ]
    thresholds = calibrate_rules(frame(DOC_SCHEMA, NORMAL_DOCS + duplicates)).floors
    assert thresholds and dict(thresholds) == pytest.approx(
        dict(calibrated.floors), abs=0.01
    )


def test_rare_script_or_length_does_not_use_thresholds_of_other_classes(
    frame, calibrated
):
    cyrillic_table = {ord("a") + n: ord("а") + n for n in range(26)}
    rows = [
        (1, generate_prose(1, 200).translate(cyrillic_table)),
        (2, generate_prose(2, 20_000)),
    ]
    results = evaluate_quality(frame(DOC_SCHEMA, rows), calibrated).collect()
    min_threshold = min(threshold for _, threshold in calibrated.floors)
    assert all(
        row.kept and row.min_ratio < row.ratio < min_threshold for row in results
    )


def _generate_menu_text(seed: int, n_words: int) -> str:
    """Generate synthetic menu boilerplate whose separators do not count as repeated words."""
    return "|||| ".join(generate_prose(seed, n_words).split())


@pytest.mark.parametrize("n_texts", [60, 600])
def test_rejects_menus_and_keeps_prose_among_length_outliers(frame, n_texts):
    prose_rows = [
        (n, generate_prose(n, 200 + 37 * n % 600)) for n in range(n_texts)
    ] + [(-1, generate_prose(-1, 30_000))]
    menu_rows = [
        (-2, _generate_menu_text(2, 3000)),
        (-3, f"{generate_prose(3, 700)} {_generate_menu_text(4, 5000)}"),
    ]
    docs = frame(DOC_SCHEMA, prose_rows + menu_rows)
    assert remove_low_quality(docs).count() == len(prose_rows + menu_rows)
    rejected = (
        evaluate_quality(docs, calibrate_rules(docs))
        .filter("not kept")
        .select("doc_id", "reason")
    )
    assert_same_rows(
        rejected, [(-2, "repetitive_passages"), (-3, "repetitive_passages")]
    )


@pytest.mark.parametrize("first_letter", ["а", "ა"])
def test_rejects_menu_and_keeps_prose_in_rare_script(frame, first_letter):
    script_table = {ord("a") + n: ord(first_letter) + n for n in range(26)}
    rare_script_rows = [
        (-1, generate_prose(1, 400).translate(script_table)),
        (-2, _generate_menu_text(2, 300).translate(script_table)),
    ]
    docs = frame(DOC_SCHEMA, NORMAL_DOCS + rare_script_rows)
    assert remove_low_quality(docs).count() == len(NORMAL_DOCS + rare_script_rows)
    rejected = (
        evaluate_quality(docs, calibrate_rules(docs))
        .filter("not kept")
        .select("doc_id")
    )
    assert_same_rows(rejected, [(-2,)])


def test_ideograph_thresholds_do_not_apply_to_alphabetic_text(frame):
    ideographs = [chr(0x4E00 + n) for n in range(300)] + [" "] * 100
    rules = calibrate_rules(
        frame(DOC_SCHEMA, enumerate(generate_random_texts(1, ideographs, 100, 2000)))
    )
    assert rules.passage_floors
    assert remove_low_quality(frame(DOC_SCHEMA, NORMAL_DOCS[:5]), rules).count() == 5


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")], NORMAL_DOCS[:20] * 50])
def test_calibration_returns_defaults_with_too_few_distinct_texts(frame, rows):
    assert calibrate_rules(frame(DOC_SCHEMA, rows)) == QualityRules()
