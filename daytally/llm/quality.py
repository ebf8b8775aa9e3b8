"""Filter out repetitive and incompressible text by its Zstandard compression ratio.

The compression ratio (compressed size / original size) of prose depends mostly on its length. A
much lower ratio indicates repetition, and a higher one noise such as encoded binary data. Both the
whole text and each chunk are checked, since a repetitive half and a noisy half average out to a
normal ratio.

The fixed bands accept any kind of prose. :func:`calibrate_rules` raises their lower bounds for a
specific corpus, which also catches milder repetition, such as menu separators. It also learns
thresholds for fixed-size passages, so texts of a rare length or script can be compared with the
rest of the corpus.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    greatest,
    inline,
    percentile,
)

from daytally.llm.arrays import (
    to_byte_buffers,
    hash_rows,
    apply_in_chunks,
    to_list_array,
    lengths_to_offsets,
    duplicate_masks,
    to_struct_array,
    ragged_indices,
)
from daytally.llm.words import WHITESPACE, WordBatch, split_words

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_REPEAT_WINDOW = 3
_PORTION_BYTES = 1 << 20
_CLASSES_PER_DOUBLING = 4
_MAX_CHARACTER_BYTES = 4
_VOTES_PER_LENGTH = 1_000_000
_PASSAGE_CHARS = (256, 512, 1_024, 2_048, 4_096)
_ALPHABET_WIDTHS = (1, 2)
_RATIOS_SCHEMA = (
    "array<struct<passage boolean, size_class bigint, n_bytes bigint, ratio double>>"
)
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, ratio double, n_chunks bigint, "
    "n_odd_chunks bigint, n_bytes bigint, size_class bigint, min_ratio double, "
    "passage_ratio double, min_passage_ratio double, reason string, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. All bounds are inclusive.

    ``bands`` lists ``(byte length, min ratio, max ratio)`` by ascending length, for the given
    compression ``level``. Bounds between two lengths are interpolated on log length.
    ``floors`` holds minimum ratios per size class, applied when higher than the band's minimum.
    ``passage_floors`` holds the minimum mean ratio of a text's passages, per passage size class.
    A text is split using the largest passage size that fits in it and has a threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.40, 1.30),
        (256, 0.33, 0.90),
        (512, 0.28, 0.81),
        (1_024, 0.24, 0.76),
        (4_096, 0.18, 0.72),
        (16_384, 0.14, 0.70),
        (65_536, 0.10, 0.70),
    )
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    floors: tuple[tuple[int, float], ...] = ()
    passage_floors: tuple[tuple[int, float], ...] = ()

    def limits(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        knots, lower, upper = np.array(self.bands).T
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(knots)
        return np.interp(log_lengths, knots, lower), np.interp(
            log_lengths, knots, upper
        )


def calibrate_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.05,
    min_lengths: int = 30,
) -> QualityRules:
    """Return ``rules`` with minimum compression ratios learned from ``docs (doc_id, text)``.

    Uses every document that passes the fixed rules. A size class groups texts by approximate length
    and bytes per character, so a rare script is not compared with the dominant one. Its threshold
    is Tukey's outer fence, ``Q1 - iqr_multiplier * IQR``, and at least ``min_margin * Q1`` below Q1.

    Each distinct byte length has equal weight, divided among its texts. A large group of duplicates
    covers few lengths, so it cannot skew a threshold much. A class needs ``min_lengths`` distinct
    lengths to get a threshold.

    Sparser classes are covered by ``passage_floors``, which apply to all texts. Each text
    contributes to every passage size that fits in it, from 256 to 4,096 characters. Passages are
    encoded with one byte per character, so a script without a threshold can fall back to that of an
    alphabetic script. No thresholds are learned from a table with fewer than ``min_lengths``
    distinct lengths in total. Null and empty texts are ignored.
    """
    fixed_rules = replace(rules, floors=(), passage_floors=())

    @arrow_udf(_RATIOS_SCHEMA)
    def measure_ratios(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            partial(_calibration_ratios, fixed_rules), texts, _PORTION_BYTES
        )

    counts = (
        docs.select(inline(measure_ratios("text")))
        .groupBy("passage", "size_class", "n_bytes", F.round("ratio", 3).alias("ratio"))
        .agg(count("*").alias("texts"))
    )
    # Ratios are rounded, so each window partition has at most about a thousand rows.
    length_window = Window.partitionBy("passage", "size_class", "n_bytes")
    weighted = counts.withColumn(
        "share", col("texts") / F.sum("texts").over(length_window)
    )
    frequency = ceil(col("share") * _VOTES_PER_LENGTH)
    class_stats = weighted.groupBy("passage", "size_class").agg(
        percentile("ratio", [0.25, 0.75], frequency).alias("quartiles"),
        F.round(F.sum("share")).alias("lengths"),
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    threshold = (q1 - greatest(iqr_multiplier * (q3 - q1), min_margin * q1)).alias(
        "floor"
    )
    # Safe to collect: texts of up to 2 GB fall into about 500 size classes.
    thresholds = class_stats.filter(col("lengths") >= min_lengths).select(
        "passage", "size_class", threshold
    )
    rows = sorted(thresholds.dropna().collect())
    return replace(
        rules,
        floors=tuple((row.size_class, row.floor) for row in rows if not row.passage),
        passage_floors=tuple(
            (row.size_class, row.floor) for row in rows if row.passage
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for each row of ``docs (doc_id, text)``; ids need not be unique.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words (split on ASCII whitespace),
      their characters, and symbols;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any word trigram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``ratio``, ``n_chunks`` and ``n_odd_chunks``: the compression ratio, the number of full
      chunks, and how many of those are outside their band;
    - ``n_bytes``, the text's ``size_class``, and ``min_ratio``, its minimum allowed ratio;
    - ``passage_ratio`` and ``min_passage_ratio``: the mean passage ratio and its threshold, both
      null if no passage size that fits has a threshold;
    - ``reason``, the first failed rule, and ``kept``, true if all rules pass.

    Null and empty texts have zero counts and a null ratio, and are rejected as too short.
    """
    return docs.select(
        "doc_id", _quality_metrics_column(rules).alias("measures")
    ).select("doc_id", "measures.*")


def remove_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    return docs.filter(_quality_metrics_column(rules)["kept"])


def _quality_metrics_column(rules: QualityRules) -> Column:
    @arrow_udf(_METRICS_SCHEMA)
    def measure_quality(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            partial(_compute_quality_metrics, rules), texts, _PORTION_BYTES
        )

    return measure_quality("text")


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    raw, lengths = data.tobytes(), np.diff(offsets)
    words = split_words(texts, WHITESPACE, lower=False)
    n_repeat_words = _count_repeated_words(words)
    ratio = _compression_ratios(raw, offsets[:-1], lengths, rules.level)
    n_chunks, n_outlier_chunks = _count_outlier_chunks(raw, offsets, rules)
    # Count characters by excluding UTF-8 continuation bytes (10xxxxxx).
    word_chars = _count_bytes(words, words.data & 0xC0 != 0x80)
    widths = _character_widths(words, word_chars)
    size_class = _size_classes(lengths, widths)
    passage_ratio, min_passage_ratio = _evaluate_passages(data, offsets, widths, rules)
    min_ratio, max_ratio = rules.limits(lengths)
    thresholds = dict(rules.floors)
    min_ratio = np.maximum(
        min_ratio, [thresholds.get(c, 0) for c in size_class.tolist()]
    )
    violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * n_chunks,
        "repetitive_passages": passage_ratio < min_passage_ratio,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=_count_bytes(words, np.isin(words.data, _SYMBOLS, kind="sort")),
        n_dup_lines=np.array(
            [_count_duplicate_lines(raw[a:b]) for a, b in pairwise(offsets)], np.int64
        ),
        n_repeat_words=n_repeat_words,
        base_failed=violations["too_short"] | violations["repeated_words"],
        ratio=pa.array(ratio, mask=lengths == 0),
        n_chunks=n_chunks,
        n_odd_chunks=n_outlier_chunks,
        n_bytes=lengths.astype(np.int64),
        size_class=size_class,
        min_ratio=min_ratio,
        passage_ratio=pa.array(passage_ratio, mask=np.isnan(min_passage_ratio)),
        min_passage_ratio=pa.array(min_passage_ratio, mask=np.isnan(min_passage_ratio)),
        reason=pa.array(reason, pa.string(), mask=reason == ""),
        kept=reason == "",
    )


def _calibration_ratios(rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return each passing text's overall compression ratio and its mean ratio per passage size."""
    metrics = _compute_quality_metrics(rules, texts)
    passed, size_class, n_bytes, ratio = (
        metrics.field(name).to_numpy(zero_copy_only=False)
        for name in ("kept", "size_class", "n_bytes", "ratio")
    )
    raw, offsets = _one_byte_per_character(*to_byte_buffers(texts))
    widths = size_class % _MAX_CHARACTER_BYTES + 1
    classes = [size_class]
    ratios = [np.where(passed, ratio, np.nan)]
    for size in _PASSAGE_CHARS:
        sizes = np.where(passed & (np.diff(offsets) >= size), size, 0)
        classes.append(_size_classes(sizes, widths))
        ratios.append(_passage_ratios(raw, offsets, sizes, rules.level))
    classes = np.column_stack(classes)
    ratios = np.column_stack(ratios)
    valid = ~np.isnan(ratios)
    text_idx, col_idx = np.nonzero(valid)
    entries = to_struct_array(
        passage=col_idx > 0,
        size_class=classes[valid],
        n_bytes=n_bytes[text_idx],
        ratio=ratios[valid],
    )
    return to_list_array(entries, valid.sum(axis=1))


def _evaluate_passages(
    data: np.ndarray, offsets: np.ndarray, widths: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean passage ratio and its threshold, or NaN if no threshold applies."""
    sizes = np.zeros(len(widths), np.int64)
    min_ratio = np.full(len(widths), np.nan)
    if not rules.passage_floors:
        return min_ratio, min_ratio
    raw, offsets = _one_byte_per_character(data, offsets)
    thresholds = dict(rules.passage_floors)

    def get_thresholds(size: int, widths: np.ndarray) -> np.ndarray:
        return np.array(
            [thresholds.get(c, np.nan) for c in _size_classes(size, widths).tolist()]
        )

    for size in _PASSAGE_CHARS:
        # Fall back to alphabetic scripts only: ideographs carry more information per character,
        # so their threshold is too high.
        fallback = np.fmin.reduce(get_thresholds(size, np.array(_ALPHABET_WIDTHS)))
        threshold = np.nan_to_num(get_thresholds(size, widths), nan=fallback)
        eligible = (np.diff(offsets) >= size) & ~np.isnan(threshold)
        sizes[eligible], min_ratio[eligible] = size, threshold[eligible]
    return _passage_ratios(raw, offsets, sizes, rules.level), min_ratio


def _one_byte_per_character(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Keep each character's last UTF-8 byte, which distinguishes letters within an alphabet."""
    is_last_byte = np.roll(data & 0xC0 != 0x80, -1)
    is_last_byte[offsets[offsets > 0] - 1] = True
    return data[is_last_byte].tobytes(), lengths_to_offsets(is_last_byte)[offsets]


def _passage_ratios(
    raw: bytes, offsets: np.ndarray, sizes: np.ndarray, level: int
) -> np.ndarray:
    """Return the mean compression ratio of each text's passages, or NaN where their size is 0."""
    counts = np.where(sizes > 0, -(-np.diff(offsets) // np.maximum(sizes, 1)), 0)
    text_idx, passage_idx = ragged_indices(counts)
    # The last passage is aligned to the end of the text, so it may overlap the previous one.
    starts = np.minimum(
        offsets[text_idx] + passage_idx * sizes[text_idx],
        offsets[text_idx + 1] - sizes[text_idx],
    )
    totals = np.bincount(
        text_idx, _compression_ratios(raw, starts, sizes[text_idx], level), len(counts)
    )
    return totals / np.where(counts > 0, counts, np.nan)


def _character_widths(words: WordBatch, word_chars: np.ndarray) -> np.ndarray:
    """Return each text's mean bytes per character, rounded to the nearest integer."""
    word_bytes = np.diff(words.offsets[lengths_to_offsets(words.counts)])
    return np.rint(word_bytes / np.maximum(word_chars, 1)).clip(1, _MAX_CHARACTER_BYTES)


def _size_classes(lengths: np.ndarray | int, widths: np.ndarray) -> np.ndarray:
    """Encode the log-scale length bucket and bytes per character as a single size class id."""
    bucket = np.floor(_CLASSES_PER_DOUBLING * np.log2(np.maximum(lengths, 1)))
    return (bucket * _MAX_CHARACTER_BYTES + widths - 1).astype(np.int64)


def _compression_ratios(
    raw: bytes, starts: np.ndarray, sizes: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    compressed_sizes = [
        len(compress(raw[a:b])) for a, b in zip(starts.tolist(), starts + sizes)
    ]
    return np.array(compressed_sizes, float) / np.maximum(sizes, 1)


def _count_outlier_chunks(
    raw: bytes, offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    counts = np.diff(offsets) // rules.chunk_bytes
    text_idx, chunk_idx = ragged_indices(counts)
    starts = offsets[text_idx] + chunk_idx * rules.chunk_bytes
    sizes = np.full(len(text_idx), rules.chunk_bytes)
    ratios = _compression_ratios(raw, starts, sizes, rules.level)
    min_ratio, max_ratio = rules.limits(rules.chunk_bytes)
    return counts, np.bincount(
        text_idx[(ratios < min_ratio) | (ratios > max_ratio)], minlength=len(counts)
    )


def _count_bytes(words: WordBatch, mask: np.ndarray) -> np.ndarray:
    """Count the word bytes selected by ``mask`` in each text."""
    return np.diff(
        lengths_to_offsets(mask)[words.offsets[lengths_to_offsets(words.counts)]]
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    text_idx, starts, hashes = words.windows(_REPEAT_WINDOW)
    is_repeated, _ = duplicate_masks(hash_rows(hashes, text_idx))
    covered = np.zeros(words.counts.sum(), bool)
    covered[starts[is_repeated, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.diff(lengths_to_offsets(covered)[lengths_to_offsets(words.counts)])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
