"""Detect and redact PII with weak supervision, using only Spark SQL functions.

Regexes generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Spark counts the distinct vote patterns across the corpus. From those counts,
expectation-maximisation estimates each labeling function's accuracy per detector, and the resulting
labels train a logistic span classifier. Its weights are embedded in the query plan as literals.

Both passes work row by row, so no text is shuffled and no Python runs on the executors.
"""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from daytally.llm.label_model import SpanClassifier, fit_classifier
from daytally.llm.pii_kinds import NEGATIVE_CUES, DETECTORS, PiiDetector

MIN_PROBABILITY = 0.7
LABELING_FUNCTIONS = ("form", "boundary", "filler", "gazetteer", "cue", "counter_cue")
FEATURES = ("any", "long", "has_letters", "after_mark")

_CONTEXT_CHARS = 32


def train_span_classifiers(docs: DataFrame) -> list[SpanClassifier]:
    """Train one classifier per entry in ``DETECTORS`` on all candidates in ``docs (text)``.

    Rows are not deduplicated. A detector with no candidates keeps its priors.
    """
    candidates = docs.select(inline(_find_candidates(docs.sparkSession)))
    # Votes and features have two or three values each, so the result is small enough to collect.
    pattern_counts = sorted(candidates.groupBy("finder", "evidence").count().collect())
    classifiers = []
    for detector_id in range(len(DETECTORS)):
        rows = [
            (*row.evidence, row["count"])
            for row in pattern_counts
            if row.finder == detector_id
        ]
        matrix = np.array(rows, float).reshape(
            -1, len(LABELING_FUNCTIONS) + len(FEATURES) + 1
        )
        votes, features = np.hsplit(matrix[:, :-1], [len(LABELING_FUNCTIONS)])
        classifiers.append(fit_classifier(votes, features, matrix[:, -1]))
    return classifiers


def find_pii(
    docs: DataFrame,
    classifiers: Sequence[SpanClassifier],
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row of ``docs (doc_id, text)``; ids need not be unique.

    Each span has a ``start`` and ``end`` (zero-based code point offsets, end exclusive), a ``kind``
    and a ``base`` flag, set for valid email addresses, IP addresses, card numbers and international
    phone numbers. Base spans are always included, even if they overlap. Other candidates are
    included if the classifier accepts them and no earlier span contains them. Spans are sorted by
    start, then by ``DETECTORS`` order. Null and empty texts have no spans.
    """
    spans = _select_spans(
        _find_candidates(docs.sparkSession), classifiers, min_probability
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(
    docs: DataFrame,
    classifiers: Sequence[SpanClassifier],
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = col("text")
    spans = _select_spans(
        _find_candidates(docs.sparkSession), classifiers, min_probability
    )
    redacted = _let(
        spans, lambda s: when(size(s) > 0, _redact_spans(text, s)).otherwise(text)
    )
    return docs.withColumn("text", redacted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Uses recursive doubling, since appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        max_power = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return _let(values, scan)


def _find_matches(text: Column, detector_id: int, detector: PiiDetector) -> Column:
    """Return the detector's matches with their offsets and context, or null if there are none.

    Offsets are derived from the lengths of the gaps left by splitting the text on the pattern.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                lit(detector_id).alias("finder"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(2)).alias("after"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(_prefix_scan(lengths, add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        gaps = split(text, detector.pattern)
        return when(
            size(values) > 0, _let(gaps, lambda bound: locate_matches(values, bound))
        )

    return _let(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_nonempty)


@lru_cache(maxsize=1)
def _find_candidates(session: SparkSession) -> Column:
    """Return all matches in ``text`` as ``(start, finder, end, evidence)`` structs.

    ``finder`` is the detector's index, and ``evidence`` holds the votes followed by the features.
    The expression is cached by ``session`` because building it takes thousands of JVM calls.
    """
    text = coalesce("text", lit(""))
    prefilters = list(dict.fromkeys(detector.clue for detector in DETECTORS))

    def run_detectors(prefilter_hits: Column) -> Column:
        match_arrays = (
            when(
                prefilter_hits[prefilters.index(detector.clue)],
                _find_matches(text, i, detector),
            )
            for i, detector in enumerate(DETECTORS)
        )
        return flatten(
            F.filter(F.array(*match_arrays), lambda matches: matches.isNotNull())
        )

    def build_candidate(match: Column) -> Column:
        evidence = _labeling_votes(match) | _candidate_features(match)
        values = (
            zeroifnull(evidence[name].cast("int"))
            for name in LABELING_FUNCTIONS + FEATURES
        )
        span_fields = (match[name].alias(name) for name in ("start", "finder", "end"))
        return struct(*span_fields, F.array(*values).alias("evidence"))

    return transform(
        _let(F.array(*map(text.rlike, prefilters)), run_detectors), build_candidate
    )


def _labeling_votes(match: Column) -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for not PII, null to abstain."""
    value, before = match["value"], match["before"]

    def dispatch_by_detector(
        predicate: Callable[[PiiDetector], Column | None],
    ) -> Column:
        cases = ((i, predicate(detector)) for i, detector in enumerate(DETECTORS))
        return coalesce(
            *(when(match["finder"] == i, c) for i, c in cases if c is not None)
        )

    def is_preceded_by(pattern: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}}){pattern}(?!\p{{L}})")

    inside_token = before.rlike(r"[\p{L}\p{N}]\z") | match["after"].rlike(
        r"^(?:\p{L}|[.-]?\p{N})"
    )
    is_known = dispatch_by_detector(lambda d: d.known and value.rlike(d.known))
    is_harmless = dispatch_by_detector(lambda d: d.harmless and value.rlike(d.harmless))
    return {
        "form": 2
        * dispatch_by_detector(lambda d: d.valid and d.valid(value)).cast("int")
        - 1,
        "boundary": when(inside_token, -1),
        "filler": when(value.rlike(r"(\w)\1{7}|12345678|EXAMPLE"), -1),
        "gazetteer": when(is_harmless, -1).when(is_known, 1),
        "cue": when(dispatch_by_detector(lambda d: is_preceded_by(d.cues)), 1),
        "counter_cue": when(is_preceded_by(NEGATIVE_CUES), -1),
    }


def _candidate_features(match: Column) -> dict[str, Column]:
    """Return the features that the classifier uses in addition to the votes."""
    return {
        "any": lit(True),
        "long": length(match["value"]) > 24,
        "has_letters": match["value"].rlike("[A-Za-z]"),
        "after_mark": match["before"].rlike(r"""[:=]\s*["']?\z"""),
    }


def _select_spans(
    candidates: Column, classifiers: Sequence[SpanClassifier], min_probability: float
) -> Column:
    weights = lit([list(classifier.weights) for classifier in classifiers])
    kinds = lit([d.kind for d in DETECTORS])
    base_flags = lit([d.base for d in DETECTORS])

    def is_base(candidate: Column) -> Column:
        return base_flags[candidate["finder"]] & (
            candidate["evidence"][LABELING_FUNCTIONS.index("form")] > 0
        )

    def is_accepted(candidate: Column) -> Column:
        terms = zip_with(
            candidate["evidence"], weights[candidate["finder"]], lambda x, w: x * w
        )
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return is_base(candidate) | (
            log_odds >= math.log(min_probability / (1 - min_probability))
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: is_base(s) | (s["end"] > zeroifnull(get(max_ends, i - 1))),
            )

        return _let(_prefix_scan(spans["end"], greatest), filter_spans)

    def to_span(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            kinds[candidate["finder"]].alias("kind"),
            is_base(candidate).alias("base"),
        )

    sorted_candidates = sort_array(F.filter(candidates, is_accepted))
    return transform(_let(sorted_candidates, drop_nested_spans), to_span)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders. The spans must be sorted."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not scan the preceding characters. The decoder
        # strips one byte order mark, so prepend one to preserve any that belongs to the text.
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\0\0\xfe\xff"), encoded), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            start = span["start"]
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), placeholder)
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    return _let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda utf32: _let(
            _prefix_scan(spans["end"], greatest),
            lambda ends: build_redacted_text(utf32, ends),
        ),
    )
