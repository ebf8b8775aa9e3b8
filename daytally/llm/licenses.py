"""Detect license text in documents using diagonal voting.

Documents are joined to templates on the hashes of their k-word n-grams. Each hit votes for a
diagonal: its document position minus its template position. An exact match puts all its votes on
one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are merged into spans, and each span is verified by its word-level edit distance to the
template.

This takes a single scan and no Python UDFs. Only hits are shuffled, along with the words needed
for verification.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    posexplode_outer,
    rpad,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from daytally.llm.license_templates import TEMPLATES, LicenseTemplate
from daytally.llm.words import split_alphanumeric_words

# Templates are broadcast, and each template's words must be encodable in one Unicode block.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 1_000_000

_DOCUMENT_COLUMNS = ["doc_id", "version", "n_words"]
_BASE_CODE_POINT = 0x4E00
# Extra words stored with each hit, to cover gaps where edits are too close for an n-gram to match.
_LOOKAHEAD = 6
_EPSILON = 1e-9


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Find license template matches in ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``spans``, ``labels`` and ``score``. Each span has
    ``first_word`` and ``end_word`` (zero-based, end exclusive), a ``template`` index, a ``label``
    and a ``similarity``. ``labels`` are distinct and sorted, and ``score`` is the highest
    similarity, or 0 if nothing matches. Fuzzy matches may insert or delete as many words as the
    template's ``min_similarity`` allows, even consecutively. They are dropped in favour of a more
    similar match on the same words; ties are kept.

    Null and empty texts have no words or spans. Rows are deduplicated by id and text; rows with
    the same id (including null) but different texts are treated separately.
    """
    template_df = _build_template_table(docs.sparkSession, templates, k)
    votes = (
        _match_ngrams(docs, template_df, k)
        .repartition(*_DOCUMENT_COLUMNS)
        .groupBy(*_DOCUMENT_COLUMNS, "template", "drift", "diagonal")
        .agg(collect_set("hit").alias("hits"))
    )
    spans = _verify_bands(_merge_diagonals(votes), template_df, k)
    doc_spans = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_set("span")).alias("spans")
    )
    return doc_spans.withColumn(
        "spans", _suppress_overlapping_spans(col("spans"))
    ).select(
        "doc_id",
        "n_words",
        "spans",
        sort_array(array_distinct("spans.label")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    if not templates:
        raise ValueError("there is no template to look for")
    rows = [{"template": index, **t._asdict()} for index, t in enumerate(templates)]
    template_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    template_df = template_df.withColumn("words", split_alphanumeric_words(col("text")))
    sizes = [size for (size,) in template_df.select(F.size("words")).collect()]
    if (
        min(sizes) < k
        or max(sizes) > MAX_TEMPLATE_WORDS
        or sum(sizes) > MAX_TOTAL_WORDS
    ):
        raise ValueError(
            f"templates need {k} to {MAX_TEMPLATE_WORDS} words each, {MAX_TOTAL_WORDS} in all"
        )
    # Edit distance is normalized by the longer text, which allows more insertions than deletions.
    max_span_length = floor(try_divide(F.size("words"), "min_similarity") + _EPSILON)
    return template_df.withColumn("drift", max_span_length - F.size("words"))


def _explode_ngrams(df: DataFrame, k: int) -> DataFrame:
    """Explode ``words`` to one row per ``position``, with ``gram`` hashing the n-gram there."""
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))
    next_words = (get("words", col("position") + offset) for offset in range(1, k))
    is_complete = col("position") + k <= F.size("words")
    return exploded.withColumn("gram", when(is_complete, xxhash64("word", *next_words)))


def _match_ngrams(docs: DataFrame, template_df: DataFrame, k: int) -> DataFrame:
    """Join document n-grams to template n-grams, keeping at least one row per document."""
    template_ngrams = _explode_ngrams(template_df, k).select(
        "gram", "template", "drift", col("position").alias("place")
    )
    tokenized_docs = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        split_alphanumeric_words(col("text")).alias("words"),
    )
    position = col("position")
    is_hit = col("template").isNotNull()
    excerpt = F.slice("words", position + 1, k + _LOOKAHEAD).alias("excerpt")
    return (
        _explode_ngrams(tokenized_docs, k)
        .join(broadcast(template_ngrams), "gram", "left")
        .filter(is_hit | (coalesce(position, lit(0)) == 0))
        .select(
            "doc_id",
            "version",
            F.size("words").cast("bigint").alias("n_words"),
            "template",
            "drift",
            (position - col("place")).alias("diagonal"),
            when(is_hit, struct(position, excerpt)).alias("hit"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge diagonals into bands, with gap limits of ``drift`` and each power of two below it.

    Narrower bands isolate a match from nearby spurious hits that would invalidate a wider band.
    """
    powers = lit([1 << power for power in range(MAX_TEMPLATE_WORDS.bit_length())])
    drifts = array_append(F.filter(powers, lambda n: n < col("drift")), col("drift"))
    diagonal_window = Window.partitionBy(
        *_DOCUMENT_COLUMNS, "template", "drift"
    ).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    return (
        votes.withColumn("drift", explode(drifts))
        .withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "drift", "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    )


def _verify_bands(bands: DataFrame, template_df: DataFrame, k: int) -> DataFrame:
    """Add each band's ``span``, or null if it is below the template's ``min_similarity``.

    Each word is encoded as one character, so ``levenshtein`` gives the word-level edit distance.
    """
    hits = col("hits")

    def encode_words(words: Column) -> Column:
        codes = transform(
            words, lambda w: F.hex(array_position("words", w) + _BASE_CODE_POINT)
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    def encode_segment(hit: Column, index: Column) -> Column:
        width = coalesce(get(hits, index + 1)["position"] - hit["position"], lit(k))
        return rpad(encode_words(hit["excerpt"]), width, chr(_BASE_CODE_POINT))

    start = array_min("hits.position")
    end = array_max("hits.position") + k
    edit_distance = levenshtein(
        array_join(transform(hits, encode_segment), ""), encode_words(col("words"))
    )
    similarity = 1 - edit_distance / greatest(end - start, F.size("words"))
    meets_min_length = end - start >= F.size("words") * col("min_similarity")
    span = struct(
        start.cast("bigint").alias("first_word"),
        end.cast("bigint").alias("end_word"),
        "template",
        "label",
        "similarity",
    )
    return (
        bands.join(broadcast(template_df), "template", "left")
        .withColumn("similarity", when(meets_min_length, similarity))
        .withColumn("span", when(col("similarity") >= col("min_similarity"), span))
    )


def _suppress_overlapping_spans(spans: Column) -> Column:
    """Drop fuzzy spans that are more than half covered by a span with higher similarity."""

    def is_suppressed_by(span: Column, other: Column) -> Column:
        start = greatest(span["first_word"], other["first_word"])
        overlap = least(span["end_word"], other["end_word"]) - start
        covers_majority = 2 * overlap > span["end_word"] - span["first_word"]
        return (other["similarity"] > span["similarity"]) & covers_majority

    return F.filter(
        spans,
        lambda span: (span["similarity"] == 1)
        | ~exists(spans, lambda other: is_suppressed_by(span, other)),
    )
