"""Report queries that run each corpus operator with its production settings.

The input folder holds the ``documents``, ``benchmark``, ``labels`` and ``pages`` Parquet tables.
Reports contain counts and hashes instead of large results, so two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from daytally.llm import url_filter, web_archives
from daytally.llm.decontamination import find_contamination
from daytally.llm.jaccard_join import find_near_duplicate_groups
from daytally.llm.license_templates import BASE_PHRASES
from daytally.llm.licenses import find_licenses
from daytally.llm.packing import pack
from daytally.llm.pii import find_pii, train_span_classifiers
from daytally.llm.pii_kinds import DETECTORS
from daytally.llm.quality import calibrate_rules, evaluate_quality
from daytally.llm.repeated_spans import remove_repeated_spans
from daytally.llm.tokens import tokenize_and_split
from daytally.llm.toxicity import score_toxicity, train_toxicity_model
from daytally.llm.url_filter import ALLOW, BLOCK, UrlRule
from daytally.scratch import create_scratch_folder
from daytally.sources.tables import ParquetFolder

TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, items and positions."""
    read_table = ParquetFolder(spark, tables).table
    return find_contamination(read_table("documents"), read_table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
        _format_structs(
            col("matches"), "item_id", "item_word", "doc_word", "length"
        ).alias("matches"),
    )


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's base license phrase positions and all detected licenses."""
    licenses = find_licenses(ParquetFolder(spark, tables).table("documents"))
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    return licenses.select(
        "doc_id",
        "n_words",
        _size(base_spans).alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    read_table = ParquetFolder(spark, tables).table
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        read_table("documents"), read_table("labels").filter(~held_out)
    )
    return score_toxicity(read_table("documents"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page using the URL rules or a tree model trained on their labels."""
    pages = ParquetFolder(spark, tables).table("pages")
    model = url_filter.train_url_model(url_filter.labels_from_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to ZIP packages, then read back and return the archived records."""
    pages = ParquetFolder(spark, tables).table("pages")
    packages = web_archives.write_packages(
        pages, create_scratch_folder(spark, "archives").path
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return web_archives.read_records(web_archives.locate_records(packages), columns)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's repetition and compression metrics, and whether it passes."""
    documents = ParquetFolder(spark, tables).table("documents")
    return evaluate_quality(documents, calibrate_rules(documents)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            "reason",
            "ratio",
            "min_ratio",
            "n_chunks",
            "n_odd_chunks",
        ),
    )


def repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated 200-byte substrings; report removal counts and a result hash per document."""
    deduplicated = remove_repeated_spans(
        ParquetFolder(spark, tables).table("documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    documents = ParquetFolder(spark, tables).table("documents")
    return find_near_duplicate_groups(documents, shingle_words=4, min_similarity=0.85)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's base PII counts by kind and the offsets of all PII spans."""
    documents = ParquetFolder(spark, tables).table("documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return _size(F.filter(base_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return find_pii(documents, train_span_classifiers(documents)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS if detector.base),
        sha2(_format_structs(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )


def sequence_packing(
    spark: SparkSession, tables: str, tokenizer_file: str = ""
) -> DataFrame:
    """Report each document chunk's token id checksum and position in a packed sequence."""
    documents = ParquetFolder(spark, tables).table("documents")
    tokenizer_file = tokenizer_file or default_tokenizer()
    chunks = tokenize_and_split(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _size(items: Column) -> Column:
    return size(items).cast("bigint")


def _format_structs(items: Column, *fields: str) -> Column:
    """Format structs as a comma-separated string, joining each one's ``fields`` with colons."""
    formatted = transform(
        items, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")
