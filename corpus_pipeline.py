"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input schema. The first stage drops null and empty texts; see
each operator's docstring for how it handles edge cases when used standalone.

Stages that send text to Python workers lower the session's Arrow batch size limit. They do not
restore it, because their results are evaluated lazily. :func:`run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from daytally.llm.decontamination import remove_contaminated
from daytally.llm.jaccard_join import remove_near_duplicates
from daytally.llm.packing import pack
from daytally.llm.pii import redact_pii, train_span_classifiers
from daytally.llm.quality import calibrate_rules, remove_low_quality
from daytally.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, default_tokenizer
from daytally.llm.tokens import tokenize_and_split
from daytally.llm.workspace import Workspace, batch_limit_restored, limit_arrow_batches
from daytally.sources.tables import ParquetFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible, or repetitive for this corpus."""
    limit_arrow_batches(spark)
    return remove_low_quality(docs, calibrate_rules(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (5-word shingles, Jaccard 0.8), keeping the lowest id."""
    limit_arrow_batches(spark)
    return remove_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table in ``sf_dir``."""
    limit_arrow_batches(spark)
    return remove_contaminated(docs, ParquetFolder(spark, sf_dir).table("benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_pii(docs, train_span_classifiers(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    limit_arrow_batches(spark)
    chunks_df = tokenize_and_split(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back by the next stage.
    """
    docs = ParquetFolder(spark, sf_dir).table("documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with batch_limit_restored(spark), Workspace(spark) as workspace:
        for index, (name, stage) in enumerate(upstream_stages):
            input_df, docs = docs, workspace.save(stage(spark, docs, sf_dir), name)
            if index:
                workspace.discard(input_df)
        return workspace.hand_over(last_stage(spark, docs, sf_dir), last_name)
