import pytest
from pyspark.sql.functions import col

from daytally.llm.words import split_alphanumeric_words
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA

parametrize_padding = pytest.mark.parametrize(
    "padding", ["", "-" * 70_000], ids=["short", "long"]
)


@parametrize_padding
def test_splitting_and_lowercasing_apply_only_to_ascii(frame, padding):
    # Synthetic input: every ASCII character, plus non-ASCII letters and whitespace.
    texts = [f"{c}a{c}B{c}{c}1{c}" for c in map(chr, range(128))]
    texts += ["", " ", "ÉTÉ \u212a \u0130 ΟΔΟΣ", "a\u00a0B\u2028c\u0085d 禾,😀"]
    docs = list(enumerate([None, *(text + padding for text in texts)]))
    words = frame(DOC_SCHEMA, docs).select(
        "doc_id", split_alphanumeric_words(col("text"))
    )
    assert_same_rows(
        words, [(i, brute_force.split_normalised_words(text)) for i, text in docs]
    )


@parametrize_padding
def test_invalid_utf8_does_not_split_words(frame, padding):
    # Synthetic input with deliberately invalid UTF-8.
    docs = frame("text binary", [(b"A\xffB c\xe7 D" + padding.encode(),)])
    words = docs.select(split_alphanumeric_words(col("text").cast("string")))
    assert_same_rows(words, [(["a\ufffdb", "c\ufffd", "d"],)])


def test_physical_plan_uses_split_and_translate(spark):
    words = spark.range(1).select(
        split_alphanumeric_words(col("id").cast("string")).alias("words")
    )
    assert "split(translate(" in get_physical_plan(words)
