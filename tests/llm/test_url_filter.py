"""All URLs are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from daytally.llm import url_filter
from daytally.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_prose

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


def generate_url(seed: int) -> str:
    """Generate a URL. Odd seeds add a spam signal to the suffix, host or query parameters."""
    rng = random.Random(seed)
    name, *path = (word.strip(".,") for word in generate_prose(seed, 4).split())
    spam_signal = rng.choice(["suffix", "host", "parameters"]) if seed % 2 else None
    host = f"{rng.getrandbits(48):x}" if spam_signal == "host" else name
    suffix = "invalid" if spam_signal == "suffix" else rng.choice(["test", "example"])
    n_params = 5 if spam_signal == "parameters" else rng.randint(0, 2)
    query = "&".join(f"p{n}={n}" for n in range(n_params))
    return f"https://{host}.{suffix}/{'/'.join(path)}?{query}"


def test_model_classifies_unseen_urls_and_rules_take_precedence(frame):
    labelled_df = frame(LABELLED, [(generate_url(n), bool(n % 2)) for n in range(900)])
    model = url_filter.train_url_model(labelled_df, max_training_urls=600, n_trees=5)
    pages = [(n, generate_url(n)) for n in range(1000, 1300)] + [
        (0, "http://ours.invalid/")
    ]
    classified_df = url_filter.classify_urls(
        frame(PAGES, pages), [UrlRule(ALLOW, "ours.invalid")], model
    )
    verdicts = dict(classified_df.select("page_id", "verdict").collect())
    assert (
        sum(verdict == (ALLOW, BLOCK)[n % 2] for n, verdict in verdicts.items())
        >= 0.97 * 301
    )
    assert verdicts[0] == ALLOW
    assert sum(row.n_labelled for row in model.suffixes.table.collect()) == 2 * 900


def test_extracts_lexical_features(spark):
    parts = map(lit, ("x://a-1.a-1./b//22?k=1&m=x#z&z", "a-1.a-1.", "/b//22"))
    row = spark.range(1).withColumns(url_filter.lexical_features(*parts)).first()
    assert (row.url_length, row.host_depth, row.path_depth, row.host_hyphens) == (
        30,
        2,
        2,
        2,
    )
    assert (row.parameters, row.numeric_parameters, row.host_digit_ratio) == (
        2,
        1,
        0.25,
    )
    assert row.host_entropy == pytest.approx(2)


def test_block_rule_wins_length_tie_and_all_rows_are_classified(frame):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    pages = frame(PAGES, [(1, "x://a.test/ab")] * 2 + [(None, None)])
    model = url_filter.train_url_model(
        frame(LABELLED, [("x://b", True), (None, False)])
    )
    classified_df = url_filter.classify_urls(pages, rules, model).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(classified_df, [(1, "test/ab", BLOCK)] * 2 + [(None, None, BLOCK)])
