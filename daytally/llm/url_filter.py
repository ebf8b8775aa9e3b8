"""Allow or block URLs using host and path rules, falling back to gradient-boosted trees.

The trees use only URL features: lengths, depth, digits, entropy, parameters, and the block rates
of the host suffix and file suffix among the labelled URLs. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from daytally.llm.words import ascii_lower
from daytally.llm.workspace import BROADCAST_ROWS
from daytally.operators.skew import salted_join
from daytally.scratch import cached, saved

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 200_000

# Pseudocount of URLs used to smooth each suffix's block rate towards the global rate.
_SMOOTHING = 20
_TRAINING_PARTITIONS = 4
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SUFFIXES = ("host_suffix", "file_suffix")


class UrlRule(NamedTuple):
    """A ``verdict`` for a lowercase host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class SuffixStatistics:
    """Labelled and blocked URL counts per suffix, in a materialized table of ``size`` rows."""

    table: DataFrame
    size: int
    blocked_share: float


@dataclass(frozen=True)
class UrlModel:
    """Trained URL classifier. ``trees`` is None unless the training data had both classes."""

    suffixes: SuffixStatistics
    trees: GBTClassificationModel | None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages (page_id, url)``.

    The host follows the first ``://``. If that is missing or the URL is null, host and path are
    empty. The longest matching rule takes precedence, with ties going to block rules. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    host, path = col("host"), col("path")
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict!r}"
            )
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = array(lit(rule.host + rule.path), lit(rule.verdict))
        rule_exprs.append(when(host_matches & path.startswith(rule.path), outcome))
    best_match = coalesce(*rule_exprs, lit(None).cast("array<string>"))
    parsed = _parse_urls(pages.select("page_id", "url"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def labels_from_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the URLs that match a rule, labelled for :func:`train_url_model`."""
    matched = apply_rules(pages, rules).filter(col("rule").isNotNull())
    return matched.select("url", (col("verdict") == BLOCK).alias("blocked"))


def train_url_model(
    labelled: DataFrame,
    max_training_urls: int = MAX_TRAINING_URLS,
    n_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a classifier on ``labelled (url, blocked)``, dropping duplicates and rows with nulls.

    Suffix statistics cover all labelled URLs. The trees are fitted on at most
    ``max_training_urls`` of them, sampled by hash.
    """
    examples = labelled.select("url", col("blocked").cast("double")).dropna().distinct()
    examples = _parse_urls(saved(examples, "labelled-urls"))
    suffix_stats = _suffix_statistics(examples)
    sample = examples.orderBy(xxhash64("url"), "url", "blocked").limit(
        max_training_urls
    )
    featurized = _with_features(sample.repartition(_TRAINING_PARTITIONS), suffix_stats)
    with cached(featurized.select("features", "blocked")) as training_data:
        min_label, max_label = training_data.agg(
            F.min("blocked"), F.max("blocked")
        ).first()
        if min_label == max_label:
            return UrlModel(suffix_stats, None)
        classifier = GBTClassifier(
            labelCol="blocked",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=1,
        )
        return UrlModel(suffix_stats, classifier.fit(training_data))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the :func:`apply_rules` output with a ``block_score`` and ``verdict`` for every row.

    A URL with no matching rule is blocked if its score exceeds ``threshold``. Null URLs are scored
    as empty strings. A model without trees scores every URL with the block rate of its training
    labels, or 0 if there were none.
    """
    rule_results = apply_rules(pages, rules)
    if model.trees is None:
        scored = rule_results
        score = lit(model.suffixes.blocked_share)
    else:
        scored = model.trees.transform(_with_features(rule_results, model.suffixes))
        score = vector_to_array("probability")[1]
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = scored.select(*rule_results.columns, score.alias("block_score"))
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature columns, keyed by name. All inputs must be non-null."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "host_digit_ratio": digit_ratio(host),
        "path_digit_ratio": digit_ratio(path),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "numeric_parameters": count_matches(query, "=[0-9]+(?![^&])"),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _suffix(kind: str) -> Column:
    """Return the host's last label or the path's file extension, prefixed with its kind."""
    if kind == "host_suffix":
        return concat(lit("host:"), substring_index("host", ".", -1))
    return concat(lit("file:"), lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)))


def _suffix_statistics(examples: DataFrame) -> SuffixStatistics:
    suffixes = examples.select(
        explode(array(*map(_suffix, _SUFFIXES))).alias("suffix"), "*"
    )
    agg_exprs = [count("*").alias("n_labelled"), F.sum("blocked").alias("n_blocked")]
    suffix_counts = saved(suffixes.groupBy("suffix").agg(*agg_exprs), "url-suffixes")
    n_suffixes, block_rate = suffix_counts.agg(
        count("*"), F.sum("n_blocked") / F.sum("n_labelled")
    ).first()
    return SuffixStatistics(suffix_counts, n_suffixes, block_rate or 0.0)


def _with_features(parsed: DataFrame, suffix_stats: SuffixStatistics) -> DataFrame:
    lexical = lexical_features(coalesce("url", lit("")), col("host"), col("path"))
    df, feature_names = parsed.withColumns(lexical), list(lexical)
    n_labelled = zeroifnull("n_labelled")
    n_blocked = zeroifnull("n_blocked")
    smoothed_rate = (n_blocked + _SMOOTHING * suffix_stats.blocked_share) / (
        n_labelled + _SMOOTHING
    )
    for kind in _SUFFIXES:
        df = df.withColumn("suffix", _suffix(kind))
        if suffix_stats.size <= BROADCAST_ROWS:
            df = df.join(broadcast(suffix_stats.table), "suffix", "left")
        else:
            df = salted_join(df, suffix_stats.table, "suffix", "left")
        suffix_features = {
            f"{kind}_blocked": smoothed_rate,
            f"{kind}_seen": log1p(n_labelled),
        }
        df = df.withColumns(suffix_features).drop(*suffix_stats.table.columns)
        feature_names += suffix_features
    feature_values = array(*(zeroifnull(name).cast("double") for name in feature_names))
    return df.select(*parsed.columns, array_to_vector(feature_values).alias("features"))
