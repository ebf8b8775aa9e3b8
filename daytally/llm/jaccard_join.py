"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets to one representative. Prune sets with too many private
   shingles (those found in no other set) to reach the threshold, which removes most of a corpus.
2. Apply prefix filtering: truncate each remaining set to the shortest prefix of its rarest
   shingles that guarantees similar sets share two prefix shingles.
3. Run a size-aware overlap join (Deng, Tao and Li, 2018). Light prefixes enumerate their 2-subsets
   and are joined to each other on them. Heavy prefixes scan the inverted lists of their shingles.
   The size cutoff between light and heavy minimizes the estimated cost.
4. Verify candidates on the full sets without materializing all pairs in a group: compare each set
   with one pivot, then compare the candidates that are still unconnected block by block.

There are no false negatives, although edges between sets already known to be connected are only
checked when edge counts are requested. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from daytally.llm.arrays import apply_in_chunks
from daytally.llm.shingle_sets import (
    count_edges,
    profile_sets,
    shingle_sets,
    spanning_edges,
)
from daytally.llm.workspace import Workspace, broadcast_if_small, deduplicate_by_doc_id
from daytally.operators.graph import find_connected_components
from daytally.operators.skew import salted_join
from daytally.scratch import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Target number of shingles per block. Each set counts as at least _MIN_WEIGHT shingles.
BLOCK_SHINGLES = 250_000
_MIN_WEIGHT = 500
_PORTION_BYTES = 1 << 20
_OVERLAP = 2
# Cap on the per-set cost of scanning an inverted list; long lists are verified by pivot or block.
_LONG_LIST_COST = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    light_up_to: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Cluster ``docs (doc_id, text)``, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than ``shingle_words``
    forms a single shingle. Two documents share an edge if their similarity is at least
    ``min_similarity``, which must exceed 0.5. ``component_id`` is the smallest id in the
    document's connected component. ``light_up_to`` overrides the estimated light/heavy prefix
    cutoff and does not affect the result.

    ``count_links`` adds ``n_links``, the document's number of direct neighbours. This also avoids
    materializing pairs, but has to compare every pair of blocks within a near-duplicate group.

    Null texts and texts without words have no shingles or edges. Rows with a null id are dropped.
    Rows with the same id are deduplicated, keeping the maximum text.
    """
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if shingle_words < 1 or not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0.5 and at most 1"
        )
    unique_docs = deduplicate_by_doc_id(docs)
    with Workspace(docs.sparkSession) as workspace:
        members, candidate_ids = _prefilter_documents(
            unique_docs, shingle_words, threshold, workspace
        )
        candidates = unique_docs.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        )
        shingles = _apply_text_udf(
            partial(shingle_sets, shingle_words), "array<bigint>"
        )
        sets = workspace.save(
            candidates.select("doc_id", shingles.alias("shingles")), "sets"
        )
        prefixes = _build_prefixes(sets, threshold, workspace)
        cutoff = choose_prefix_cutoff(prefixes) if light_up_to is None else light_up_to
        postings = workspace.save(
            _with_pivots(_build_postings(prefixes, cutoff)), "postings"
        )
        labelled = workspace.save(
            _verify_against_pivots(postings, sets, threshold), "pivots"
        )
        components = find_connected_components(
            _find_spanning_edges(postings, labelled, sets, threshold, workspace)
        )
        if count_links:
            edge_counts = _count_document_edges(
                postings, labelled, sets, members, threshold, workspace
            )
            members = salted_join(
                members,
                workspace.hand_over(edge_counts, "link-counts"),
                "representative",
            )
    components = components.withColumnRenamed("node", "representative")
    return salted_join(members, components, "representative", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
        *["n_links"] * count_links,
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Filter ``docs`` to the rows with the smallest id in each near-duplicate group.

    Rows with a null id are kept. Rows with the same id are kept or dropped together.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_similarity)
    duplicates = saved(
        groups.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


def choose_prefix_cutoff(prefixes: DataFrame) -> int:
    """Return the prefix size cutoff with the lowest estimated cost.

    Prefixes up to this size enumerate their subsets; longer ones scan inverted lists.
    """
    size = F.size("prefix").cast("bigint")
    savings = F.sum(col("scan_cost") - size * (size - 1) / 2)
    # Above this size, the number of subsets exceeds the maximum possible scan cost.
    savings_by_size = (
        prefixes.filter(size <= 2 * _LONG_LIST_COST)
        .groupBy(size)
        .agg(savings)
        .collect()
    )
    cutoffs = [0, *sorted(dict(savings_by_size))]
    return max(
        cutoffs,
        key=lambda cutoff: sum(
            gain for length, gain in savings_by_size if length <= cutoff
        ),
    )


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    @arrow_udf(result_type)
    def shingle(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(func, texts, _PORTION_BYTES)

    return shingle("text")


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return how many of a set's ``size`` shingles another can lack and still be similar."""
    numerator = size.cast("bigint") * (1 - threshold).numerator
    return call_function("div", numerator, lit((1 - threshold).denominator))


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``representative``, and the representatives that may have edges.

    Only part of the hash range is sampled, since it usually contains enough private shingles to
    prune a set. Sets that are not pruned proceed to the exact join.
    """
    sample_fraction = min(Fraction(7, 4) * (1 - threshold), Fraction(1))
    profile = _apply_text_udf(
        partial(profile_sets, shingle_words, sample_fraction),
        "n_shingles bigint, digest binary, probes array<bigint>",
    )
    profiled = docs.select("doc_id", profile.alias("profile")).select(
        "doc_id", "profile.*"
    )
    profiles = workspace.save(profiled, "profiles")
    representatives = profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = salted_join(
        profiles.drop("probes"), representatives, "digest", "left"
    ).select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
    )
    members = workspace.hand_over(members, "members")

    is_duplicate = col("doc_id") != col("representative")
    private_counts = (
        profiles.join(
            broadcast_if_small(members.filter(is_duplicate).select("doc_id")),
            "doc_id",
            "anti",
        )
        .select("doc_id", explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
        .filter("sets = 1")
        .groupBy("doc_id")
        .count()
    )
    candidates = (
        members.filter(~is_duplicate & (col("n_shingles") > 0))
        .join(private_counts, "doc_id", "left")
        .filter(
            zeroifnull("count") <= _max_missing_shingles(col("n_shingles"), threshold)
        )
    )
    candidates = workspace.save(candidates.select("doc_id"), "linkable")
    workspace.discard(profiles)
    return members, candidates


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Build each set's ``prefix``, excluding ``private`` shingles, and estimate its scan cost."""
    doc_shingles = sets.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = (
        doc_shingles.groupBy("shingle").agg(count("*").alias("sets")).filter("sets > 1")
    )
    frequencies = workspace.save(frequencies, "frequencies")
    rarest_first = sort_array(collect_list(struct("sets", "shingle"))).alias("shared")
    shared_shingles = (
        salted_join(doc_shingles, frequencies, "shingle")
        .groupBy("doc_id")
        .agg(rarest_first)
    )
    prefix_length = (
        _max_missing_shingles(col("size"), threshold) + _OVERLAP - col("private")
    )
    scan_cost = aggregate(
        "prefix.sets",
        lit(0).cast("bigint"),
        lambda acc, n: acc + least(n, lit(_LONG_LIST_COST)),
    )
    prefixes = (
        shared_shingles.join(
            sets.select("doc_id", F.size("shingles").alias("size")), "doc_id"
        )
        .withColumn("private", col("size") - F.size("shared"))
        .filter(prefix_length >= _OVERLAP)
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
        .withColumn("scan_cost", scan_cost)
        .select("doc_id", "private", "scan_cost", col("prefix.shingle").alias("prefix"))
    )
    prefixes = workspace.save(prefixes, "prefixes")
    workspace.discard(frequencies)
    return prefixes


def _build_postings(prefixes: DataFrame, light_up_to: int) -> DataFrame:
    """Build a posting for each prefix shingle and, for light prefixes, each 2-subset.

    ``evidence`` is the shingle overlap a set is credited with for finding another set in that
    list. It is 0 for light sets in single-shingle lists, where they are indexed only so that
    heavy sets can find them.
    """
    prefix = col("prefix")
    is_light = F.size(prefix) <= light_up_to

    def make_posting(key: Column, evidence: Column) -> Column:
        return struct(key.alias("list"), evidence.alias("evidence"))

    def make_subset_postings(last: Column, index: Column) -> Column:
        preceding = F.slice(prefix, 1, index)
        return transform(
            preceding, lambda first: make_posting(xxhash64(first, last), lit(_OVERLAP))
        )

    shingle_postings = transform(
        prefix, lambda shingle: make_posting(shingle, (~is_light).cast("int"))
    )
    subset_postings = flatten(transform(prefix, make_subset_postings))
    postings = when(is_light, concat(shingle_postings, subset_postings)).otherwise(
        shingle_postings
    )
    return prefixes.select("doc_id", "private", inline(postings))


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Keep the posting lists that can produce a candidate pair, and add each list's ``pivot``.

    The pivot is the set with the fewest ``private`` shingles, as the others tend to be edits of it.
    """
    pivot = F.min(struct("private", col("doc_id").alias("pivot"))).alias("best")
    pivots = (
        postings.groupBy("list")
        .agg(pivot, count("*").alias("sets"), F.max("evidence").alias("most"))
        .filter("sets > 1 AND most > 0")
        .select("list", "best.*")
    )
    return salted_join(postings.drop("private"), pivots, "list")


def _verify_against_pivots(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set with its best ``pivot``, which becomes its ``label`` if they are similar."""
    pivot = F.min(struct("private", "pivot"))["pivot"].alias("pivot")
    best_pivots = postings.groupBy("doc_id").agg(pivot)
    pairs = salted_join(best_pivots, sets.toDF("pivot", "other"), "pivot").join(
        sets, "doc_id"
    )
    overlap = F.size(array_intersect("shingles", "other")).cast("bigint")
    total_size = (F.size("shingles") + F.size("other")).cast("bigint")
    is_similar = overlap * (1 + threshold).numerator >= total_size * threshold.numerator
    return pairs.select(
        "doc_id",
        "pivot",
        when(is_similar, col("pivot")).otherwise(col("doc_id")).alias("label"),
        greatest(F.size("shingles"), lit(_MIN_WEIGHT)).alias("weight"),
    )


def _find_spanning_edges(
    postings: DataFrame,
    labelled: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to preserve the full graph's connected components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return spanning_edges(tile, threshold)

    tile_edges = _group_into_tiles(postings, labelled, sets, workspace).applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )
    return tile_edges.union(labelled.select("doc_id", "label"))


def _count_document_edges(
    postings: DataFrame,
    labelled: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Compute ``n_links`` per ``representative``: the degree of each document it represents."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        return count_edges(tile, threshold)

    copy_counts = members.groupBy("representative").count().toDF("doc_id", "copies")
    unlabelled = labelled.withColumn("label", lit(None).cast("bigint"))
    return (
        _group_into_tiles(
            postings, unlabelled, sets.join(copy_counts, "doc_id"), workspace
        )
        .applyInArrow(count_tile_edges, "doc_id bigint, links bigint")
        .union(copy_counts.select("doc_id", col("copies") - 1))
        .groupBy(col("doc_id").alias("representative"))
        .agg(F.sum("links").alias("n_links"))
    )


def _group_into_tiles(
    postings: DataFrame, labelled: DataFrame, sets: DataFrame, workspace: Workspace
) -> GroupedData:
    """Group sets into tiles covering the candidate pairs that share a list but not a label.

    The sets assigned to each pivot are hash-partitioned into size-bounded blocks. A tile is one
    block or a pair of blocks whose posting lists show enough overlap to contain such a pair.
    """
    keyed_sets = labelled.withColumn(
        "home", xxhash64("pivot", col("label") == col("pivot"))
    )
    bucket_counts = keyed_sets.groupBy("home").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("lanes")
    )
    block = xxhash64("home", pmod(xxhash64("doc_id"), "lanes")).alias("block")
    blocks = salted_join(keyed_sets, bucket_counts, "home").select(
        "doc_id", "label", block
    )
    blocks = workspace.save(blocks, "blocks")

    # A cell is the part of a posting list in one block. Its label is null unless its sets agree.
    common_label = when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    cells = (
        postings.join(blocks, "doc_id")
        .groupBy("list", "pivot", "block")
        .agg(common_label, F.max("evidence").alias("evidence"))
    )
    cells = workspace.save(cells, "cells")
    # If two cells are not known to be connected, at least one is not labelled with the list's
    # pivot, so one side of the join only needs those cells.
    unmatched_cells = cells.filter(~col("label").eqNullSafe(col("pivot"))).select(
        "list", struct("block", "label", "evidence").alias("stray")
    )
    is_canonical_pair = col("label").eqNullSafe(col("pivot")) | (
        col("block") <= col("stray.block")
    )
    block_cols = ("block", "stray.block")
    tiles = (
        salted_join(cells, unmatched_cells, "list")
        .filter(
            is_canonical_pair & coalesce(col("label") != col("stray.label"), lit(True))
        )
        .groupBy(least(*block_cols).alias("a"), greatest(*block_cols).alias("b"))
        .agg(F.sum(greatest("evidence", "stray.evidence")).alias("evidence"))
        .filter(col("evidence") >= _OVERLAP)
        .select("a", "b", explode(array_distinct(array("a", "b"))).alias("block"))
    )
    tiles = workspace.save(tiles, "tiles")
    candidate_sets = blocks.join(tiles.select("block").distinct(), "block").join(
        sets, "doc_id"
    )
    return salted_join(tiles, candidate_sets, "block").groupBy("a", "b")
