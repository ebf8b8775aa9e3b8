"""Remove every long substring that occurs more than once in a corpus, using prefix doubling.

1. Suffixes start at anchors (see :mod:`daytally.llm.anchors`), about one position in thirty. The
   initial rank of a suffix is the hash of its first phrase.
2. Spark sorts the suffixes by rank and reranks them. Suffixes with a unique rank are dropped.
   The rest are paired with the rank 1, 2, 4, ... phrases ahead and sorted again, until they are
   unique or their rank covers their entire core.
3. Suffixes that remain tied have identical cores. Comparing the few bytes flanking each core
   determines exactly which windows repeat.

Identical documents are deduplicated before their suffixes are sorted. The sort uses range
partitioning with position as the tie-breaker to avoid skew, so even a passage shared by a third of
the corpus is spread over enough tasks. Phrases and flanks are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    collect_list,
    count,
    count_if,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    zeroifnull,
    zip_with,
)

from daytally.llm.anchors import MIN_WINDOW_BYTES, find_anchors
from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    hash_rows,
    in_duplicate_run,
    chunk_slices,
    duplicate_masks,
    run_starts,
    ragged_indices,
)
from daytally.llm.workspace import Workspace, broadcast_if_small, deduplicate_by_doc_id
from daytally.operators.skew import salted_join

MIN_BYTES = 200

_PORTION_BYTES = 1 << 18
_BLOCK_ROWS = 10_000
_SIGN_BIT = np.int64(-1 << 63)
_SUFFIX_SCHEMA = "doc_id bigint, phrase int, core_phrases int, rank bigint"
_CORE_SCHEMA = "known int, block bigint, rank bigint"
_CONTEXT_SCHEMA = "start int, lead int, windows int, core_bytes int, flanks binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes from ``docs (doc_id, text)``.

    Texts are treated as UTF-8. All occurrences are removed, including overlapping ones within a
    document, but matches never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` as ``(start, end)``, the ``kept`` bytes, and those bytes decoded as
    ``text``, with partially removed characters replaced by U+FFFD.

    Null texts are treated as empty, and nothing is removed from texts shorter than ``min_bytes``.
    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the
    lexicographically greatest text.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    texts = deduplicate_by_doc_id(docs)
    with Workspace(docs.sparkSession) as workspace:
        duplicates = _find_exact_duplicates(texts, min_bytes, workspace)
        redundant_ids = broadcast_if_small(
            duplicates.filter("doc_id != first").select("doc_id")
        )
        distinct_texts = texts.join(redundant_ids, "doc_id", "anti")
        tied_cores = _find_tied_cores(
            distinct_texts.mapInArrow(
                partial(_generate_suffixes, min_bytes), _SUFFIX_SCHEMA
            ),
            workspace,
        )
        ranges = _find_repeated_ranges(
            tied_cores, texts, min_bytes, workspace
        ).unionByName(duplicates.drop("first"))
        spans = workspace.hand_over(_merge_spans(ranges), "repeated-spans")
    (n_spans,) = spans.agg(zeroifnull(F.sum(size("spans")))).first()
    empty_spans = array().cast(spans.schema["spans"].dataType)
    return (
        texts.join(broadcast_if_small(spans, n_spans), "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            coalesce("spans", empty_spans).alias("spans"),
            F.col("text").cast("binary").alias("kept"),
        )
        .withColumn("kept", _remove_spans(F.col("kept"), F.col("spans")))
        .withColumn("text", make_valid_utf8(F.col("kept").cast("string")))
    )


def _find_exact_duplicates(
    texts: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the ``start`` and ``end`` of each duplicated text of at least ``min_bytes`` bytes.

    ``first`` is the lowest ``doc_id`` in the text's duplicate group.
    """
    digests = texts.select(
        "doc_id",
        lit(0).alias("start"),
        octet_length("text").alias("end"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests = workspace.save(digests.filter(F.col("end") >= min_bytes), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = salted_join(digests, groups.filter("n > 1"), "digest")
    return workspace.save(duplicates.drop("digest", "n"), "copies")


def _generate_suffixes(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in chunk_slices(batch["text"], _PORTION_BYTES):
            phrases = find_anchors(batch["text"][text_slice], min_bytes).phrases()
            doc_id = batch["doc_id"][text_slice].take(phrases.pop("text"))
            rank = phrases.pop("hash")
            yield pa.record_batch({"doc_id": doc_id, **phrases, "rank": rank})


def _find_tied_cores(suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Run prefix doubling and return each document's ``cores`` that may match another core.

    The ``known`` column is the prefix length, in phrases, that the ranks cover. Identical cores
    finish in the same pass.
    """
    rank_tables = []
    finished = []
    prefix_length = 1
    keys = ["rank"]
    while True:
        sorted_suffixes = suffixes.repartitionByRange(
            *keys, "doc_id", "phrase"
        ).sortWithinPartitions(keys)
        reranked = sorted_suffixes.withColumn(
            "place", monotonically_increasing_id()
        ).mapInArrow(partial(_rerank, keys), f"{_SUFFIX_SCHEMA}, block bigint")
        rank_tables.append(ranks := workspace.save(reranked, "ranks"))
        covers_core = F.col("core_phrases") <= prefix_length
        finished.append(
            ranks.filter(covers_core).withColumn("known", lit(prefix_length))
        )
        if (unfinished := ranks.filter(~covers_core)).isEmpty():
            break
        # In a suffix's final pass, the two halves overlap so the prefix ends where the core does.
        next_phrase = F.col("phrase") + least(
            lit(prefix_length), F.col("core_phrases") - prefix_length
        )
        next_ranks = ranks.select(
            "doc_id", F.col("phrase").alias("at"), F.col("rank").alias("next")
        )
        paired = unfinished.withColumn("at", next_phrase).join(
            next_ranks, ["doc_id", "at"]
        )
        suffixes = paired.drop("at", "block")
        prefix_length = 2 * prefix_length
        keys = ["rank", "next"]

    cores = collect_list(struct("phrase", "known", "block", "rank")).alias("cores")
    tied_cores = workspace.save(
        reduce(DataFrame.unionByName, finished).groupBy("doc_id").agg(cores), "cores"
    )
    workspace.discard(*rank_tables)
    return tied_cores


def _rerank(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank sorted suffixes by the position of the first row with equal keys, dropping unique ones.

    Rows are processed in blocks. Ties at either block boundary may continue in other blocks, so
    those rows are kept and given a negative rank, hashed from their keys so that all blocks agree.
    """
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            key_columns, position = [block[key].to_numpy() for key in keys], block[
                "place"
            ].to_numpy()
            is_run_start = run_starts(*key_columns)
            rank = np.maximum.accumulate(position * is_run_start)
            on_boundary = (rank == rank[0]) | (rank == rank[-1])
            rank[on_boundary] = (
                hash_rows(*(col[on_boundary] for col in key_columns)).view(np.int64)
                | _SIGN_BIT
            )
            ranked = block.select(["doc_id", "phrase", "core_phrases"])
            ranked = ranked.append_column("rank", pa.array(rank))
            ranked = ranked.append_column(
                "block", pa.array(np.full_like(rank, position[0]))
            )
            yield ranked.filter(on_boundary | in_duplicate_run(is_run_start))


def _find_repeated_ranges(
    tied_cores: DataFrame, texts: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return overlapping ``(doc_id, start, end)`` ranges covering exactly the repeated windows."""
    candidate_texts = texts.join(
        broadcast_if_small(tied_cores.select("doc_id")), "doc_id", "semi"
    )
    contexts = candidate_texts.join(tied_cores, "doc_id").mapInArrow(
        partial(_extract_anchor_contexts, min_bytes),
        f"doc_id bigint, {_CORE_SCHEMA}, {_CONTEXT_SCHEMA}",
    )

    def compare_windows(block: pa.Table) -> pa.Table:
        return _compare_windows(block, min_bytes)

    schema = "doc_id bigint, start bigint, end bigint, fingerprint bigint"
    ranges = contexts.groupBy("known", "block").applyInArrow(compare_windows, schema)
    ranges = workspace.save(ranges, "windows")
    unresolved = ranges.filter(F.col("fingerprint").isNotNull())
    duplicate_fingerprints = (
        unresolved.groupBy("fingerprint").count().filter("count > 1")
    )
    cross_block_matches = unresolved.join(duplicate_fingerprints, "fingerprint", "semi")
    return (
        ranges.filter(F.col("fingerprint").isNull())
        .unionByName(cross_block_matches)
        .drop("fingerprint")
    )


def _extract_anchor_contexts(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in chunk_slices(batch["text"], _PORTION_BYTES):
            docs = batch[text_slice]
            anchors = find_anchors(docs["text"], min_bytes)
            cores = docs["cores"].flatten()
            doc_indices, _ = ragged_indices(docs["cores"].value_lengths().to_numpy())
            # Every byte in a long single-character run is an anchor, so a text may need many batches.
            for start in range(0, len(cores), _BLOCK_ROWS):
                doc_idx = doc_indices[start : start + _BLOCK_ROWS]
                phrase, prefix_length, block, rank = cores.slice(
                    start, _BLOCK_ROWS
                ).flatten()
                context = anchors.surroundings(doc_idx, phrase.to_numpy())
                core = dict(
                    doc_id=docs["doc_id"].take(doc_idx),
                    known=prefix_length,
                    block=block,
                    rank=rank,
                )
                yield pa.record_batch(core | context).filter(context["windows"] > 0)


def _compare_windows(block: pa.Table, min_bytes: int) -> pa.Table:
    """Find the repeated windows among the anchors in one block of ranks.

    Repeats are returned as ranges with a null fingerprint. For ties that may continue in other
    blocks, each distinct window is also emitted once with its fingerprint, to be counted across
    blocks.
    """
    doc_id, prefix_length, rank, start, lead, window_counts, core_bytes = (
        block[name].to_numpy().astype(np.int64)
        for name in (
            "doc_id",
            "known",
            "rank",
            "start",
            "lead",
            "windows",
            "core_bytes",
        )
    )
    flanks, offsets = to_byte_buffers(block["flanks"].combine_chunks())
    anchor_idx, window_idx = ragged_indices(window_counts)
    flank_hash = _rolling_hashes(
        flanks, offsets[anchor_idx] + window_idx, (min_bytes - core_bytes)[anchor_idx]
    )
    core_hash = hash_rows(rank, prefix_length, core_bytes)[anchor_idx]
    fingerprint = hash_rows(core_hash, lead[anchor_idx] - window_idx, flank_hash).view(
        np.int64
    )
    is_repeated, is_representative = duplicate_masks(fingerprint)

    # An anchor's windows overlap, so its first and last repeated windows cover all the others.
    repeated_idx = np.flatnonzero(is_repeated)
    is_range_start = run_starts(anchor_idx[repeated_idx])
    unresolved_idx = np.flatnonzero(is_representative & (rank < 0)[anchor_idx])
    first = np.concatenate([repeated_idx[is_range_start], unresolved_idx])
    last = np.concatenate([repeated_idx[np.roll(is_range_start, -1)], unresolved_idx])
    return pa.table(
        {
            "doc_id": doc_id[anchor_idx[first]],
            "start": start[anchor_idx[first]] + window_idx[first],
            "end": start[anchor_idx[last]] + window_idx[last] + min_bytes,
            "fingerprint": pa.array(
                fingerprint[first], mask=np.arange(len(first)) < is_range_start.sum()
            ),
        }
    )


def _rolling_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of overlapping byte ranges, in constant time per range."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * np.cumprod(np.full(len(data), GOLDEN_GAMMA)), out=prefix_sums[1:])
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * np.cumprod(
        np.full(len(data), inverse)
    )[starts]


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(
            "doc_id",
            "start",
            "end",
            (F.col("start") > max_previous_end).alias("after_gap"),
        )
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` that lie outside ``spans``."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], length(data).cast("bigint"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
