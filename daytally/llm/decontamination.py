"""Find and remove training documents that quote benchmark items.

Every task builds word-level suffix arrays over shards of its documents, and binary-searches each
suffix of the benchmark in them. An occurrence of a whole window of words is extended to the
longest verbatim match at that place. Texts are never shuffled, and words are compared exactly.

The benchmark reaches the tasks in blocks of bounded size, with one pass over the corpus for each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from daytally.llm.arrays import (
    apply_in_chunks,
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
    to_struct_array,
    ragged_indices,
)
from daytally.llm.suffix_array import SENTINEL, SuffixArray
from daytally.llm.words import NOT_ALPHANUMERIC, split_words
from daytally.scratch import saved

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_SHARD_BYTES = 4 << 20
_OCCURRENCE_BATCH_SIZE = 1 << 20
# Follows each benchmark item. It equals no symbol of a shard, not even a barrier.
_ITEM_END = -1
_SEARCH_RESULT_SCHEMA = (
    "n_words bigint, "
    "matches array<struct<doc_word bigint, length bigint, item_id string, item_word bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where each of ``docs (doc_id, text)`` quotes ``benchmark (item_id, text)``.

    A quote is at least ``window`` consecutive words of an item, or all of a shorter item, whatever
    their ASCII case and punctuation. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside
    quotes), ``item_ids`` (as sorted strings) and ``matches``: each quote at its full ``length``,
    with its first ``doc_word`` and ``item_word``, from 0.

    Null and wordless texts match nothing. Rows equal in id and text count once, on either side;
    rows that share only an id, null or not, stay apart. An item without an id is matched, but
    is missing from ``item_ids``.
    """
    passes = [
        docs.select("doc_id", xxhash64("text").alias("version"), search.alias("found"))
        for search in _build_search_columns(benchmark, window, block_bytes)
    ]
    matches = sort_array(flatten(collect_set("found.matches")))
    found = (
        reduce(DataFrame.unionByName, passes)
        .groupBy("doc_id", "version")
        .agg(F.max("found.n_words").alias("n_words"), matches.alias("matches"))
    )
    return found.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """For each item quoted in a result of :func:`find_contamination`, its longest quote anywhere.

    Of equally long quotes, the first in the document with the smallest id is given.
    """
    quotes = contamination.select("doc_id", inline("matches"))
    best = F.min(
        struct((-col("length")).alias("order"), "doc_id", "doc_word", "item_word")
    )
    return (
        quotes.groupBy("item_id")
        .agg(
            count("*").alias("n_quotes"),
            F.max("length").alias("length"),
            best.alias("best"),
        )
        .select(
            "item_id",
            "n_quotes",
            "length",
            "best.doc_id",
            "best.doc_word",
            "best.item_word",
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` without a quote, unchanged. Each row is judged by its own text."""
    for number, search in enumerate(
        _build_search_columns(benchmark, window, block_bytes)
    ):
        if number:
            docs = saved(docs, "decontaminated")
        docs = docs.filter(F.size(search["matches"]) == 0)
    return docs


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items as symbols, which number the words of ``vocabulary`` from 1."""

    item_ids: pa.Array
    word_counts: np.ndarray
    vocabulary: pa.Array
    symbols: np.ndarray


def _build_search_columns(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """For each block of the benchmark, at least one, an expression that searches ``text``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    context = benchmark.sparkSession.sparkContext

    def search_for(items: list[Row]) -> Column:
        block = context.broadcast(vars(_encode_block(items)))

        @arrow_udf(_SEARCH_RESULT_SCHEMA)
        def search_shards(texts: pa.Array) -> pa.Array:
            search = partial(_search_shard, _BenchmarkBlock(**block.value), window)
            return apply_in_chunks(search, texts, _SHARD_BYTES)

        return search_shards("text")

    distinct = benchmark.select(col("item_id").cast("string"), "text").distinct()
    size = octet_length(concat_ws(" ", "item_id", "text")).alias("size")
    items, filled = [], 0
    for item in distinct.select("*", size).toLocalIterator():
        if items and filled + item.size > block_bytes:
            yield search_for(items)
            items, filled = [], 0
        items.append(item)
        filled += item.size
    yield search_for(items)


def _encode_block(items: list[Row]) -> _BenchmarkBlock:
    words = split_words(
        pa.array([item.text for item in items], pa.string()), NOT_ALPHANUMERIC
    )
    coded = words.as_arrow().dictionary_encode()
    symbols = np.insert(
        coded.indices.to_numpy() + 1, np.cumsum(words.counts), _ITEM_END
    )
    item_ids = pa.array([item.item_id for item in items], pa.string())
    return _BenchmarkBlock(item_ids, words.counts, coded.dictionary, symbols)


def _search_shard(block: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    # No quote runs across a word that the benchmark lacks, so such words are barriers too.
    known = pc.add(pc.index_in(words.as_arrow(), block.vocabulary), 1).fill_null(
        SENTINEL
    )
    shard = SuffixArray(np.insert(known.to_numpy(), np.cumsum(words.counts), SENTINEL))
    in_shard, in_block, length = _maximal_matches(shard, block, window)
    text, doc_word = _locate(in_shard, words.counts)
    item, item_word = _locate(in_block, block.word_counts)
    matches = to_struct_array(
        doc_word=doc_word,
        length=length,
        item_id=block.item_ids.take(item),
        item_word=item_word,
    )
    per_text = np.bincount(text, minlength=len(texts))
    return to_struct_array(
        n_words=words.counts, matches=to_list_array(matches, per_text)
    )


def _maximal_matches(
    shard: SuffixArray, block: _BenchmarkBlock, window: int
) -> np.ndarray:
    """Three rows: each match's start in the shard and in the block, and its length; by start."""
    counts = block.word_counts
    item, place = ragged_indices(np.maximum(counts - window + 1, counts > 0))
    suffixes = lengths_to_offsets(counts + 1)[item] + place
    needed = np.minimum(counts, window)[item]
    low, high = shard.find(block.symbols, suffixes, needed)
    found = [np.zeros((3, 0), np.int64)]
    for part in slices_by_size(high - low, _OCCURRENCE_BATCH_SIZE):
        suffix, nth = ragged_indices(high[part] - low[part])
        here = shard.order[low[part][suffix] + nth]
        there = suffixes[part][suffix]
        # An occurrence that extends to the left belongs to the match of an earlier suffix.
        begins = shard.symbols[here - 1] != block.symbols[there - 1]
        here = here[begins]
        there = there[begins]
        length = needed[part][suffix][begins]
        growing = np.arange(len(here))
        while len(growing):
            reach = length[growing]
            same = (
                shard.symbols[here[growing] + reach]
                == block.symbols[there[growing] + reach]
            )
            growing = growing[same]
            length[growing] += 1
        found.append(np.stack([here, there, length]))
    matches = np.concatenate(found, axis=1)
    return matches[:, np.lexsort(matches[::-1])]


def _locate(
    positions: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The text and the word at positions in texts that are each followed by one more symbol."""
    starts = lengths_to_offsets(word_counts + 1)
    text = np.searchsorted(starts, positions, "right") - 1
    return text, positions - starts[text]


def _count_covered_words(matches: Column) -> Column:
    """The number of words in at least one of ``matches``, which are sorted by their start."""

    def add(so_far: Column, match: Column) -> Column:
        reach = greatest(so_far["reach"], match["doc_word"] + match["length"])
        gained = reach - greatest(so_far["reach"], match["doc_word"])
        return struct(reach.alias("reach"), (so_far["words"] + gained).alias("words"))

    zero = lit(0).cast("bigint")
    return aggregate(matches, struct(zero.alias("reach"), zero.alias("words")), add)[
        "words"
    ]
