"""Pack document pieces into as few fixed-size training sequences as possible.

Uses the minimum bin slack heuristic: start a sequence with the longest remaining piece, solve a
subset-sum over the available lengths to fill it as tightly as possible, and remove those pieces.
This only needs a histogram of piece lengths, so one plan covers the whole corpus while its size
depends only on the capacity. Spark then ranks the pieces within each length, and the rank
determines each piece's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daytally.scratch import saved

PIECES_PER_LANE = 1_000


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each of ``pieces (doc_id, piece, length, ...)``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced; other columns are preserved. Every row gets its own slot,
    including duplicates and rows with a null id. Raises ValueError if any length is null or not
    between 1 and ``capacity``.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces do not have 1 to {capacity} tokens")
    slots = _slots(pieces.sparkSession, counts, capacity)
    relative_rank = col("number") - col("first_number")
    return (
        _number_within_length(pieces, counts)
        .join(broadcast(slots), "length")
        .filter(
            (relative_rank >= 0) & (relative_rank < col("sequences") * col("copies"))
        )
        .select(
            "row.*",
            expr("first_sequence + (number - first_number) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_rank % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``length``, ``ids``, and the pieces' ``doc_ids`` and ``offsets`` in
    order, which a trainer uses to build the attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, number of sequences) pairs, given the piece counts per length."""
    remaining = +Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        combination = Counter([longest]) + solve_subset_sum(
            available, capacity - longest
        )
        # Removing pieces cannot enable a tighter fit, so reuse this combination while possible.
        n_sequences = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        remaining -= Counter(
            {length: n_sequences * copies for length, copies in combination.items()}
        )
        yield combination, n_sequences


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit s of ``reachable`` is set if some subset sums to s. Lengths are tried in the given order
    until an exact fit is found, so passing them longest first saves short pieces for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        usable = min(count, capacity // length)
        batch_size = 1
        # Binary splitting: batches of 1, 2, 4, ... copies can represent any number of copies.
        while usable:
            copies = min(batch_size, usable)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & capacity_mask
            usable = usable - copies
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, copies, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _slots(spark: SparkSession, counts: Mapping[int, int], capacity: int) -> DataFrame:
    """Build the packing plan as a table mapping rank ranges within each length to sequences."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for combination, n_sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in combination.items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    first_sequence,
                    n_sequences,
                    copies,
                    offset,
                )
            )
            assigned_counts[length] += n_sequences * copies
            offset += length * copies
        first_sequence += n_sequences
    columns = [
        "length",
        "first_number",
        "first_sequence",
        "sequences",
        "copies",
        "first_offset",
    ]
    return _integer_table(spark, columns, rows)


def _number_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return each piece as a ``row`` with its ``length`` and rank (``number``) within that length.

    Lengths can be heavily skewed, especially towards full-capacity pieces. Each length is
    therefore hashed into buckets, which are ranked independently and then offset by the total
    size of the preceding buckets.
    """
    bucket_counts = [
        (length, -(-count // PIECES_PER_LANE)) for length, count in counts.items()
    ]
    bucket_counts_df = _integer_table(
        pieces.sparkSession, ["length", "lanes"], bucket_counts
    )
    bucket = pmod(xxhash64("row.doc_id", "row.piece"), "lanes").alias("lane")
    bucketed = (
        pieces.select("length", struct("*").alias("row"))
        .join(broadcast(bucket_counts_df), "length")
        .select("length", bucket, "row")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane").count().withColumn("shift", preceding_count)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        bucketed.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_offsets, ["length", "lane"])
        .select("row", "length", (col("shift") + col("place")).alias("number"))
    )


def _integer_table(
    spark: SparkSession, columns: list[str], rows: list[tuple]
) -> DataFrame:
    arrays = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(columns))
    ]
    return spark.createDataFrame(pa.table(arrays, columns))
