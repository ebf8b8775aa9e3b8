"""Score toxicity with logistic regression over hashed unigrams, bigrams and skip-grams.

Weights are learned with FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates let a
rare insult be learned from a few examples while the weights of common words converge, and L1
regularisation keeps most weights at exactly zero. Only nonzero weights are broadcast for scoring.

Each feature present in a text is scaled by its absolute log-count ratio (Wang and Manning, 2012),
which prevents hundreds of neutral words from outweighing the few informative ones.

In each epoch, every shard of the examples runs FTRL from the same state, and Spark sums the
resulting updates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from daytally.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffers,
    apply_in_chunks,
    mix64,
    lengths_to_offsets,
    run_starts,
    ragged_indices,
)
from daytally.llm.words import NOT_ALPHANUMERIC, split_words
from daytally.llm.workspace import Workspace, broadcast_if_small, shuffles_released

MAX_TRAINING_ROWS = 40_000

_PORTION_BYTES = 1 << 20
_SHARD_BYTES = 32 << 20
_STATE_BLOCKS = 256
# Word pairs are bigrams (distance 1) and skip-grams (distance 2).
_PAIR_DISTANCES = (1, 2)
# Index of the bias feature, which is present in every text.
_INTERCEPT = 0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    Words and word pairs each have ``2 ** bits`` hash slots. Pair feature values are scaled by
    ``pair_value``: pairs are far more numerous, so they should need more evidence to gain a weight.
    """

    bits: int = 20
    pair_value: float = 0.25
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 4

    @property
    def slots(self) -> int:
        return 2 << self.bits

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Apply the proximal step to the summed adjusted (``z``) and squared (``n``) gradients."""
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the nonzero feature ``slots`` and their log-odds ``weights``."""

    bits: int
    slots: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model to predict ``labels (doc_id, toxic)`` from ``docs (doc_id, text)``.

    At most ``max_training_rows`` labelled ids are sampled by hash. Null ids and labels are
    skipped, an id with multiple labels is toxic if any is positive, and every row of ``docs`` with
    a sampled id is a training example. With no examples, the model scores every text 0.5.
    """
    labelled = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .withColumn("lot", xxhash64("doc_id"))
    )

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            partial(_packed_features, settings.bits), texts, _PORTION_BYTES
        )

    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.save(
            labelled.orderBy("lot", "doc_id").limit(max_training_rows), "sample"
        )
        examples = docs.select("doc_id", "text").join(
            broadcast_if_small(sample), "doc_id"
        )
        examples = examples.select(
            "lot", "toxic", extract_features("text").alias("features")
        )
        examples = workspace.save(examples, "examples")
        (total_bytes,) = examples.agg(zeroifnull(F.sum(length("features")))).first()
        shards = examples.withColumn(
            "shard", pmod("lot", lit(total_bytes // _SHARD_BYTES + 1))
        )

        values = _feature_values(
            _sum_over_shards(shards, settings, _count_features), settings
        )
        state = np.zeros((2, settings.slots), np.float32)
        for _ in range(settings.epochs):
            state = state + _sum_over_shards(
                shards, settings, _run_ftrl_epoch, values, state
            )
    weights = settings.weights(*state) * values
    return ToxicityModel(settings.bits, np.flatnonzero(weights), weights[weights != 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of ``docs (doc_id, text)``.

    Each score uses the row's full text and is independent of other rows. Null and empty texts are
    scored from the intercept alone.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.bits, model.slots, model.weights)
    )

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        bits, slots, nonzero_weights = model_broadcast.value
        weights = np.zeros(2 << bits, np.float32)
        weights[slots] = nonzero_weights
        return apply_in_chunks(
            partial(_score_texts, bits, weights), texts, _PORTION_BYTES
        )

    return docs.select("doc_id", predict_toxicity("text").alias("score"))


def _hash_features(bits: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature slots as a flat array with per-text offsets."""

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(
            (hashes >> np.uint64(64 - bits)).view(np.int64), _INTERCEPT + 1
        )

    words = split_words(texts, NOT_ALPHANUMERIC)
    hashes, (text_idx, _) = words.hashes(), ragged_indices(words.counts)
    keys = [np.arange(len(texts)) << 32 | _INTERCEPT, text_idx << 32 | to_slots(hashes)]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + np.uint64(distance)
        )
        in_same_text = text_idx[:-distance] == text_idx[distance:]
        keys.append(
            (text_idx[distance:] << 32 | 1 << bits | to_slots(pair_hashes))[
                in_same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    return keys.astype(np.int32), lengths_to_offsets(np.bincount(keys >> 32))


def _packed_features(bits: int, texts: pa.Array) -> pa.Array:
    slots, offsets = _hash_features(bits, texts)
    return to_binary_array(slots.view(np.uint8), offsets * slots.itemsize)


def _score_texts(bits: int, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    slots, offsets = _hash_features(bits, texts)
    return pa.array(
        _sigmoid(np.add.reduceat(weights[slots], offsets[:-1], dtype=float))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _feature_values(counts: np.ndarray, settings: FtrlConfig) -> np.ndarray:
    """Compute absolute log-count ratios from clean and toxic feature counts, scaled to around 1."""
    class_priors = (counts[:, [_INTERCEPT]] + 1) / (counts[:, _INTERCEPT].sum() + 2)
    log_clean, log_toxic = np.log1p(counts / class_priors)
    values = abs(log_toxic - log_clean) / 3
    values[1 << settings.bits :] *= settings.pair_value
    values[_INTERCEPT] = 1
    return values


def _count_features(
    settings: FtrlConfig, examples: list[tuple[np.ndarray, bool]]
) -> np.ndarray:
    counts = np.zeros((2, settings.slots), np.float32)
    for slots, is_toxic in examples:
        counts[int(is_toxic), slots] += 1
    return counts


def _run_ftrl_epoch(
    settings: FtrlConfig,
    examples: list[tuple[np.ndarray, bool]],
    values: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Run one FTRL epoch over ``examples`` and return the delta to ``state`` (rows z and n)."""
    z, n = new_state = state.copy()
    for slots, is_toxic in examples:
        x, n_before = values[slots], n[slots]
        weights = settings.weights(z[slots], n_before)
        gradient = (_sigmoid(weights @ x) - is_toxic) * x
        n[slots] = n_after = n_before + gradient * gradient
        z[slots] += (
            gradient - (np.sqrt(n_after) - np.sqrt(n_before)) / settings.alpha * weights
        )
    return new_state - state


def _sum_over_shards(
    shards: DataFrame, settings: FtrlConfig, shard_fn: Callable, *arrays: np.ndarray
) -> np.ndarray:
    """Sum ``shard_fn(settings, examples, *arrays)`` over all shards into a ``(2, slots)`` array."""
    arrays_broadcast = shards.sparkSession.sparkContext.broadcast(arrays)

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("features", "ascending")])
        data, offsets = to_byte_buffers(shard["features"].combine_chunks())
        features = (data[start:end].view(np.int32) for start, end in pairwise(offsets))
        result = shard_fn(
            settings,
            list(zip(features, shard["toxic"].to_pylist())),
            *arrays_broadcast.value,
        )
        blocks = [
            block.tobytes() for block in np.array_split(result.ravel(), _STATE_BLOCKS)
        ]
        shard_ids = pa.repeat(shard["shard"][0], len(blocks))
        return pa.table(
            {"block": range(len(blocks)), "shard": shard_ids, "numbers": blocks}
        )

    def sum_block(block: pa.Table) -> pa.Table:
        data, _ = to_byte_buffers(block.sort_by("shard")["numbers"].combine_chunks())
        total = data.view(np.float32).reshape(len(block), -1).sum(axis=0)
        return pa.table({"block": block["block"][:1], "numbers": [total.tobytes()]})

    shard_results = shards.groupBy("shard").applyInArrow(
        process_shard, "block long, shard long, numbers binary"
    )
    with shuffles_released(shards.sparkSession):
        sums = (
            shard_results.groupBy("block")
            .applyInArrow(sum_block, "block long, numbers binary")
            .collect()
        )
    arrays_broadcast.destroy()
    if not sums:
        return np.zeros((2, settings.slots), np.float32)
    return np.frombuffer(
        b"".join(row.numbers for row in sorted(sums)), np.float32
    ).reshape(2, -1)
