"""Score texts with a context-mixing model, as used by the PAQ compressors.

Every bit of a text is predicted from the preceding bytes, in four stages:

1. For each context order, a hash table gives how often the bit was 0 and 1 in the corpus.
2. A logistic mixer computes a weighted sum of their log odds. A gate selects the weights based on
   the bit position and the observation count of the longest context.
3. An adaptive probability map (APM) calibrates the mixer's output.
4. A final mixer adapts online while scoring the text. It is reset for every text, so a score does
   not depend on neighboring rows.

The corpus is first aggregated into byte n-gram counts. Stages 2 and 3 are trained online on all
distinct n-grams, in parallel shards whose weights are averaged. Texts are normalized by lowercasing
A-Z, joining words with single spaces and appending an end-of-text marker.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.llm.learning import sigmoid
from vacanta.llm.texts import (
    CHUNK_BYTES,
    Columns,
    lengths_to_offsets,
    count_keys,
    map_partitions,
    apply_text_udf,
    mix_hashes,
)
from vacanta.scratch import ScratchSpace

# This byte never occurs in UTF-8. It marks the end of a text and pads its initial context.
_PADDING_BYTE = b"\xff"
_MAX_ORDER = 7

_PRIOR_COUNT = 0.25
_CONFIDENCE_THRESHOLDS = np.array([1, 3, 16, 256], np.float32)
_NUM_GATES = 8 * (len(_CONFIDENCE_THRESHOLDS) + 1)
_CALIBRATION_STEPS = 25

_NGRAMS_PER_SHARD = 2**17
_NGRAMS_PER_BATCH = 256
_CORPUS_LEARNING_RATE = 0.1
_BLOCK_BYTES = 512
_ONLINE_LEARNING_RATE = np.float32(5e-5)


class _MixerInputs(NamedTuple):
    """Mixer features and target bits, indexed by (n-gram, bit); ``log_odds`` adds an order axis."""

    log_odds: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


class _Mixer(NamedTuple):
    """Mixer ``weights`` by gate and order; APM ``corrections`` by partial byte and log-odds bin."""

    weights: np.ndarray
    corrections: np.ndarray

    def predict(
        self, inputs: _MixerInputs
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed log odds of a 1 bit, their APM indices, and the calibrated log odds."""
        logits = np.einsum(
            "gbo,gbo->gb", inputs.log_odds, self.weights.take(inputs.gates, 0)
        )
        bins = (
            np.rint(logits + _CALIBRATION_STEPS // 2)
            .clip(0, _CALIBRATION_STEPS - 1)
            .astype(np.int64)
        )
        apm_indices = inputs.nodes * _CALIBRATION_STEPS + bins
        return logits, apm_indices, logits + self.corrections[apm_indices]

    def learn(
        self, inputs: _MixerInputs, counts: np.ndarray, learning_rate: float
    ) -> None:
        """Update each gate and APM entry with one step along its count-weighted mean gradient."""
        logits, apm_indices, calibrated_logits = self.predict(inputs)
        sample_weights = np.repeat(counts, 8)

        def weighted_mean_by(
            groups: np.ndarray, values: np.ndarray, num_groups: int
        ) -> np.ndarray:
            sums = np.bincount(
                groups.ravel(), sample_weights * values.ravel(), num_groups
            )
            return sums / (np.bincount(groups.ravel(), sample_weights, num_groups) + 8)

        gradients = (inputs.bits - sigmoid(logits))[..., None] * inputs.log_odds
        for order in range(self.weights.shape[1]):
            self.weights[:, order] += learning_rate * weighted_mean_by(
                inputs.gates, gradients[..., order], _NUM_GATES
            )
        errors = inputs.bits - sigmoid(calibrated_logits)
        self.corrections[:] += learning_rate * weighted_mean_by(
            apm_indices, errors, len(self.corrections)
        )


@dataclass(frozen=True)
class ContextModel:
    """A trained model. ``table`` holds the counts of 0 and 1 bits for each hashed context."""

    orders: tuple[int, ...]
    table: Broadcast
    mixer: _Mixer

    def score(self, text_column: str = "text") -> Column:
        """Return a struct of ``score`` (log10 probability of the full text) and ``bits_per_byte``.

        A null or blank text is scored as just the end-of-text marker, which counts as one byte.
        """
        schema = "score double, bits_per_byte double"
        return apply_text_udf(
            self._score, schema, text_column, max_bytes=4 * CHUNK_BYTES
        )

    def next_byte(self, context: bytes) -> np.ndarray:
        """Return next-byte probabilities for a text prefix, without online adaptation."""
        packed_context = int.from_bytes(
            (_PADDING_BYTE * _MAX_ORDER + context)[-_MAX_ORDER:], "little"
        )
        ngrams = np.array(
            [byte << 56 | packed_context for byte in range(256)], np.uint64
        )
        return sigmoid(self._odds_of_truth(ngrams)[..., 0].astype(float)).prod(axis=1)

    def _score(self, texts: pa.Array) -> Columns:
        ngrams, offsets = _pack_ngrams(texts, max(self.orders))
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        logits = np.empty((len(unique_ngrams), 8, len(self.orders) + 1), np.float32)
        for start in range(0, len(unique_ngrams), 4096):
            logits[start : start + 4096] = self._odds_of_truth(
                unique_ngrams[start : start + 4096]
            )
        nats = np.array(
            [
                _compute_code_length(logits, indices[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        bits_per_byte = nats / math.log(2) / np.diff(offsets)
        return {"score": -nats / math.log(10), "bits_per_byte": bits_per_byte}

    def _odds_of_truth(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log odds of each observed bit: the calibrated value, then one per order."""
        inputs = _compute_mixer_inputs(ngrams, self.orders, self.table.value)
        *_, calibrated_logits = self.mixer.predict(inputs)
        signs = (2 * inputs.bits - 1).astype(np.float32)
        return np.dstack([calibrated_logits, inputs.log_odds]) * signs[..., None]


def train_context_model(
    docs_df: DataFrame, orders: Sequence[int] = (0, 1, 2, 3, 4), table_bits: int = 22
) -> ContextModel:
    """Train on every text in ``docs_df``, including duplicates. Nulls are treated as empty.

    ``orders`` are the context lengths in bytes, at most 7. All orders share a hash table of
    2^``table_bits`` 8-byte slots, which every task holds in memory. A model trained on an empty
    corpus scores 8 bits per byte.
    """
    orders = tuple(sorted(orders))
    if not 0 <= orders[0] <= orders[-1] <= _MAX_ORDER:
        raise ValueError(f"context orders must lie between 0 and {_MAX_ORDER}")
    with ScratchSpace() as scratch:
        counts_df = count_keys(
            docs_df, lambda texts: _pack_ngrams(texts, orders[-1])[0], "gram"
        )
        ngrams_df = scratch.table(counts_df, "ngrams")
        table = docs_df.sparkSession.sparkContext.broadcast(
            _count_bits(ngrams_df, orders, table_bits)
        )
        return ContextModel(orders, table, _train_mixer(ngrams_df, orders, table))


def _pack_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams packed as uint64 values, and the offsets of each text.

    The target byte is the most significant byte, followed by ``order`` context bytes.
    """
    streams = [
        _PADDING_BYTE * _MAX_ORDER + b" ".join(text.lower().split()) + _PADDING_BYTE
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    windows = [
        np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,)) for stream in streams
    ]
    ngrams = np.concatenate(windows)
    ngrams &= np.uint64(2**64 - 256 ** (_MAX_ORDER - order))
    return ngrams, lengths_to_offsets([len(window) for window in windows])


def _hash_contexts(
    ngrams: np.ndarray, orders: Sequence[int], table_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash table slots indexed by (n-gram, bit, order), bit-tree nodes, and target bits.

    A node encodes the preceding bits of the current byte, prefixed with a sentinel 1 bit.
    """
    prefixed_bytes = (ngrams >> np.uint64(56)).astype(np.int64)[:, None] | 256
    nodes = prefixed_bytes >> np.arange(8, 0, -1)
    bits = prefixed_bytes >> np.arange(7, -1, -1) & 1
    masks = np.array([256**7 - 256 ** (7 - order) for order in orders], np.uint64)
    contexts = ngrams[:, None] & masks | np.array(orders, np.uint64) << np.uint64(56)
    buckets = (mix_hashes(contexts) % np.uint64(table_size)).astype(np.int64)
    return buckets[:, None, :] ^ nodes[:, :, None], nodes, bits


def _count_bits(
    ngrams_df: DataFrame, orders: Sequence[int], table_bits: int
) -> np.ndarray:
    table_size = 2**table_bits

    def count_partition_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bit_counts = np.zeros(2 * table_size, np.int64)
        for batch in batches:
            slots, _, bits = _hash_contexts(
                batch["gram"].to_numpy().view(np.uint64), orders, table_size
            )
            occurrences = np.repeat(batch["count"].to_numpy(), 8 * len(orders))
            np.add.at(bit_counts, (2 * slots + bits[..., None]).ravel(), occurrences)
        zeros, ones = bit_counts[::2], bit_counts[1::2]
        for used_slots in np.array_split(np.flatnonzero(zeros | ones), 64):
            yield {
                "slot": used_slots,
                "zeros": zeros[used_slots],
                "ones": ones[used_slots],
            }

    slot_counts_df = (
        map_partitions(
            ngrams_df, count_partition_bits, "slot int, zeros long, ones long"
        )
        .groupBy("slot")
        .agg(*[F.sum(name).cast("float").alias(name) for name in ("zeros", "ones")])
    )
    table = np.zeros((table_size, 2), np.float32)
    for batch in slot_counts_df.toArrow().to_batches():
        table[batch["slot"].to_numpy()] = np.column_stack(
            [batch["zeros"], batch["ones"]]
        )
    return table


def _compute_mixer_inputs(
    ngrams: np.ndarray,
    orders: Sequence[int],
    table: np.ndarray,
    leave_out: bool = False,
) -> _MixerInputs:
    """Compute mixer inputs. ``leave_out`` uses leave-one-out counts to simulate unseen text."""
    slots, nodes, bits = _hash_contexts(ngrams, orders, len(table))
    zeros, ones = np.moveaxis(table.take(slots, axis=0), -1, 0)
    if leave_out:
        zeros = zeros - (1 - bits)[..., None]
        ones = ones - bits[..., None]
    log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
    context_counts = zeros[..., -1] + ones[..., -1]
    confidence = sum(
        (context_counts >= threshold).view(np.uint8)
        for threshold in _CONFIDENCE_THRESHOLDS
    )
    return _MixerInputs(log_odds, 8 * confidence + np.arange(8), nodes, bits)


def _init_mixer(num_inputs: int) -> _Mixer:
    weights = np.full((_NUM_GATES, num_inputs), 1 / num_inputs, np.float32)
    return _Mixer(weights, np.zeros(256 * _CALIBRATION_STEPS, np.float32))


def _train_mixer(
    ngrams_df: DataFrame, orders: Sequence[int], table: Broadcast
) -> _Mixer:
    def train_shard(shard: pa.Table) -> pa.Table:
        ngrams = shard["gram"].to_numpy().view(np.uint64)
        counts = shard["count"].to_numpy()
        num_steps = _NGRAMS_PER_SHARD // _NGRAMS_PER_BATCH
        # Repeat small shards so that every shard trains for the same number of steps.
        shuffled_indices = np.resize(
            np.argsort(mix_hashes(ngrams)), max(len(ngrams), 16 * num_steps)
        )
        mixer = _init_mixer(len(orders))
        for step, batch in enumerate(np.array_split(shuffled_indices, num_steps)):
            inputs = _compute_mixer_inputs(
                ngrams[batch], orders, table.value, leave_out=True
            )
            mixer.learn(
                inputs,
                counts[batch],
                _CORPUS_LEARNING_RATE * 2 * (1 - step / num_steps),
            )
        params = np.concatenate([mixer.weights.ravel(), mixer.corrections])
        return pa.table({"place": np.arange(len(params)), "value": params})

    num_shards = math.ceil(ngrams_df.count() / _NGRAMS_PER_SHARD)
    if not num_shards:
        return _init_mixer(len(orders))
    shard_params_df = (
        ngrams_df.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(num_shards)))
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value float")
    )
    mean_params = (
        shard_params_df.groupBy("place")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    weights, corrections = np.split(
        np.float32(mean_params["value"]), [_NUM_GATES * len(orders)]
    )
    return _Mixer(weights.reshape(_NUM_GATES, -1), corrections)


def _compute_code_length(logits: np.ndarray, indices: np.ndarray) -> float:
    """Return a text's code length in nats, scoring each block before updating the final mixer."""
    weights = np.zeros(logits.shape[-1], np.float32)
    weights[0] = 1
    nats = 0.0
    for start in range(0, len(indices), _BLOCK_BYTES):
        block = logits.take(indices[start : start + _BLOCK_BYTES], axis=0).reshape(
            -1, len(weights)
        )
        odds_against = np.exp((block @ -weights).clip(-30, 30))
        nats += float(np.log1p(odds_against).sum())
        weights += _ONLINE_LEARNING_RATE * (odds_against / (1 + odds_against) @ block)
    return nats
