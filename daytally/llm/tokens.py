"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from daytally.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    apply_in_chunks,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    ragged_indices,
)

_PORTION_BYTES = 1 << 20
_KNOWN_BYTES = 8 << 20
_BYTES_PER_CALL = 1 << 17
_CHUNKS_PER_TEXT = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``docs (doc_id, text)``, append ``eos_id``, and split to fit ``capacity`` tokens.

    ``tokenizer_file`` uses the ``tokenizers`` package format and is only needed on the driver.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids``, packed as little-endian unsigned 32-bit integers. Only a document's
    first piece can be shorter than ``capacity``.

    Each row is split independently, regardless of its id. Null or empty text yields just ``eos_id``.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for text_slice, ids, counts in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][text_slice], ids_with_eos, counts + 1, capacity
                )
        # The worker outlives the task and would otherwise retain Arrow's pooled memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    piece_schema = "piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize, f"doc_id {texts.dtypes[0][1]}, {piece_schema}")


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = ragged_indices(-(-doc_lengths // capacity))
    end = ((doc_lengths - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(end - start)
            ),
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Caching relies on the split points of a plain byte-level tokenizer; other tokenizers encode
    whole texts. Memory use is one slice of text plus a bounded cache, regardless of batch size.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        ambiguous_bytes = _MULTIBYTE_SPACE_LEAD_BYTES + bytes(
            token.content.encode()[0] for token in added_tokens
        )
        # Lookup table: whether each byte is guaranteed to start a regular word after whitespace.
        self._leads = bytes(
            code > ord(" ") and code not in ambiguous_bytes for code in range(256)
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(slice, token ids, token count per text)`` for successive slices of ``texts``."""
        if not self._by_word:
            for text_slice in chunk_slices(texts, _BYTES_PER_CALL):
                yield text_slice, *self._encode_whole(texts[text_slice])
            return
        for text_slice in chunk_slices(texts, _PORTION_BYTES):
            yield text_slice, *self._encode_by_word(texts[text_slice])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(texts)
        split_points = self._cuts(data, offsets)
        chunks = to_binary_array(
            data, np.append(split_points, len(data))
        ).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        first_chunk = np.searchsorted(split_points, offsets)
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[first_chunk])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``chunks``, encoding and storing any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _KNOWN_BYTES:
            self._forget()
        # This argument order builds the hash table on the smaller side.
        chunk_idx = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks), -1)
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        new_chunks = chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_chunks))
        new_ids = apply_in_chunks(self._encode_chunks, new_chunks, _BYTES_PER_CALL)
        self._known = pa.concat_arrays([self._known, new_chunks])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_idx)

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text starts and guaranteed token boundaries.

        The tokenizer splits before the last whitespace character preceding a word, after that
        character unless it is a space, and between a letter and a period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        current, following = data[:-1], data[1:]
        word_follows = (
            np.frombuffer(following.tobytes().translate(self._leads), bool)
            & ~is_boundary[1:-1]
        )
        is_control_space = (
            (current >= ord("\t")) & (current <= ord("\r")) & word_follows
        )
        is_boundary[:-2] |= is_control_space | (current == ord(" ")) & word_follows
        punctuation_follows = (following == ord(".")) | (following == ord(","))
        is_boundary[1:-1] |= (
            is_control_space
            | (current >= ord("a")) & (current <= ord("z")) & punctuation_follows
        )
        return np.flatnonzero(is_boundary[:-1])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk.

        A space-prefixed word can safely be appended to any chunk and encoded in the same input.
        """
        data, offsets = to_byte_buffers(chunks)
        first_byte, second_byte = (
            data.take(offsets[:-1] + step, mode="clip") for step in (0, 1)
        )
        is_word = np.frombuffer(self._leads, bool)[second_byte] & (np.diff(offsets) > 1)
        can_append = (
            (first_byte == ord(" "))
            & is_word
            & (np.arange(len(chunks)) % _CHUNKS_PER_TEXT > 0)
        )
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(~can_append, True)])
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), int
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses only standard byte-level splitting and covers every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[<>|\[\]/\w]+", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
