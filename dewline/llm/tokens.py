"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dewline.llm.arrays import (
    sizes_to_bounds,
    bounds_to_run_ids,
    split_by_weight,
    concat_ranges,
)
from dewline.llm.text import to_bytes_and_offsets, split_at_offsets, sliced

TOKENIZER_FILE = "byte_bpe_50k.json"

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 8 << 20
_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 64 << 10
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_into_chunks(
    docs_df: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize texts into one row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``end_id`` is appended to every document, so a null or empty text has one token. Only documents
    longer than ``capacity`` are split: the first chunk holds the remainder and the rest are full.
    ``start`` is the chunk's token offset in the document, and ``ids`` holds its token ids as
    little-endian 32-bit integers. Null and duplicate document ids are processed like any other,
    and other columns are ignored.

    ``tokenizer_path`` points to a byte-level BPE file for the ``tokenizers`` library and defaults
    to `TOKENIZER_FILE` in ``$TOKENIZER_DIR``. The file is only needed on the driver.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in sliced(batches, limit=_SLICE_BYTES):
            encoder = encoder or _CachingEncoder(tokenizer_json)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_sizes = np.diff(bounds) + 1
            n_chunks = -(-doc_sizes // capacity)
            doc_idx = bounds_to_run_ids(sizes_to_bounds(n_chunks))
            chunk_idx = concat_ranges(np.zeros_like(doc_sizes), n_chunks)
            lengths = np.where(
                chunk_idx == 0, (doc_sizes[doc_idx] - 1) % capacity + 1, capacity
            )
            chunk_offsets = sizes_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - sizes_to_bounds(doc_sizes)[doc_idx],
                    "length": lengths,
                    "ids": split_at_offsets(ids, chunk_offsets * ids.itemsize).cast(
                        pa.binary()
                    ),
                }
            )
        pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def _validate_byte_level_tokenizer(config: dict) -> None:
    """Reject a tokenizer whose tokens could span the whitespace boundary before a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    consumes_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if alters_text or consumes_whitespace or not uses_byte_level_regex:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    No token spans the boundary before a space or newline that is followed by neither whitespace
    nor a special token. A text can therefore be split into segments there, and segments that start
    at such a boundary can be concatenated in any order, without changing their ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core. The built-in word caches are redundant and would outlive the tokenizer.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._is_plain = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._is_plain[token.content.encode()[0]] = False
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = self._can_cut(data, offsets)
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = split_at_offsets(data, segment_offsets).dictionary_encode()
        ids_by_segment = self._ids_of(segments.dictionary).take(segments.indices)
        text_bounds = ids_by_segment.offsets.to_numpy()[
            np.searchsorted(segment_offsets, offsets)
        ]
        return ids_by_segment.values.to_numpy(), text_bounds

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding only the cache misses."""
        cache_idx = pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(misses)])
        if ids.nbytes + self._known.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_idx)

    def _encode_chunks(self, segments: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(segments)
        can_concat = self._can_cut(data, offsets)[offsets]
        ids = []
        for batch_slice in split_by_weight(np.diff(offsets), _BYTES_PER_CALL):
            split_offsets = offsets[batch_slice][~can_concat[batch_slice]]
            runs = split_at_offsets(
                data,
                np.union1d(
                    split_offsets, offsets[[batch_slice.start, batch_slice.stop]]
                ),
            )
            texts = [run.decode() for run in runs.to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, "<u4") for encoding in encodings]
        ids = np.concatenate(ids) if ids else np.zeros(0, "<u4")
        bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _can_cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark safe split points in offsets 0 to ``len(data)``, excluding each text's last byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_idx] = self._is_plain[data[whitespace_idx + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary
