"""Vectorized word tokenization of whole texts, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.llm.arrays import combine_hashes, mix, split_by_weight

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# Small enough for a batch's per-word arrays to fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 20

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as spans of ``data``, where each text is newline-terminated.

    Text ``i`` starts at byte ``offsets[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(
        texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> "Words":
        """Split texts on ``separators``, lowercasing ASCII letters first if ``lower`` is set."""
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        data, offsets = to_bytes_and_offsets(terminated)
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        prefixes = uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = combine_hashes(sizes.view(np.uint64), prefixes)
        pending_idx = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending_idx] - offset
            blocks = (
                uint64_windows[self.starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_idx] = mix(hashes[pending_idx] ^ blocks)
            pending_idx = pending_idx[remaining > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        word_offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        return split_at_offsets(self.data, word_offsets).take(2 * indices)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def iter_batch_slices(texts: pa.Array, limit: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totaling at most ``limit`` bytes, or of one oversized text."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def sliced(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, using `iter_batch_slices`."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch[column], limit):
            yield batch[batch_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = MAX_BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to texts batched by `iter_batch_slices`.

    ``func`` must return one value per text.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, limit)
            ]
        )

    return F.arrow_udf(apply, return_type)
