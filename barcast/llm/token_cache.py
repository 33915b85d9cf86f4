"""Cache the output of a byte-level tokenizer to avoid re-encoding repeated words.

Texts are chunked only where the tokenizer's split pattern always splits, so a chunk's token ids do not depend on
its context. The ids are stored in a direct-mapped cache keyed by the chunk's exact bytes.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Never occurs within a chunk, so it can delimit chunks that are encoded in a single call.
SEPARATOR = "< >"

_KEY_BYTES, _MAX_IDS = 16, 8
# Padding masks, one row per key length. Keys are padded with 0xFF, which never occurs in UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenCache:
    """A per-chunk token cache. `encode` must convert text to token ids, mapping each `SEPARATOR` to `separator_id`."""

    def __init__(
        self,
        encode: Callable[[str], np.ndarray],
        separator_id: int,
        slot_bits: int = 20,
    ):
        self._encode = encode
        self._separator_id = separator_id
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, 2), np.uint64)
        self._ids = np.zeros(
            (1 << slot_bits, _MAX_IDS), np.min_scalar_type(separator_id)
        )
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        contents = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join([*contents, bytes(_KEY_BYTES)])
        text_offsets = np.cumsum([0, *map(len, contents)])
        chunk_offsets = _find_chunk_boundaries(
            np.frombuffer(data, np.uint8, text_offsets[-1] + 1), text_offsets
        )
        chunk_sizes = np.diff(chunk_offsets)
        leading_bytes = np.ndarray(
            text_offsets[-1] + 1, f"V{_KEY_BYTES}", data, strides=1
        )[chunk_offsets[:-1]]
        keys = leading_bytes.view(np.uint64).reshape(-1, 2) | _PADDING.take(
            chunk_sizes, axis=0, mode="clip"
        )
        slots = (
            ((keys[:, 0] * _HASH_MULTIPLIER ^ keys[:, 1]) * _HASH_MULTIPLIER)
            >> self._shift
        ).view(np.int64)

        token_counts = self._counts.take(slots).astype(np.intp)
        key_mismatch = self._keys.take(slots, axis=0) != keys
        is_miss = (
            key_mismatch[:, 0]
            | key_mismatch[:, 1]
            | (token_counts == 0)
            | (chunk_sizes > _KEY_BYTES)
        )
        misses = np.flatnonzero(is_miss)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_sizes), pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        encoded_misses = self._encode(
            SEPARATOR.join([*chunks.take(misses).to_numpy(zero_copy_only=False), ""])
        )
        separator_indices = np.flatnonzero(encoded_misses == self._separator_id)
        token_counts[misses] = np.diff(separator_indices, prepend=-1) - 1

        token_offsets = np.concatenate([[0], np.cumsum(token_counts)])
        cache_indices = np.repeat(slots * _MAX_IDS - token_offsets[:-1], token_counts)
        cache_indices += np.arange(len(cache_indices))
        token_ids = self._ids.take(cache_indices, mode="clip")
        token_ids[np.repeat(is_miss, token_counts)] = np.delete(
            encoded_misses, separator_indices
        )

        is_cacheable = (chunk_sizes[misses] <= _KEY_BYTES) & (
            token_counts[misses] <= _MAX_IDS
        )
        target_slots, first_indices = np.unique(
            slots[misses[is_cacheable]], return_index=True
        )
        to_cache = misses[is_cacheable][first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            token_counts[to_cache],
        )
        self._ids[target_slots] = encoded_misses.take(
            (separator_indices[is_cacheable][first_indices] - token_counts[to_cache])[
                :, None
            ]
            + np.arange(_MAX_IDS),
            mode="clip",
        )
        return [
            token_ids[start:end]
            for start, end in pairwise(
                token_offsets[np.searchsorted(chunk_offsets, text_offsets)].tolist()
            )
        ]


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk boundaries as byte offsets. Only ASCII is classified, so no Unicode tables are needed."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[2:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # Attach a space to the following word, unless that word is in the next text.
    is_visible[text_offsets] = False
    is_boundary[:-1] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
