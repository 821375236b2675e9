"""Vectorised, task-local operations on a batch of texts stored as one byte buffer with offset arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Process large arrays in blocks of this many items so that temporaries fit in the CPU cache.
BLOCK_SIZE = 2**15
# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Spans(NamedTuple):
    """Half-open ranges of a buffer."""

    starts: np.ndarray
    ends: np.ndarray


class Texts(NamedTuple):
    """Texts as UTF-8 bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, arrow_type: pa.DataType = pa.large_string()) -> pa.Array:
        """Convert the texts to an Arrow large string or large binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(arrow_type, len(self.offsets) - 1, buffers)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def bounds(self, spans: Spans) -> np.ndarray:
        """Return offsets into sorted ``spans`` such that ``bounds[i]:bounds[i + 1]`` selects those of text ``i``."""
        return np.searchsorted(spans.starts, self.offsets)

    def cut(self, spans: Spans) -> Texts:
        """Extract each span as a separate text."""
        lengths = spans.ends - spans.starts
        return Texts(
            self.data[concat_ranges(spans.starts, lengths)], lengths_to_offsets(lengths)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        return Spans(
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def union(self, spans: Spans) -> Spans:
        """Merge overlapping or adjacent ``spans`` within each text. The input need not be sorted."""
        order = np.argsort(spans.starts)
        starts = spans.starts[order]
        max_ends = np.maximum.accumulate(spans.ends[order])
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.row_of(starts)) > 0
        )
        return Spans(starts[is_run_start], max_ends[np.roll(is_run_start, -1)])

    def without(self, spans: Spans) -> Texts:
        """Return the texts with ``spans`` removed. The spans must be sorted and disjoint."""
        boundaries = np.concatenate(
            [[0], np.column_stack(spans).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return Texts(
            self.data[keep_mask],
            self.offsets
            - lengths_to_offsets(spans.ends - spans.starts)[self.bounds(spans)],
        )

    def words(self) -> Spans:
        """Return word spans, delimited by space, tab, line feed, vertical tab, form feed or carriage return."""
        return self.runs(~is_space(self.data))

    def in_categories(self, classes: str) -> np.ndarray:
        """Return a byte mask of characters whose Unicode category starts with one of ``classes``, e.g. ``"LN"``."""

        def matches_category(code_points: list[int] | range) -> np.ndarray:
            return np.array(
                [
                    unicodedata.category(chr(min(code, 0x10FFFF)))[0] in classes
                    for code in code_points
                ],
                bool,
            )

        mask = np.append(matches_category(range(128)), np.zeros(128, bool))[self.data]
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_positions] >= 0xE0)
            + (self.data[lead_positions] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_positions[
                (widths == width) & (lead_positions + width <= len(mask))
            ]
            code_points = self.data[starts].astype(np.int32) & (0x7F >> width)
            for step in range(1, width):
                code_points = code_points << 6 | self.data[starts + step] & 0x3F
            unique_codes = np.flatnonzero(np.bincount(code_points))
            starts = starts[
                np.isin(
                    code_points, unique_codes[matches_category(unique_codes.tolist())]
                )
            ]
            for step in range(width):
                mask[starts + step] = True
        return mask

    def hash(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, deterministic across tasks. Intended for short spans, such as words."""
        raw = self.data.tobytes() + bytes(16)
        uint64_view = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
        masks = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
        starts = spans.starts
        lengths = spans.ends - spans.starts
        hashes = mix64(
            uint64_view[starts] & masks[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        over_8 = np.flatnonzero(lengths > 8)
        hashes[over_8] = mix64(hashes[over_8]) + (
            uint64_view[starts[over_8] + 8] & masks[np.minimum(lengths[over_8] - 8, 8)]
        )
        over_16 = over_8[lengths[over_8] > 16]
        ranges = zip(starts[over_16].tolist(), spans.ends[over_16].tolist())
        hashes[over_16] = np.array(
            [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in ranges],
            np.uint64,
        )
        return mix64(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * SCRAMBLE
    values ^= values >> np.uint64(31)
    return values


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves combined last may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def gram_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``width`` bytes or word hashes."""
    return mix64(
        rolling_reduce(
            units.astype(np.uint64) + GOLDEN,
            width,
            lambda left, right: mix64(left) + right,
        )
    )


def hash_windows(
    units: np.ndarray, width: int, hash_fn: Callable[[np.ndarray, int], np.ndarray]
) -> np.ndarray:
    """Compute ``hash_fn(units, width)`` block by block, returning one hash per window of ``width`` units."""
    result = np.empty(max(len(units) - width + 1, 0), np.uint64)
    for start in range(0, len(result), BLOCK_SIZE):
        result[start : start + BLOCK_SIZE] = hash_fn(
            units[start : start + BLOCK_SIZE + width - 1], width
        )
    return result
