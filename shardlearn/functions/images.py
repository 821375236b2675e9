"""Column expressions for images.

A greyscale image is an array of intensities in row-major order. A binary image is a string of ``0`` and ``1`` in the
same order, which compresses well in a shuffle, works as an equi-join key and can be read by NumPy without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    concat_ws,
    conv,
    flatten,
    floor,
    greatest,
    least,
    lit,
    lpad,
    octet_length,
    replace,
    rint,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    translate,
    xxhash64,
    zip_with,
)

WORD_BITS = 60


def _if_else(condition: Column, if_true: int | str, if_false: int | str) -> Column:
    """Build a SQL ``if``. It is much faster than ``when`` in higher-order functions, whose lambdas are interpreted."""
    return call_function("if", condition, lit(if_true), lit(if_false))


def binarize(pixels: Column | str, threshold: float) -> Column:
    """Convert pixels to booleans that are true where ``pixel >= threshold``."""
    return transform(pixels, lambda pixel: pixel >= threshold)


def to_bipolar(bits: Column | str) -> Column:
    """Map booleans to 1 and -1. Binarising with a threshold of 0 reverses this."""
    return transform(bits, lambda bit: _if_else(bit, 1, -1))


def to_bit_string(pixels: Column | str, threshold: float) -> Column:
    """Convert pixels to a bit string with ``1`` where ``pixel >= threshold``."""
    return concat_ws(
        "", transform(pixels, lambda pixel: _if_else(pixel >= threshold, "1", "0"))
    )


def count_set_bits(bits: Column | str) -> Column:
    """Count the pixels set to ``1``."""
    return octet_length(replace(bits, lit("0")))


def invert(bits: Column | str) -> Column:
    """Flip every bit of a binary image."""
    return translate(bits, "01", "10")


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing pixels between two binary images of equal size, comparing one word at a time."""

    def read_word(bits: Column, start: Column) -> Column:
        # Cast to binary for constant-time indexing; a string has to be scanned from the start.
        return conv(
            substring(bits.cast("binary"), start, lit(WORD_BITS)).cast("string"), 2, 10
        ).cast("long")

    return aggregate(
        sequence(lit(1), octet_length(left), lit(WORD_BITS)),
        lit(0),
        lambda acc, start: acc
        + bit_count(read_word(left, start).bitwiseXOR(read_word(right, start))),
    )


def count_unmasked_columns(width: Column, ratio: float) -> Column:
    """Count the columns left after masking the rightmost ``ratio`` of them, rounding half to even."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must lie between 0 and 1, not {ratio}")
    return rint(width * (1.0 - ratio)).cast("int")


def mask_right(bits: Column, width: Column, ratio: float) -> Column:
    """Zero out the rightmost ``ratio`` of a binary image's columns, preserving its shape."""
    unmasked_width = count_unmasked_columns(width, ratio)
    row_starts = sequence(lit(1), octet_length(bits), width)

    def mask_row(start: Column) -> Column:
        return rpad(
            substring(bits.cast("binary"), start, unmasked_width).cast("string"),
            width,
            "0",
        )

    return concat_ws("", transform(row_starts, mask_row))


def random_bits(length: int, seed: int, *keys: Column | str) -> Column:
    """Generate a uniformly random binary image that depends only on ``seed`` and ``keys``."""
    words = transform(
        sequence(lit(0), lit((length - 1) // 64)),
        lambda word_index: lpad(F.bin(xxhash64(lit(seed), word_index, *keys)), 64, "0"),
    )
    return F.left(concat_ws("", words), lit(length))


def to_tensor(pixels: Column, height: Column, width: Column) -> Column:
    """Reshape a flat image into a single-channel tensor of nested arrays, indexed by channel, row and column."""
    return array(
        transform(
            sequence(lit(0), height - 1),
            lambda row: F.slice(pixels, row * width + 1, width),
        )
    )


def from_tensor(tensor: Column | str) -> Column:
    """Flatten a tensor into a pixel array; the inverse of :func:`to_tensor`."""
    return flatten(flatten(tensor))


def resize(pixels: Column, height: Column, width: Column, resolution: int) -> Column:
    """Resize a greyscale image to a square of doubles: bilinear between pixel centres, without anti-aliasing."""

    def compute_sample_points(size: Column, stride: Column | int) -> Column:
        """Return the two source pixel offsets and the second pixel's weight for each output position on an axis."""
        source_coords = transform(
            sequence(lit(0), lit(resolution - 1)),
            lambda position: least(
                greatest((position + 0.5) * size / resolution - 0.5, lit(0.0)),
                size - 1.0,
            ),
        )
        return transform(
            source_coords,
            lambda coord: struct(
                (floor(coord) * stride).alias("first"),
                (ceil(coord) * stride).alias("second"),
                (coord - floor(coord)).alias("share"),
            ),
        )

    def interpolate_row(row: Column, columns: Column) -> Column:
        def interpolate_pixel(column: Column) -> Column:
            upper, lower = (
                pixels[start + column.first] * (1.0 - column.share)
                + pixels[start + column.second] * column.share
                for start in (row.first, row.second)
            )
            return upper * (1.0 - row.share) + lower * row.share

        return transform(columns, interpolate_pixel)

    if resolution < 1:
        raise ValueError(f"resolution must be positive, not {resolution}")
    return flatten(
        zip_with(
            compute_sample_points(height, width),
            array_repeat(compute_sample_points(width, 1), resolution),
            interpolate_row,
        )
    )
