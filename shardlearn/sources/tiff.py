"""Decode uncompressed 8-bit TIFF bytes into grayscale images.

Spark's image source only accepts paths and does not report why a file is unreadable, so the strips are decoded here.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardlearn.functions.arrow import Columns, columns_to_dict
from shardlearn.plans.tasks import map_batches, build_output_schema, without

EXTENSION = "tif"
# Baseline TIFF 6.0: the tags that describe a strip image, their defaults, and the integer field types.
TAGS = {
    256: "width",
    257: "height",
    258: "bits_per_sample",
    259: "compression",
    262: "photometric",
    273: "strip_offsets",
    277: "samples_per_pixel",
    278: "rows_per_strip",
    279: "strip_byte_counts",
    284: "planar_configuration",
    339: "sample_format",
}
DEFAULTS = {
    "bits_per_sample": (1,),
    "compression": (1,),
    "samples_per_pixel": (1,),
    "rows_per_strip": (2**32 - 1,),
    "planar_configuration": (1,),
    "sample_format": (1,),
}
UNCOMPRESSED = 1
FIELD_TYPES = {1: "B", 3: "H", 4: "I"}
BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
# (photometric interpretation, samples per pixel) for black-is-zero grayscale and for RGB.
GREY, RGB = (1, 1), (2, 3)
# ITU-R BT.601 luma weights of red, green and blue.
LUMA = (0.299, 0.587, 0.114)
FILES_PER_BATCH = 64
# Session config that limits the Arrow batch size. By default a Python worker receives 10,000 files per batch.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**21}


class UnreadableImageError(ValueError):
    """The content is not a complete, uncompressed 8-bit grayscale or RGB TIFF. The message is the reason code."""


def read_fields(content: bytes) -> dict[str, tuple[int, ...]]:
    """Parse the values of ``TAGS`` from the first image file directory (IFD)."""
    byte_order = BYTE_ORDERS[content[:4]]
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (n_entries,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    entry_offsets = range(ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12)
    if entry_offsets.stop + 4 > len(content):
        raise UnreadableImageError("truncated")
    fields = dict(DEFAULTS)
    for entry_offset in entry_offsets:
        tag, field_type, count, value_offset = struct.unpack_from(
            f"{byte_order}HHII", content, entry_offset
        )
        if tag in TAGS and field_type in FIELD_TYPES and count:
            value_format = f"{byte_order}{count}{FIELD_TYPES[field_type]}"
            start = (
                entry_offset + 8 if struct.calcsize(value_format) <= 4 else value_offset
            )
            fields[TAGS[tag]] = struct.unpack_from(value_format, content, start)
    return fields


def read_samples(content: bytes | None) -> np.ndarray:
    """Return the raw samples of the first image in a file as a ``(height, width, channels)`` array."""
    if not content:
        raise UnreadableImageError("no_content")
    if content[:4] not in BYTE_ORDERS:
        raise UnreadableImageError("not_tiff")
    try:
        fields = read_fields(content)
    except struct.error as error:
        raise UnreadableImageError("truncated") from error
    if len(fields) < len(TAGS):
        raise UnreadableImageError("missing_tag")

    metadata = {name: values[0] for name, values in fields.items()}
    height = metadata["height"]
    width = metadata["width"]
    channels = metadata["samples_per_pixel"]
    if not (
        (metadata["photometric"], channels) in (GREY, RGB)
        and set(fields["bits_per_sample"]) == {8}
        and set(fields["sample_format"]) == {1}
        and (channels == 1 or metadata["planar_configuration"] == 1)
        and min(height, width, metadata["rows_per_strip"]) > 0
    ):
        raise UnreadableImageError("unsupported_pixels")
    if metadata["compression"] != UNCOMPRESSED:
        raise UnreadableImageError("compressed")

    strip_size = metadata["rows_per_strip"] * width * channels
    image_size = height * width * channels
    strips = list(zip(fields["strip_offsets"], fields["strip_byte_counts"]))
    samples = b"".join(
        content[start : start + min(size, strip_size)] for start, size in strips
    )
    if len(samples) < image_size or any(
        start + size > len(content) for start, size in strips
    ):
        raise UnreadableImageError("truncated")
    return np.frombuffer(samples, np.uint8, image_size).reshape(height, width, channels)


def _intensity(samples: np.ndarray) -> np.ndarray:
    if samples.shape[2] == 1:
        return samples[..., 0] / 255
    return (
        sum(weight * samples[..., channel] for channel, weight in enumerate(LUMA)) / 255
    )


def _resampled_intensity(samples: np.ndarray, resolution: int) -> np.ndarray:
    """Resize by bilinear interpolation between pixel centres, converting only the sampled pixels to grayscale."""

    def get_indices_and_weights(size: int) -> tuple[np.ndarray, np.ndarray]:
        source_coords = np.clip(
            (np.arange(resolution) + 0.5) * size / resolution - 0.5, 0, size - 1
        )
        lower = source_coords.astype(int)
        return (
            np.concatenate([lower, np.minimum(lower + 1, size - 1)]),
            source_coords - lower,
        )

    (rows, dy), (columns, dx) = get_indices_and_weights(
        samples.shape[0]
    ), get_indices_and_weights(samples.shape[1])
    corners = _intensity(samples[np.ix_(rows, columns)])
    interpolated_rows = (
        corners[:, :resolution] * (1 - dx) + corners[:, resolution:] * dx
    )
    return (
        interpolated_rows[:resolution] * (1 - dy[:, None])
        + interpolated_rows[resolution:] * dy[:, None]
    )


def to_grey(samples: np.ndarray, resolution: int | None, pixel_type: str) -> np.ndarray:
    """Convert grayscale or RGB samples to row-major intensities, resized to a square ``resolution`` if given."""
    pixels = (
        _intensity(samples)
        if resolution is None
        else _resampled_intensity(samples, resolution)
    )
    return pixels.ravel().astype(np.float32 if pixel_type == "float" else np.float64)


def decode_images(
    files: DataFrame, resolution: int | None = None, pixel_type: str = "float"
) -> DataFrame:
    """Replace ``content`` with the original ``height``, ``width`` and ``channels``, and grayscale ``pixels`` in [0, 1].

    If ``resolution`` is given, the pixels are resampled to that square size within the decoding task. An unreadable
    file gets nulls and a ``reason``.
    """
    if resolution is not None and resolution < 1:
        raise ValueError(f"resolution must be positive, not {resolution}")
    if pixel_type not in ("float", "double"):
        raise ValueError(f"pixel_type must be float or double, not {pixel_type!r}")
    output_columns = ("height", "width", "channels", "pixels", "reason")

    def decode_file(content: bytes | None) -> tuple:
        try:
            samples = read_samples(content)
        except UnreadableImageError as error:
            return None, None, None, None, str(error)
        return *samples.shape, to_grey(samples, resolution, pixel_type), None

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, batch.num_rows, FILES_PER_BATCH):
            chunk = batch.slice(start, FILES_PER_BATCH)
            decoded = zip(*map(decode_file, chunk["content"].to_pylist()))
            yield {
                **columns_to_dict(chunk),
                **dict(zip(output_columns, map(list, decoded))),
            }

    fields = f"height int, width int, channels int, pixels array<{pixel_type}>, reason string"
    return map_batches(
        files,
        decode_batch,
        build_output_schema(files, without(files, "content"), fields),
    )
