"""Helpers for running jobs and comparing tables."""

import struct
import zlib
from dataclasses import dataclass

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shardlearn.jobs import sql
from shardlearn.plans.limits import BROADCAST_ROWS, TASK_ROWS, TASK_VALUES
from shardlearn.plans.tasks import local_table
from shardlearn.session import settings


@dataclass
class Tables:
    spark: SparkSession
    folder: str
    connection: duckdb.DuckDBPyConnection

    def run(self, job, order, **parameters) -> pd.DataFrame:
        """Run a job and return its result sorted by the ``order`` columns."""
        return to_pandas(job(self.spark, self.folder, **parameters), order)

    def query(self, sql_text: str) -> pd.DataFrame:
        return self.connection.sql(sql_text).to_arrow_table().to_pandas()

    def view(self, name: str, order: str, where: str = "true") -> pd.DataFrame:
        """Run one of the library's SQL files and return the filtered, sorted result."""
        return self.query(
            f"SELECT * FROM ({sql.render_sql(name)}) WHERE {where} ORDER BY {order}"
        )


def table(spark, schema: str, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return local_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def labelled_groups(spark, groups, label_type="boolean"):
    """Create a ``(key, row_id, features, label)`` DataFrame from a ``{key: (feature matrix, labels)}`` mapping."""
    rows = [
        (key, row_id, list(map(float, vector)), label)
        for key, (features, labels) in groups.items()
        for row_id, (vector, label) in enumerate(
            zip(features, np.asarray(labels).tolist())
        )
    ]
    return table(
        spark,
        f"key string, row_id long, features array<double>, label {label_type}",
        rows,
    )


def to_pandas(df, order) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(order, ignore_index=True)


def override_task_limits(spark, task_rows):
    return settings(
        spark, {TASK_ROWS.setting: task_rows, TASK_VALUES.setting: 8 * task_rows}
    )


def disable_broadcast(spark):
    return settings(
        spark, {BROADCAST_ROWS.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def assert_same_column(actual, expected, name):
    """Assert that types, nulls and values match, comparing floats within a tolerance."""
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        assert_same_column(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, name
    actual_np, expected_np = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 2e-7 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual_np, expected_np, rtol=tolerance, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_np, expected_np, err_msg=name)


def assert_same_table(actual: pa.Table, expected: pa.Table):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    skip_checks = (pa.types.is_floating, pa.types.is_nested)
    order = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in skip_checks)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        assert_same_column(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def bit_matrix(strings) -> np.ndarray:
    return np.array(
        [np.frombuffer(bits.encode(), np.uint8) == ord("1") for bits in strings]
    )


def bit_strings(matrix) -> list[str]:
    return [np.where(row > 0, b"1", b"0").tobytes().decode() for row in matrix]


def tiff_bytes(
    samples: np.ndarray,
    order: str = "<",
    rows_per_strip: int = 2,
    overrides=None,
    deflate=False,
) -> bytes:
    """Encode a (height, width, channels) array as an 8-bit TIFF. ``overrides`` replaces tag values."""
    height, width, channels = samples.shape
    strip_starts = range(0, height, rows_per_strip)
    strips = [
        samples[row : row + rows_per_strip].astype(np.uint8).tobytes()
        for row in strip_starts
    ]
    strips = list(map(zlib.compress, strips)) if deflate else strips
    sizes = [len(strip) for strip in strips]
    tags = {
        256: [width],
        257: [height],
        258: [8] * channels,
        259: [8 if deflate else 1],
        262: [1 if channels == 1 else 2],
        273: list(8 + np.cumsum([0, *sizes[:-1]])),
        277: [channels],
        278: [rows_per_strip],
        279: sizes,
    } | (overrides or {})
    body, entries = b"".join(strips), b""
    for tag, values in sorted(tags.items()):
        field_type, format_char = (3, "H") if tag in (258, 259, 262, 277) else (4, "I")
        packed = struct.pack(f"{order}{len(values)}{format_char}", *values)
        value_or_offset = (
            packed.ljust(4, b"\0")
            if len(values) == 1
            else struct.pack(f"{order}I", 8 + len(body))
        )
        entries += (
            struct.pack(f"{order}HHI", tag, field_type, len(values)) + value_or_offset
        )
        body += b"" if len(values) == 1 else packed
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        f"{order}HI", 42, 8 + len(body)
    )
    return header + body + struct.pack(f"{order}H", len(tags)) + entries + bytes(4)
