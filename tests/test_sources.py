"""Round trips through plain files. All file contents here, faulty ones included, are made up for the tests."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardlearn.jobs import loading, networks, svm
from shardlearn.sources import files, tiff
from tests import brute_force
from tests.support import settings, tiff_bytes, to_pandas


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_quarantine_reasons(spark, output_dir, key_col):
    return {
        row[key_col]: row.reason
        for row in spark.read.parquet(str(output_dir / "quarantine")).collect()
    }


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path):
    lines = [f"line {index}" if index % 9 else "" for index in range(1, 600)]
    write(tmp_path / "a b+%é.txt", "\n".join(lines))
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 97, "spark.sql.files.openCostInBytes": 0},
    ):
        result = to_pandas(files.read_lines(spark, str(tmp_path), "*.txt"), "line_no")
    assert list(result.line) == lines and list(result.line_no) == list(
        range(len(lines))
    )
    assert result.file_path[0].endswith("/a b+%é.txt")


@pytest.mark.parametrize("recursive", [False, True])
def test_read_lines_reads_hidden_and_special_character_paths_once(
    spark, tmp_path, recursive
):
    root = tmp_path / "_in [1]"
    names = ["a.txt", "_b.txt", ".c.txt", "_d=1.txt", "12:30.txt", "{e}*.txt"]
    nested = ["key=1/f.txt", "_hidden/g.txt"]
    for name in [*names, *nested, "other.csv"]:
        write(root / name, f"\ufeff{name}\r\n".encode() + b"\xff")
    write(root / "empty.txt", "")
    rows = files.read_lines(spark, str(root), "*.txt", recursive).collect()
    expected = [
        (name, *line)
        for name in names + recursive * nested
        for line in enumerate([f"{name}\r", "\ufffd"])
    ]
    actual = [(row.file_path.removeprefix(f"file:{root}/"), *row[1:]) for row in rows]
    assert sorted(actual) == sorted([*expected, ("empty.txt", 0, "")])


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the files under ``tmp_path / "in"``."""
    return lambda job, **parameters: job(
        spark, str(tmp_path / "in"), from_files=True, **parameters
    )


def test_loads_labelled_files_and_quarantines_invalid_lines(spark, run, tmp_path):
    valid_lines = ["a/b\t target \tLOG(1+x)\r", "1\t0\t2.", "", " .5\t1.0\t-1e-3\r"]
    invalid_lines = ["1\t2\t3", "1\t1", "NaN\t1\t1", "1e39\t1\t1", "1d\t0\t1"]
    write(tmp_path / "in/datasets/mixed.v2.TSV", "\n".join(valid_lines + invalid_lines))
    write(tmp_path / "in/datasets/unlabelled.tsv", "Target\tx")
    write(tmp_path / "in/datasets/other.csv", "target\tx\n1\t1")
    write(tmp_path / "in/datasets/deeper/other.tsv", "target\tx\n1\t1")
    output_dir = tmp_path / "out"
    loaded = run(
        loading.dataset_folder_load, feature_type="double", output=str(output_dir)
    )
    assert sorted(row[1:] for row in loaded.collect()) == [
        (1, "mixed.v2", 0, [1, 2], False),
        (3, "mixed.v2", 1, [0.5, -0.001], True),
    ]
    assert read_quarantine_reasons(spark, output_dir, "line_no") == {
        0: "no_target_column",
        4: "bad_label",
        5: "wrong_cell_count",
        **dict.fromkeys([6, 7, 8], "bad_number"),
    }
    report_df = run(loading.dataset_folder_report).orderBy("file_path")
    assert [row[1:] for row in report_df.collect()] == [
        (1, 2, 7, 2, 1, False),
        (None, None, 0, 0, 0, False),
    ]
    assert run(loading.dataset_folder_load, dataset="unlabelled").isEmpty()


def test_trains_on_file_without_feature_columns(run, tmp_path):
    write(tmp_path / "in/datasets/bare.tsv", "target\n1\n0\n1")
    assert run(svm.dataset_folder_svm_fit).first()[1:] == (3, 2, 2, 2, 2.0)
    assert run(networks.dataset_folder_cascade_fit).count() == 8


def test_saved_models_score_new_data_and_quarantine_unscorable_lines(
    spark, run, tmp_path
):
    write(tmp_path / "in/datasets/a.tsv", "x\ttarget\n0\t0\n1\t1")
    write(tmp_path / "in/datasets/b.tsv", "x\ttarget\n0\t0\n1\t1")
    write(tmp_path / "in/datasets/bare.tsv", "target\n1\n?")
    run(svm.dataset_folder_svm_fit, output=str(tmp_path / "fit"))
    write(
        tmp_path / "in/datasets/a.tsv", "target\tx\n?\t0.9\n\t.1\n\n1.0\t0\n1\tNaN\n1"
    )
    write(tmp_path / "in/datasets/b.tsv", "x\ty\ttarget\n0\t0\t0")
    write(tmp_path / "in/datasets/new.tsv", "x\ttarget\n7\t1")
    output_dir = tmp_path / "out"
    scored = run(
        svm.dataset_folder_svm_predict,
        models=f"{tmp_path}/fit/models",
        output=str(output_dir),
    )
    actual = [
        (row.line_no, row.label, row.prediction) for row in sorted(scored.collect())
    ]
    assert actual == [
        (1, None, True),
        (2, None, False),
        (4, True, False),
        (1, True, True),
        (2, None, True),
    ]
    expected_reasons = {
        "1\tNaN": "bad_number",
        "1": "wrong_cell_count",
        "0\t0\t0": "wrong_width",
        "7\t1": "no_model",
    }
    assert read_quarantine_reasons(spark, output_dir, "line") == expected_reasons
    assert [
        row.reason
        for row in spark.read.parquet(f"{output_dir}/files_without_model").collect()
    ] == ["no_model"]


def test_loads_image_folders_and_quarantines_unreadable_files(spark, run, tmp_path):
    rng = np.random.default_rng(0)
    grey = rng.integers(256, size=(5, 9, 1))
    colour = rng.integers(256, size=(1, 2, 3))
    write(tmp_path / "in/one/cover.tif", tiff_bytes(grey))
    write(tmp_path / "in/one/B 100%.TIF", tiff_bytes(colour, ">"))
    write(tmp_path / "in/one/notes.tiff", tiff_bytes(grey))
    write(tmp_path / "in/two/cover.tif", tiff_bytes(grey)[:30])
    write(tmp_path / "in/three/Cover.tif", "plain text")
    output_dir = tmp_path / "out"
    loaded = run(
        loading.image_folder_load,
        resolution=4,
        pixel_type="double",
        output=str(output_dir),
    )
    loaded = to_pandas(loaded, "image_pos")
    assert list(loaded.image_name) == ["B 100%", "cover"]
    for pixels, image in zip(
        loaded.pixels, [colour @ [0.299, 0.587, 0.114], grey[..., 0]]
    ):
        np.testing.assert_allclose(pixels, brute_force.resize(image / 255, 4).ravel())
    assert read_quarantine_reasons(spark, output_dir, "file_name") == {
        "cover.tif": "truncated",
        "Cover.tif": "not_tiff",
    }
    assert list(to_pandas(run(loading.image_load_by_name), "folder").status) == [
        "ok",
        "missing",
        "unreadable",
    ]
    assert run(loading.image_folder_load, folders=["two"]).isEmpty()


def test_compressed_images_load_only_when_enabled(spark, run, tmp_path):
    rng = np.random.default_rng(0)
    for name, shape in (("_grey", (5, 9, 1)), ("colour 100%", (7, 2, 3))):
        samples = rng.integers(256, size=shape)
        write(
            tmp_path / f"in/deflated/{name}.tif", tiff_bytes(samples, ">", deflate=True)
        )
        write(tmp_path / f"in/plain/{name}.tif", tiff_bytes(samples))
    write(
        tmp_path / "in/plain/unknown.tif", tiff_bytes(samples, overrides={259: [12345]})
    )
    loaded = run(
        loading.image_folder_load, compressed=True, output=str(tmp_path / "out")
    )
    loaded = to_pandas(loaded, ["folder", "image_pos"])
    assert list(loaded.compression) == [8, 8, 1, 1]
    np.testing.assert_array_equal(*np.split(np.stack(loaded.pixels), 2))
    assert read_quarantine_reasons(spark, tmp_path / "out", "file_name") == {
        "unknown.tif": "undecodable"
    }
    assert run(loading.image_folder_load).count() == 2


def test_hidden_and_empty_files_are_not_skipped(spark, run, tmp_path):
    for name in ("a.tif", "_b.tif", ".c.tif"):
        write(tmp_path / "in/_images" / name, tiff_bytes(np.zeros((2, 2, 1))))
    write(tmp_path / "in/_images/e.tif", "")
    write(tmp_path / "in/datasets/_x.tsv", "target\tx\n1\t2")
    assert list(to_pandas(run(loading.list_files), "file_pos").stem) == [
        ".c",
        "_b",
        "a",
        "e",
    ]
    loaded = run(loading.image_folder_load, output=str(tmp_path / "out"))
    assert list(to_pandas(loaded, "image_pos").image_name) == [".c", "_b", "a"]
    assert list(read_quarantine_reasons(spark, tmp_path / "out", "file_name")) == [
        "e.tif"
    ]
    assert run(loading.dataset_folder_load).first()[2:] == ("_x", 0, [2], True)


@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([1, 3]),
    st.sampled_from("<>"),
    st.integers(1, 10),
)
def test_tiff_samples_round_trip_in_any_layout(
    height, width, channels, byte_order, rows_per_strip
):
    samples = np.arange(height * width * channels).reshape(height, width, channels)
    np.testing.assert_array_equal(
        tiff.read_samples(tiff_bytes(samples, byte_order, rows_per_strip)), samples
    )


@pytest.mark.parametrize(
    "overrides, reason",
    [
        ({259: [5]}, "compressed"),
        ({258: [16]}, "unsupported"),
        ({262: [0]}, "unsupported"),
        ({257: [99]}, "truncated"),
    ],
)
def test_unreadable_tiffs_are_rejected_with_reason(overrides, reason):
    with pytest.raises(tiff.UnreadableImageError, match=reason):
        tiff.read_samples(tiff_bytes(np.zeros((3, 3, 1)), overrides=overrides))


@given(st.lists(st.tuples(st.integers(4, 150), st.integers(0, 255)), max_size=6))
def test_corrupt_tiffs_decode_or_raise_unreadable_image_error(mutations):
    content = bytearray(tiff_bytes(np.zeros((3, 3, 3))))
    for offset, value in mutations:
        content[offset] = value
    try:
        assert tiff.read_samples(bytes(content)).ndim == 3
    except tiff.UnreadableImageError as error:
        assert str(error)
