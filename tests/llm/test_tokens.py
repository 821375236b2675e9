"""Test tokenization, sequence packing, token files and the separator scan against the reference tokenizer."""

import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shardlearn import session
from shardlearn.llm import packing, separator_scan, token_files, tokenizing
from shardlearn.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, random_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'!1aSsΣéàİ\u0301漢",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "ends <|endoftext|> here",
            *[random_text(n, 1 + 7 * n % 90) for n in range(120)],
        ],
        -5,
    ),
    (None, "no id"),
    (2**40, "listed twice"),
    (2**40, "listed twice"),
]


@cache
def encoder(name):
    return Encoder(tokenizer_path(name), end_id=2)


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2]


def assert_encodes(enc, name, texts):
    ids, offsets = enc.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def unpack_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    assert encoder(name).by_word
    assert_encodes(encoder(name), name, texts)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_plain_letter_encoding_matches_tokenizer(name):
    letters = tokenizing.PLAIN_LETTERS
    assert_encodes(
        encoder(name),
        name,
        [" ".join(letters), random_text("any letters", 3000, letters)],
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    small_cache_encoder = Encoder(tokenizer_path(BYTE_LEVEL), end_id=2)
    for seed in (1, 2, 1):
        assert_encodes(
            small_cache_encoder, BYTE_LEVEL, [random_text(seed, 50), random_text(1, 10)]
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    assert not encoder(str(path)).by_word
    assert_encodes(
        encoder(str(path)), str(path), [*EDGE_CASE_TEXTS, "one, two.\nthree"]
    )


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimises_sum_of_squares(open_bin_counts, size):
    counts = np.array([0, *open_bin_counts, 0])

    def cost(level):
        new_counts = counts - np.eye(11)[level] + np.eye(11)[level + size]
        return np.sum(new_counts[1:-1] ** 2), -level

    levels = [level for level in range(11 - size) if level == 0 or counts[level]]
    assert packing.find_best_fill_level(counts, size) == min(levels, key=cost)


def test_sum_of_squares_is_near_optimal_where_best_fit_is_not():
    sizes = random.Random(1).choices([2, 3], k=3000)
    assert 9 * len(packing.pack_sum_of_squares(sizes, 9)) < 1.01 * sum(sizes)


@pytest.mark.parametrize("fill_gaps", [True, False])
def test_packing_emits_every_token_exactly_once(spark, fill_gaps):
    enc = Encoder(tokenizer_path(WORD_LEVEL), 2)
    packed = packing.pack(
        documents(spark, ROWS), enc, 128, fill_gaps=fill_gaps, shard_chunks=200
    )
    chunks = packed.collect()
    tokens = Counter()
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, 4 * chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(chunk.ids),
        )
        sequences[chunk.sequence_id] += unpack_ids(chunk.ids)
        tokens.update(
            (chunk.doc_id, chunk.doc_tokens, *pair)
            for pair in enumerate(unpack_ids(chunk.ids), chunk.start)
        )
    encoded = [(doc_id, reference_token_ids(WORD_LEVEL, text)) for doc_id, text in ROWS]
    assert tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 128
    if fill_gaps:
        assert sum(len(ids) < 128 for ids in sequences.values()) <= 3
    else:
        assert all(chunk.start % 128 == 0 for chunk in chunks)
    padded = {
        row.sequence_id: row.input_ids
        for row in packing.assemble_sequences(packed, 128, pad_id=7).collect()
    }
    assert padded == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_packing_matches_sequential_online_reference(spark):
    def sum_of_squares(fills):
        return sum(
            count**2
            for count in Counter(fill for fill in fills if 0 < fill < 64).values()
        )

    rows, fills, expected = (
        [(n, random_text(n, 1 + 7 * n % 40)) for n in range(150)],
        [],
        [],
    )
    for doc_id, text in rows:
        n_tokens = len(reference_token_ids(WORD_LEVEL, text))
        for start in range(0, n_tokens, 64):
            size, fills = min(64, n_tokens - start), [*filter(None, fills), 0]
            options = [
                (fills[:i] + [fill + size] + fills[i + 1 :], fill)
                for i, fill in enumerate(fills)
            ]
            feasible = [option for option in options if option[1] + size <= 64]
            fills, level = min(
                feasible, key=lambda option: (sum_of_squares(option[0]), -option[1])
            )
            expected.append((doc_id, start, size, level))
    packed = packing.pack(
        documents(spark, rows),
        Encoder(tokenizer_path(WORD_LEVEL), 2),
        64,
        fill_gaps=False,
    )
    assert sorted(packed["doc_id", "start", "length", "offset"].collect()) == expected


def test_long_text_is_packed_exported_and_counted_without_truncation(spark, tmp_path):
    text = random_text("long", 1000) * 400
    enc = Encoder(tokenizer_path(BYTE_LEVEL), 2)
    docs = documents(spark, [(1, text)])
    ids = reference_token_ids(BYTE_LEVEL, text)
    assert (
        unpack_ids(
            b"".join(chunk.ids for chunk in sorted(packing.pack(docs, enc).collect()))
        )
        == ids
    )
    token_files.write_token_files(docs, str(tmp_path), enc)
    assert (
        unpack_ids(token_files.read_token_files(spark, str(tmp_path)).first().ids)
        == ids
    )
    counts = separator_scan.count_tokens(spark, str(tmp_path), 2, block_tokens=2**16)
    assert [row.n_tokens for row in counts.collect()] == [len(ids)]


def test_documents_from_single_file_span_multiple_partitions(spark, tmp_path):
    np.tile(np.array([1, 9], "<u2"), 4000).tofile(tmp_path / "only.bin")
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        counts = separator_scan.count_tokens(spark, str(tmp_path), 9, block_tokens=100)
        positions, partition_ids = zip(
            *counts.selectExpr("position_in_file", "spark_partition_id()").collect()
        )
    assert sorted(positions) == list(range(4000)) and len(set(partition_ids)) > 1


def test_packing_is_independent_of_input_partitioning(spark):
    docs = documents(spark, ROWS)
    enc = Encoder(tokenizer_path(WORD_LEVEL), 1)
    first, second = (
        packing.pack(docs.repartition(n), enc, 64, shard_chunks=100).collect()
        for n in (3, 7)
    )
    assert Counter(first) == Counter(second)


def make_duplicate_rows(spark, n_rows):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "bigint(NULL) AS doc_id", "'the same' AS text"
    )


def test_packing_distributes_duplicate_rows_across_shards(spark):
    docs = make_duplicate_rows(spark, 399).union(
        documents(spark, [(1, "another")])["doc_id", "text"]
    )
    enc = Encoder(tokenizer_path(WORD_LEVEL), 2)
    chunks = packing.pack(docs, enc, 64, fill_gaps=False, shard_chunks=40).collect()
    assert Counter((chunk.doc_id, chunk.length) for chunk in chunks) == {
        (None, 3): 399,
        (1, 2): 1,
    }
    assert max(Counter(chunk.sequence_id % 10 for chunk in chunks).values()) < 80


def test_duplicate_rows_are_distributed_across_token_files(spark, tmp_path):
    enc = Encoder(tokenizer_path(BYTE_LEVEL), 2)
    manifest = token_files.write_token_files(
        make_duplicate_rows(spark, 200), str(tmp_path), enc, n_shards=4
    )
    assert [entry.n_docs for entry in manifest.collect()] == [50] * 4
    starts = [
        row.start
        for row in token_files.read_token_files(spark, str(tmp_path)).collect()
    ]
    assert sorted(starts) == list(range(0, 600, 3))


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    folder = tmp_path / "token files"
    enc = Encoder(tokenizer_path(BYTE_LEVEL), 2)
    docs = documents(spark, random.Random(1).sample(ROWS, len(ROWS)))
    manifest = (
        token_files.write_token_files(docs, str(folder), enc, n_shards=5)
        .orderBy("shard")
        .collect()
    )
    sorted_rows = sorted(ROWS, key=by_id)
    encoded = [reference_token_ids(BYTE_LEVEL, text) for _, text in sorted_rows]
    starts = accumulate(map(len, encoded), initial=0)

    result = (
        token_files.read_token_files(spark, str(folder)).orderBy("position").collect()
    )
    actual = [
        (row.doc_id, row.start, row.n_tokens, unpack_ids(row.ids)) for row in result
    ]
    assert actual == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, starts, encoded)
    ]
    memmaps = [
        np.memmap(folder / f"{entry.shard}.bin", entry.dtype, "r") for entry in manifest
    ]
    assert len(memmaps) == 5 and np.concatenate(memmaps).tolist() == sum(encoded, [])
    third_shard = token_files.Shard(str(folder / manifest[2].shard), enc.dtype)
    assert third_shard.documents(1, 2).tolist() == encoded[manifest[2].doc_base + 1]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(folder), enc)


def test_token_ids_over_16_bits_use_wider_dtype(spark, tmp_path):
    enc = Encoder(tokenizer_path(BYTE_LEVEL), 70_000)
    token_files.write_token_files(documents(spark, [(1, "a")]), str(tmp_path), enc)
    assert unpack_ids(
        token_files.read_token_files(spark, str(tmp_path)).first().ids
    ) == [64, 70_000]


@pytest.mark.parametrize("block_tokens, dtype", [(1, "<u2"), (4, "<u4"), (1000, "<u2")])
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, block_tokens, dtype
):
    files = {
        "a": [9, 9, 1, 2, 3, 9, 4],
        "b": [],
        "c": [5] * 20,
        "d +": [6, 9, 9 * 256, 9, 7, 7],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / f"{name}.bin")
    counts = separator_scan.count_tokens(
        spark, str(tmp_path), 9, dtype, block_tokens=block_tokens
    )
    assert sorted(map(tuple, counts.collect())) == [
        (0, 0, 1, True, "a.bin", 0),
        (1, 1, 1, True, "a.bin", 1),
        (2, 2, 4, True, "a.bin", 2),
        (3, 6, 23, True, "d +.bin", 0),
        (4, 29, 2, True, "d +.bin", 1),
        (5, 31, 2, False, "d +.bin", 2),
    ]


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="whole number"):
        separator_scan.count_tokens(spark, str(tmp_path), 9)


def test_empty_input(spark, tmp_path):
    docs = documents(spark, [])
    enc = Encoder(tokenizer_path(BYTE_LEVEL), 2)
    assert packing.pack(docs, enc).collect() == []
    assert (
        token_files.write_token_files(docs, f"{tmp_path}/indexed", enc).collect() == []
    )
    assert token_files.read_token_files(spark, f"{tmp_path}/indexed").collect() == []
    assert token_files.write_token_stream(docs, f"{tmp_path}/flat", enc).collect() == []
    assert separator_scan.count_tokens(spark, f"{tmp_path}/flat", 2).collect() == []
