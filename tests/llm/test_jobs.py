"""Integration tests for the jobs and the corpus pipeline on the stored tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shardlearn.llm import jobs, sql, toxicity
from shardlearn.llm.corpus import CATEGORIES, SCHEMAS, read_labels, read_table
from shardlearn.llm.token_files import write_token_stream
from shardlearn.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    repeated_window_masks,
    documents,
    random_text,
    tables_folder,
)
from tests.llm.test_simhash import fingerprint
from tests.support import assert_same_table, table


@pytest.fixture(scope="module")
def texts(spark):
    return dict(
        read_table(spark, tables_folder("sf0.001"), "documents")
        .sort("doc_id")["doc_id", "text"]
        .collect()
    )


def encode_texts(name, texts, end_id):
    batch = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids + [end_id] for doc_id, encoding in zip(texts, batch)}


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.embedding_dedup, jobs.phrase_collocations]
)
def test_job_matches_reference_sql(spark, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_folder()}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(sql.render_sql(job.__name__)).to_arrow_table()
    assert_same_table(job(spark, tables_folder()).toArrow(), expected)


def test_fingerprints_are_reported_in_hex(spark, texts):
    result = {
        row.doc_id: row.fingerprint
        for row in jobs.simhash_dedup(spark, tables_folder("sf0.001")).collect()
    }
    assert result == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_suffix_array_dedup_reports_sha256_of_retained_bytes(spark, texts):
    raw = [text.encode() for text in texts.values()]
    deduped = [
        bytes(byte for byte, is_dup in zip(*pair) if not is_dup)
        for pair in zip(raw, repeated_window_masks(raw, 200))
    ]
    result = jobs.suffix_array_dedup(spark, tables_folder("sf0.001")).collect()
    assert [row.kept_sha256 for row in sorted(result)] == [
        hashlib.sha256(data).hexdigest() for data in deduped
    ]


def test_tokens_are_exported_and_counted(spark, texts, tmp_path):
    encoded = encode_texts("byte_bpe_50k.json", texts, 2)
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert (
        sorted(jobs.token_export(spark, tables_folder("sf0.001")).collect()) == expected
    )

    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"), 50256, plain_text=True)
    edge_cases = [(None, None), (-1, "<|endoftext|>"), (-1, "<|endoftext|>")]
    doc_index = write_token_stream(
        documents(spark, [*texts.items(), *edge_cases]), str(tmp_path), encoder
    )
    counts = jobs.token_counts(spark, str(tmp_path)).join(
        doc_index, ["file", "position_in_file"]
    )
    actual = sorted(counts["doc_id", "n_tokens"].collect(), key=by_id)
    assert actual == [(None, 1), (-1, 8), (-1, 8), *[row[::2] for row in expected]]


def test_packing_uses_minimum_number_of_sequences(spark, texts):
    encoded = encode_texts("word_bpe_49k.json", texts, 1)
    chunks = jobs.sequence_packing(spark, tables_folder("sf0.001")).collect()
    assert all(
        row.ids_crc32 == checksum(encoded[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    total_tokens = sum(map(len, encoded.values()))
    assert sum(row.length for row in chunks) == total_tokens
    assert len({row.sequence_id for row in chunks}) == -(-total_tokens // 2048)


def test_language_id_accuracy_on_held_out_documents(spark):
    predicted = jobs.language_id(spark, tables_folder()).join(
        read_table(spark, tables_folder(), "documents"), "doc_id"
    )
    rows = predicted.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert outcomes[True] >= 0.95 * outcomes.total()


def test_toxicity_recall_and_specificity_on_held_out_documents(spark):
    folder = tables_folder("sf0.1")
    docs = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder)
    model = toxicity.fit(docs, labels.filter("doc_id % 4 > 0"), CATEGORIES)
    scored = model.score(docs.filter("doc_id % 4 = 0")).join(labels, "doc_id")
    confusion = Counter(
        (row.toxic, row.probability.toxic >= 0.5) for row in scored.collect()
    )
    assert (
        confusion[1, True] >= 9 * confusion[1, False]
        and confusion[0, False] >= 99 * confusion[0, True]
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, texts):
    chunks = corpus_pipeline.run(
        spark, tables_folder("sf0.001"), output=str(tmp_path)
    ).collect()
    previous = texts
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_df.dtypes == read_table(spark, tables_folder(), "documents").dtypes
        current = dict(stage_df["doc_id", "text"].collect())
        assert (
            current != previous
            and set(current) <= set(previous)
            and len(current) > 0.7 * len(previous)
        )
        previous = current
    assert {row.doc_id: row.doc_tokens for row in chunks} == {
        doc_id: len(ids)
        for doc_id, ids in encode_texts("word_bpe_49k.json", previous, 1).items()
    }


def test_stages_remove_duplicates_and_contamination_and_preserve_edge_cases(spark):
    benchmark_text = read_table(spark, tables_folder(), "benchmark").first().text
    base = random_text("own", 30)
    passage = random_text("passage", 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (1, base),
        (1, base),
        (2, base),
        (None, "no id"),
        (3, f"{base[:20]} {benchmark_text}"),
    ]
    rows += [
        (4, f"{random_text(4, 200)} {passage}"),
        (5, f"{passage}\n{random_text(5, 200)}"),
    ]
    # Negative ids have no labels, so the first stage has no training data and keeps every document.
    docs = table(
        spark,
        SCHEMAS["documents"],
        [(n and n - 10_000, text, None, None, None) for n, text in rows],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_df = docs.selectExpr(
            "*", "1 AS probability", "1 AS component_id", "1 AS kept", "1 AS row"
        )
        docs = spark.createDataFrame(
            stage(spark, conflicting_df, tables_folder()).toArrow()
        )
    unchanged = {n: text for n, text in rows if n in (1, 5000, 5003, 5004, 5005)}
    assert {row.doc_id + 10_000: row.text for row in docs.collect()} == unchanged | {
        4: random_text(4, 200) + " ",
        5: random_text(5, 200),
    }


def test_edge_case_rows_pass_trained_toxicity_filter_and_are_packed(spark):
    rows = [
        (-1 - n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text("long", 50_000)])
    ]
    edge_cases = table(
        spark, SCHEMAS["documents"], [*rows, rows[3], (None, "no id", None, None, None)]
    )
    docs = (
        read_table(spark, tables_folder(), "documents")
        .union(edge_cases)
        .selectExpr("*", "1 AS probability", "1 AS ids")
    )
    non_toxic_df = corpus_pipeline.drop_toxic(spark, docs, tables_folder())
    assert (
        non_toxic_df.filter("doc_id >= 0").count() < docs.filter("doc_id >= 0").count()
    )
    assert Counter(non_toxic_df.filter("doc_id < 0").collect()) == Counter(
        [*rows, rows[3]]
    )
    chunks = corpus_pipeline.pack_sequences(
        spark, docs.filter("doc_id < 0 OR doc_id IS NULL"), tables_folder()
    )
    encoded = encode_texts(
        "word_bpe_49k.json", {row[0]: row[1] or "" for row in rows}, 1
    )
    expected = {
        doc_id: len(ids) * (2 if doc_id == rows[3][0] else 1)
        for doc_id, ids in encoded.items()
    }
    assert dict(chunks.groupBy("doc_id").sum("length").collect()) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert (
        stage(spark, table(spark, SCHEMAS["documents"], []), tables_folder()).collect()
        == []
    )
