"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dewline.llm import queries, queries_sql
from dewline.llm.__main__ import main
from dewline.llm.packing import assemble_sequences
from dewline.llm.tokens import tokenize_into_chunks
from dewline.runtime import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def reference_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def assert_native_plan(df):
    plan = df._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plan)


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, data_dir):
    texts = column_by_id(data_dir, "documents", "text")
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (i, reference_fold(i, 10) == 0, len(corpus.split_words(text)) + 1)
        for i, text in texts.items()
    ]
    assert rows[0].train_tokens == sum(row.n_known for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_formatted_chats_include_every_turn(spark, data_dir):
    turns = pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    chats = {
        row.conv_id: row for row in queries.formatted_chats(spark, data_dir).collect()
    }
    assert sum(row.n_turns for row in chats.values()) == len(turns)
    assert all(turn["text"] in chats[turn["conv_id"]].text for turn in turns)


def test_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    actual = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert any(actual["contaminated"].to_pylist())
    assert_rows(actual, collect_sorted_rows(expected))


def test_page_texts_match_article_content(spark, data_dir):
    pages = column_by_id(data_dir, "pages", "html")
    rows = queries.page_texts(spark, data_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_shards_are_balanced_by_byte_size(spark, data_dir):
    texts = column_by_id(data_dir, "documents", "text")
    shards_df = queries.document_shards(spark, data_dir)
    loads = Counter()
    assert_native_plan(shards_df)
    for row in shards_df.collect():
        text_bytes = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        loads[row.shard] += row.size
    assert not texts and sorted(loads) == list(range(40))
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_cli_writes_exact_duplicates_to_same_group(spark, data_dir, tmp_path):
    texts = column_by_id(data_dir, "documents", "text")
    component_by_text = {}
    main(["near-duplicates", data_dir, str(tmp_path / "groups")])
    rows = spark.read.parquet(str(tmp_path / "groups")).collect()
    for row in rows:
        assert (
            re.fullmatch("[0-9a-f]{16}", row.fingerprint)
            and row.component_id <= row.doc_id
        )
        assert (
            component_by_text.setdefault(texts[row.doc_id], row.component_id)
            == row.component_id
        )
    assert (
        len(set(component_by_text.values()))
        < len(component_by_text)
        < len(rows)
        == len(texts)
    )


def test_quality_verdicts_match_labels(spark, data_dir):
    labels = column_by_id(data_dir, "labels", "quality")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_native_plan(verdicts_df)
    rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert sum(row.kept == labels[row.doc_id] for row in rows) >= 0.97 * len(rows)


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_root):
    labels = column_by_id(sample_root / "sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, str(sample_root / "sf0.1")).collect()
    assert all(row.held_out == (reference_fold(row.doc_id, 5) == 0) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]


def test_each_stage_filters_its_injected_documents(spark, data_dir):
    texts = column_by_id(data_dir, "documents", "text")
    labels = column_by_id(data_dir, "labels", "toxic")
    benchmark_text = column_by_id(data_dir, "benchmark", "text")[0]

    def unique_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    # All of these documents, including the insults, are synthetic test data.
    injected = {
        5000: unique_text("clean", 3000) + "\n" + unique_text("shared", 60),
        5001: "you stupid idiot, you pathetic loser and worthless moron",
        5002: unique_text("own", 30) + "\n" + unique_text("shared", 61),
        5003: unique_text("shared", 60),
        5004: unique_text("clean", 3000) + " " + unique_text("shared", 62),
        5005: f"{unique_text('before', 20)} {' '.join(benchmark_text.split())} {unique_text('after', 20)}",
    }
    docs_df = corpus.make_documents_df(
        spark, [*texts.items(), *injected.items(), *corpus.edge_case_documents()]
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    removed_ids = [sorted(injected.keys() - output.keys()) for output in stage_outputs]
    assert removed_ids == [
        [5001],
        [5001, 5003],
        [5001, 5003, 5004],
        [5001, 5003, 5004, 5005],
    ]
    assert (stage_outputs[-1][5000], stage_outputs[-1][5002]) == (
        injected[5000],
        unique_text("own", 30),
    )
    non_toxic_ids = {doc_id for doc_id, toxic in labels.items() if not toxic}
    assert len(non_toxic_ids & stage_outputs[0].keys()) >= 0.98 * len(non_toxic_ids)
    pieces = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == stage_outputs[-1].keys()


def test_pack_stage_preserves_all_tokens(spark, data_dir):
    docs_df = corpus.make_documents_df(
        spark, [(1, "ka lo mi " * 900), (2, "ne su"), (3, None)]
    )
    expected = {
        (row.doc_id, row.piece): row.ids
        for row in tokenize_into_chunks(docs_df).collect()
    }
    pieces_df = materialize(corpus_pipeline.pack(spark, docs_df, data_dir))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    for row in pieces_df.collect():
        ids = sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
        assert ids == expected.pop(
            (row.doc_id, row.piece)
        ) and row.ids_crc32 == zlib.crc32(ids)
    assert not expected


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(f"{sample_dir}/{name}.parquet")[:0]
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        pieces_df.columns
        == "doc_id piece start length ids sequence_id offset ids_crc32".split()
    )
    assert pieces_df.isEmpty()
