"""Tests that packing preserves token IDs and outperforms best-fit decreasing."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from dewline.llm import tokens
from dewline.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from dewline.llm.tokens import TOKENIZER_FILE, tokenize_into_chunks
from dewline.runtime import materialize
from tests.llm import corpus

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def count_sequences(placements, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def test_token_ids_match_tokenizer_for_any_whitespace(spark, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(16)
    fragments = [
        *" \n \n\t\r\xa0\u2003\u3000\x85\x1c",
        *"a7'sé.你😀—",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    docs = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for i in range(3000)
    ]
    pieces = tokenize_into_chunks(corpus.make_documents_df(spark, docs)).collect()
    assert {row.doc_id: decode_token_ids(row.ids) for row in pieces} == {
        i: ids_of(t) for i, t in docs
    }


def test_packed_sequences_preserve_all_document_tokens(spark, ids_of):
    rng = random.Random(17)
    docs = [(i, corpus.random_text(rng, rng.randint(1, 60))) for i in range(200)]
    docs += [
        (200 + n, " a" * n) for n in (62, 63, 64, 127, 128)
    ] + corpus.edge_case_documents()
    packed_df = materialize(
        pack_documents(corpus.make_documents_df(spark, docs), capacity=64)
    )
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert count_sequences(rows, 64) == len(sequences)

    expected = []
    for doc_id, text in docs:
        ids = ids_of(text)
        end_offsets = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        spans = enumerate(zip([0, *end_offsets], end_offsets, strict=False))
        expected += [
            (doc_id, piece, start, ids[start:end]) for piece, (start, end) in spans
        ]
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in rows
    ]
    assert corpus.to_multiset(actual) == corpus.to_multiset(expected)


def test_evolution_beats_best_fit_decreasing_on_triplets(spark):
    rng, lengths = random.Random(18), []
    for _ in range(80):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1000 - first - second]
    pieces_df = corpus.make_df(
        spark, [(i, 0, n) for i, n in enumerate(lengths)], PIECES_SCHEMA
    )
    counts = [
        count_sequences(place_pieces(pieces_df, 1000, config).collect(), 1000)
        for config in (
            EvolutionConfig(epochs=1, offspring=0),
            EvolutionConfig(offspring=300),
        )
    ]
    assert 80 <= counts[1] < counts[0] <= best_fit_decreasing(lengths, 1000)


def test_sharded_packing_is_independent_of_input_partitioning(cramped):
    rng = random.Random(19)
    rows = [(i, 0, rng.randint(1, 100)) for i in range(2000)] + [
        (None, None, 34)
    ] * 1000
    pieces_df = corpus.with_conflicting_columns(
        corpus.make_df(cramped, rows, PIECES_SCHEMA)
    )
    config = EvolutionConfig(shard_size=500, epochs=2)
    baseline, repartitioned = (
        place_pieces(pieces_df.repartition(n), 100, config).collect() for n in (1, 5)
    )
    assert corpus.to_multiset(baseline) == corpus.to_multiset(repartitioned)
    assert corpus.to_multiset(row[:3] for row in baseline) == corpus.to_multiset(rows)
    assert (
        count_sequences(baseline, 100)
        <= best_fit_decreasing([row[2] for row in rows], 100) + 6
    )
    corpus.assert_conflicting_columns_preserved(baseline)


def test_rejects_invalid_input(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        place_pieces(corpus.make_df(spark, [(1, 0, 11)], PIECES_SCHEMA), 10)
    word_tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_chunks(
            corpus.make_documents_df(spark, []), tokenizer_path=word_tokenizer_path
        )


def test_empty_table(spark):
    assert pack_documents(corpus.make_documents_df(spark, [])).collect() == []
