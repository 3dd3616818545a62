"""Test the multi-pattern contamination search against brute-force n-gram matching."""

import random
import re
from collections import defaultdict

import pytest

from dewline.llm.decontamination import find_contamination, remove_contaminated
from tests.llm import corpus
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_df,
    ascii_lower,
    edge_case_documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    items = [
        (i, random_text(rng, rng.choice([2, 3, 5, 9, 10, 11, 40]))) for i in range(30)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "One"),
        (None, "no id at all"),
        (2, "same id again"),
    ]
    items += [(33, items[5][1]), (34, "go " * 12), (35, "x" * 49_999 + "y")]
    docs = [(i, random_text(rng, rng.randint(0, 400))) for i in range(40)]
    for index, (_, text) in enumerate(items):
        words = (text or "").split()
        excerpt = ", ".join(
            words[rng.randint(0, 1) :][: rng.choice([9, 10, 99])]
        ).title()
        docs.append((100 + index, f"{random_text(rng, rng.randint(0, 200))} {excerpt}"))
        docs.append((200 + index, f"{text}\n{random_text(rng, 3)}-{text}"))
    docs += [(300, "no id"), (301, "at all"), (302, "go " * 500)]
    return docs + edge_case_documents(), items


@pytest.mark.parametrize("max_pass_bytes", [1500, 10**7])
def test_hits_match_brute_force(spark, tables, max_pass_bytes):
    docs, items = tables
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    rows = find_contamination(
        make_documents_df(spark, docs), benchmark_df, 10, max_pass_bytes
    ).collect()
    actual = [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in rows]
    assert to_multiset(actual) == to_multiset(brute_force(docs, items))
    corpus.assert_conflicting_columns_preserved(rows)


def test_multi_pass_benchmark_is_not_collected_to_driver(cramped, monkeypatch):
    items = [(i, f"question {i} of many") for i in range(50)]
    docs = [
        (1, "Question 7 of many, question 42 of many"),
        (2, "no question"),
        (3, None),
    ]
    docs_df = make_documents_df(cramped, docs)
    benchmark_df = make_df(cramped, items, ITEMS_SCHEMA)

    def require_at_most_one_row(action):
        def wrapper(df):
            assert df.count() <= 1
            return action(df)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toLocalIterator"):
            patch.setattr(
                type(docs_df),
                name,
                require_at_most_one_row(getattr(type(docs_df), name)),
            )
        result_df = find_contamination(docs_df, benchmark_df, max_pass_bytes=200)
    rows = result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect()
    assert to_multiset(rows) == to_multiset(brute_force(docs, items))
    assert (
        find_contamination(docs_df.limit(0), benchmark_df, max_pass_bytes=200).collect()
        == []
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = (
        make_documents_df(spark, [(1, "no id"), (2, "at all")])
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert (
        remove_contaminated(
            docs_df, make_df(spark, [(1, "no id at all")], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_remove_contaminated_preserves_clean_rows(spark, tables):
    docs, items = tables
    docs_df = make_documents_df(spark, docs).withColumnRenamed("key", "n_words")
    result_df = remove_contaminated(docs_df, make_df(spark, items, ITEMS_SCHEMA))
    clean_docs = [
        doc
        for doc, row in zip(docs, brute_force(docs, items), strict=True)
        if not row[2]
    ]
    assert result_df.columns == docs_df.columns
    assert to_multiset(
        result_df.select("doc_id", "text", "n_words").collect()
    ) == to_multiset((*doc, "my key") for doc in clean_docs)


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    (row,) = find_contamination(docs_df, make_df(spark, [], ITEMS_SCHEMA)).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])
