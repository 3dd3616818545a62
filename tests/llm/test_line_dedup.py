"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from dewline.llm.line_dedup import deduplicate_lines
from dewline.runtime import materialize
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_text, split_words


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force(docs, max_edits):
    def is_near_duplicate(a, b):
        is_candidate = (
            min(len(a), len(b)) >= 5 and len(set(a) ^ set(b)) <= 2 * max_edits
        )
        return is_candidate and edit_distance(a, b) <= max_edits

    seen = []
    for doc_id, text in sorted(docs):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for line in text.split("\n"):
            words = split_words(line)
            if words and words in seen:
                n_exact += 1
            elif any(is_near_duplicate(words, seen_words) for seen_words in seen):
                n_near += 1
            else:
                retained_lines.append(line)
            n_lines += bool(words)
            seen.append(words)
        yield doc_id, "\n".join(retained_lines), n_lines, n_exact, n_near


def apply_random_edits(rng, words):
    words = list(words)
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["a", "b", "C"], k=rng.randint(0, 1)
        )
    return rng.choice([" ", " ", "\t "]).join(words)


def to_result_tuples(rows):
    return [
        (row.doc_id, row.text, row.n_lines, row.n_exact, row.n_near) for row in rows
    ]


@pytest.mark.parametrize(("session", "max_edits"), [("spark", 1), ("cramped", 2)])
def test_deduplication_matches_brute_force(request, session, max_edits):
    rng = random.Random(max_edits)
    base_lines = [random_text(rng, rng.randint(0, 14)).split() for _ in range(150)]
    base_lines += [rng.choices("ab", k=7) for _ in range(10)]
    texts = [
        "\n".join(apply_random_edits(rng, rng.choice(base_lines)) for _ in range(6))
        for _ in range(80)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result_df = deduplicate_lines(
        make_documents_df(request.getfixturevalue(session), docs), max_edits
    )
    expected = list(brute_force(docs, max_edits))
    assert sum(row[4] for row in expected) > 50
    assert sorted(to_result_tuples(result_df.collect())) == expected


def test_deduplicates_thousands_of_template_variants_to_one_line(cramped):
    docs = [(i, f"this page was seen {i} times\nown line {i}") for i in range(5000)]
    result_df = deduplicate_lines(materialize(make_documents_df(cramped, docs)))
    expected = [(i, f"own line {i}", 2, 0, 1) for i in range(1, 5000)]
    assert sorted(to_result_tuples(result_df.collect())) == [
        (*docs[0], 2, 0, 0),
        *expected,
    ]
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
    assert "hashpartitioning(cast(" not in final_plan


def test_keeps_earliest_variant_without_grouped_map_udf(spark):
    result_df = deduplicate_lines(
        make_documents_df(spark, [(2, "a b c d e f"), (1, "a b c d e")])
    )
    assert sorted(to_result_tuples(result_df.collect())) == [
        (1, "a b c d e", 1, 0, 0),
        (2, "", 1, 0, 1),
    ]
    assert (
        "FlatMapGroups" not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_documents(spark):
    docs = corpus.edge_case_documents()
    rows = deduplicate_lines(make_documents_df(spark, docs)).collect()
    # Only the null-id duplicate is emptied: identical rows with the same id count as one document.
    expected = [(None, "") if doc == (None, docs[7][1]) else doc for doc in docs]
    assert corpus.to_multiset(
        (row.doc_id, row.text) for row in rows
    ) == corpus.to_multiset(expected)
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
