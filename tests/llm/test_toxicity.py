"""Toxicity classifier accuracy on held-out texts. The insults are synthetic nonsense words."""

import random

import pytest

from dewline.llm.toxicity import fit_from_labels, fit_toxicity
from tests.llm import corpus
from tests.llm.corpus import make_documents_df

INSULTS = "grubnik snarfle blargh zorpish crudwit fumblo".split()
LABELS_SCHEMA = "doc_id long, toxic int"


def random_document(rng, is_toxic):
    words = corpus.random_text(rng, rng.randint(10, 150)).split()
    for _ in range(rng.randint(1, 3) if is_toxic else 0):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS).title() + "!")
    return " ".join(words)


def collect_scores(spark, model, docs):
    return (
        make_documents_df(spark, docs).select("doc_id", model.score("text")).collect()
    )


@pytest.fixture(scope="module")
def training():
    """Return training documents, every fifth of which is toxic."""
    rng = random.Random(20)
    return [(i, random_document(rng, i % 5 == 0)) for i in range(1500)]


@pytest.fixture(scope="module")
def model(spark, training):
    """Fit on partially labelled texts, a third of which are near-duplicates of one toxic text."""
    duplicates = [
        (2000 + i, f"{training[0][1]} innocent bystander {i % 2}") for i in range(750)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (i, 1) for i, _ in duplicates
    ]
    labels += [(None, 1), (7, None), (5, 0), (5, 1), (9001, 1), (99_999, 1)]
    docs = make_documents_df(
        spark, training + duplicates + corpus.edge_case_documents()
    )
    return fit_from_labels(
        docs,
        corpus.with_conflicting_columns(corpus.make_df(spark, labels, LABELS_SCHEMA)),
    )


def accuracy(spark, model):
    rng = random.Random(21)
    test_docs = [(i, random_document(rng, i % 2 == 0)) for i in range(400)]
    return (
        sum(
            (s >= 0.5) == (i % 2 == 0)
            for i, s in collect_scores(spark, model, test_docs)
        )
        / 400
    )


def test_classifies_held_out_texts(spark, model):
    assert accuracy(spark, model) >= 0.97


def test_fits_on_capped_samples_without_negative_labels(spark, training):
    toxic = make_documents_df(spark, training[:1000:5])
    unlabelled = make_documents_df(spark, training[1000:])
    model = fit_toxicity(toxic, unlabelled, 0.2, max_toxic=150, max_unlabelled=400)
    assert accuracy(spark, model) >= 0.95


def test_scores_full_text_and_ignores_training_near_duplicates(spark, model):
    prefix = corpus.random_text(random.Random(22), 3000)
    docs = [(1, f"{prefix} grubnik blargh"), (2, prefix), (3, "innocent bystander")]
    assert {i for i, score in collect_scores(spark, model, docs) if score >= 0.5} == {1}


def test_stem_shared_with_clean_texts_is_toxic_only_when_repeated(spark):
    rng = random.Random(23)

    def make_text(is_toxic):
        n_stems = rng.randint(2, 4) if is_toxic else rng.random() < 0.3
        stems = (f"grubni{corpus.random_text(rng, 1)}" for _ in range(n_stems))
        return " ".join([corpus.random_text(rng, rng.randint(10, 150)), *stems])

    train_docs, test_docs = (
        [(i, make_text(i % 5 == 0)) for i in range(n)] for n in (1500, 400)
    )
    model = fit_toxicity(
        make_documents_df(spark, train_docs[::5]),
        make_documents_df(spark, train_docs),
        0.2,
    )
    assert (
        sum(
            (s >= 0.5) == (i % 5 == 0)
            for i, s in collect_scores(spark, model, test_docs)
        )
        >= 392
    )


def test_edge_case_documents_are_scored_as_clean(spark, model):
    scores = collect_scores(spark, model, corpus.edge_case_documents())
    assert len(scores) == len(corpus.edge_case_documents())
    assert all(0 <= score < 0.5 for _, score in scores)
    assert collect_scores(spark, model, []) == []


def test_predicts_prior_when_training_set_is_empty(spark):
    model = fit_from_labels(
        make_documents_df(spark, []), corpus.make_df(spark, [], LABELS_SCHEMA)
    )
    scores = collect_scores(spark, model, [(1, "grubnik"), (2, None)])
    assert [score for _, score in scores] == pytest.approx([0.1, 0.1])
