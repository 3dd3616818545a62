"""Check the distributed suffix tree against a dictionary-based reference implementation."""

import gc
import math
import random
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dewline.llm.arrays import distinct, find_hashes, to_list_array, mix
from dewline.llm.contexts import Corpus, Trunk, Vocabulary
from dewline.llm.suffix_tree import fit_suffix_tree
from dewline.llm.text import sliced
from dewline.runtime import get_shared_dir
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    ascii_lower,
    edge_case_documents,
    random_text,
    split_words,
)

END = "<end of text>"
DEPTH, DIVERGENCE, DISCOUNT = 3, 5.0, 0.9


def tokens_with_history(text):
    """Return ``(history, token)`` pairs, with each history ordered most recent token first."""
    tokens = [END, *split_words(ascii_lower(text)), END]
    return [
        (tuple(tokens[max(i - DEPTH, 0) : i])[::-1], tokens[i])
        for i in range(1, len(tokens))
    ]


class ReferenceTree:
    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in tokens_with_history(text):
                for depth in range(len(history) + 1):
                    self.counts[history[:depth]][token] += 1
        self.totals = Counter(
            {context: c.total() for context, c in self.counts.items()}
        )
        nodes = sorted((c for c in self.counts if c and self.totals[c] >= 2), key=len)
        gains = {node: self.divergence(node) - DIVERGENCE for node in nodes} | {(): 0}
        for node in reversed(nodes):
            gains[node[:-1]] += max(gains[node], 0)
        self.states = {()}
        for node in nodes:
            if gains[node] >= 0 and node[:-1] in self.states:
                self.states.add(node)

    def divergence(self, node):
        return sum(
            n * math.log(self.chance(node, token, 1) / self.chance(node[:-1], token, 1))
            for token, n in self.counts[node].items()
        )

    def chance(self, node, token, n_held_out=0):
        n = self.counts[node][token] - n_held_out
        total = self.totals[node] - n_held_out
        n_distinct = len(self.counts[node])
        if not node:
            return (n + 0.1) / (total + 0.1 * (n_distinct + 1))
        backoff_mass = DISCOUNT * (n_distinct - (n_held_out and n == 0))
        return (
            max(n - DISCOUNT, 0)
            + backoff_mass * self.chance(node[:-1], token, n_held_out)
        ) / total

    def score(self, text):
        ngrams = tokens_with_history(text)
        states = [
            max(self.states & {h[:d] for d in range(DEPTH + 1)}, key=len)
            for h, _ in ngrams
        ]
        tokens = [token for _, token in ngrams]
        return (
            len(ngrams),
            sum(self.counts[()][token] > 0 for token in tokens),
            sum(math.log10(self.chance((), token)) for token in tokens),
            sum(map(math.log10, map(self.chance, states, tokens))),
        )


def random_patterned_text(rng):
    """Generate synthetic text in which the word after "b c" depends on the word before "b c"."""
    phrases = ["A b c one", "z b c two", "B z three"]
    return " ".join(
        f"{rng.choice(phrases)} {random_text(rng, rng.randint(0, 4))}"
        for _ in range(12)
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [(i, random_patterned_text(rng)) for i in range(150)] + edge_case_documents()


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(make_documents_df(spark, training), block_bytes=60_000)


@pytest.mark.parametrize("block_bytes", [20_000, 10**7])
def test_scores_match_reference(spark, training, tree, block_bytes):
    rng = random.Random(2)
    rows = training + [
        (1000 + i, random_patterned_text(rng) + " unheard") for i in range(20)
    ]
    rows += [(None, training[0][1])] * 200
    reference = ReferenceTree([text for _, text in training])
    assert tree.train_tokens == reference.totals[()]
    assert tree.states.count() == len(reference.states)
    assert ("c", "b", "a") in reference.states and ("ka", "lo") not in reference.states
    scores_df = tree.score(make_documents_df(spark, rows), block_bytes)
    assert_rows(scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows])


def test_probabilities_sum_to_one_for_every_state(training):
    reference = ReferenceTree([text for _, text in training[:150]])
    tokens = [*reference.counts[()], "any unknown word"]
    for state in reference.states:
        assert sum(reference.chance(state, token) for token in tokens) == pytest.approx(
            1
        )


def test_unseen_text_scores_higher_than_its_shuffled_version(spark, tree):
    rng = random.Random(3)
    words = random_patterned_text(rng).split()
    rows = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(tree.score(make_documents_df(spark, rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score > shuffled.score


def test_rare_context_remains_predictive_in_large_corpus(spark):
    filler = [(i, "la " * 1000) for i in range(600)]
    rare = [(1000 + i, "la quince jelly la") for i in range(3)]
    tree = fit_suffix_tree(make_documents_df(spark, filler + rare))
    rows = [(0, "quince jelly"), (1, "jelly quince")]
    ordered, swapped = sorted(tree.score(make_documents_df(spark, rows)).collect())
    assert ordered.score > swapped.score + 4
    reference = ReferenceTree([text for _, text in filler + rare])
    assert tuple(ordered)[1:] == pytest.approx(reference.score("quince jelly"))


@pytest.mark.parametrize(("bucket_tokens", "broadcast_grams"), [(25, 0), (500, 100)])
def test_scores_match_reference_with_small_buckets_and_joined_counts(
    cramped, bucket_tokens, broadcast_grams
):
    rng = random.Random(4)
    training = [(i, random_patterned_text(rng)) for i in range(60)] + [
        (60, "b c one")
    ] * 600
    rows = (
        training
        + [(None, random_patterned_text(rng) + " unheard")] * 30
        + [(61, None), (None, "")]
    )
    tree = fit_suffix_tree(
        make_documents_df(cramped, training),
        bucket_tokens=bucket_tokens,
        broadcast_grams=broadcast_grams,
    )
    reference = ReferenceTree([text for _, text in training])
    assert Counter(row.depth for row in tree.states.collect()) == Counter(
        map(len, reference.states)
    )
    scores_df = tree.score(make_documents_df(cramped, rows))
    assert_rows(scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows])


@pytest.mark.parametrize(
    ("depth", "bucket_tokens"), [(0, 20_000), (1, 20_000), (4, 10**6)]
)
def test_scores_match_reference_with_large_buckets_and_varying_depth(
    spark, monkeypatch, depth, bucket_tokens
):
    monkeypatch.setitem(globals(), "DEPTH", depth)
    rng = random.Random(7)
    training = [(i, random_patterned_text(rng) if i % 10 else "") for i in range(1300)]
    rows = training[:30] + [
        (None, random_patterned_text(rng) + " unheard b c one"),
        (None, None),
    ]
    tree = fit_suffix_tree(
        make_documents_df(spark, training), max_depth=depth, bucket_tokens=bucket_tokens
    )
    reference = ReferenceTree([text for _, text in training])
    assert Counter(row.depth for row in tree.states.collect()) == Counter(
        map(len, reference.states)
    )
    scores_df = tree.score(make_documents_df(spark, rows))
    assert_rows(scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows])


def test_shuffle_bytes_per_token_are_bounded(spark, monkeypatch):
    rng = random.Random(8)
    docs_df = make_documents_df(spark, [(i, random_text(rng, 500)) for i in range(40)])
    shuffled_dfs = []
    original_repartition = type(docs_df).repartition

    def repartition_spy(df, *keys):
        if "back0" in df.columns:
            shuffled_dfs.append(df)
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(docs_df), "repartition", repartition_spy)
    tree = fit_suffix_tree(docs_df)
    assert 0 < sum(df.toArrow().nbytes for df in shuffled_dfs) < 12 * tree.train_tokens


@pytest.mark.parametrize("n_frequent", [0, 1000, 200_000])
def test_vocabulary_resolves_token_id_collisions(n_frequent):
    tokens = np.random.default_rng(9).permutation(np.arange(-100_000, 100_000))
    vocabulary = Vocabulary.of(tokens[:n_frequent].view(np.uint64))
    table = pa.table(
        [*vocabulary.ids(to_list_array(tokens, [0, 7, 7, 200_000]))],
        ["back0", "other0"],
    )
    assert vocabulary.back(0, table).view(np.int64).tolist() == tokens.tolist()
    assert (
        vocabulary.back(0, table.slice(1)).view(np.int64).tolist()
        == tokens[7:].tolist()
    )


def test_singleton_ngram_counts_are_not_stored(tree):
    rows = tree.branches.collect()
    counts = [n for row in rows for n in row.counts]
    assert min(counts) == 2
    assert len(counts) < sum(len(row.grams) for row in rows)


def test_worker_gc_skips_imported_modules(spark):
    def check_gc_tracking(*_):
        yield {"searched": np.array([any(obj is np for obj in gc.get_objects())])}

    corpus = Corpus(
        spark.range(0, 4, 1, 4).select(F.lit("a b").alias("text")), DEPTH, 10**6
    )
    assert_rows(corpus.scan(check_gc_tracking, "searched boolean"), [(False,)] * 4)


def test_frequent_words_and_duplicates_do_not_skew_groups(spark):
    text = F.when(F.col("id") % 2 == 0, "la la la la la").otherwise(
        F.concat(F.lit("the "), "id")
    )
    corpus = Corpus(
        spark.range(0, 8000, 1, 16).select(text.alias("text")), DEPTH, 10**6
    )
    trunk = Trunk.of(corpus, 500)
    groups = trunk.histories(corpus, trunk.parts, trunk.parts > 0).groupBy(
        "bucket", "part"
    )
    sizes = [row.n for row in groups.agg(F.sum(F.size("back0")).alias("n")).collect()]
    assert sum(sizes) == 4000 * (6 + 3)
    assert max(sizes) <= 1000


def test_fit_and_score_disk_usage_per_token_is_bounded(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def get_file_sizes():
        sizes = {}
        for directory in (get_shared_dir(spark), *disk_manager.localDirsString()):
            for path in Path(directory).rglob("*.*"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    rng = random.Random(5)
    existing_files = get_file_sizes()
    docs_df = make_documents_df(spark, [(i, random_text(rng, 500)) for i in range(400)])
    n_tokens = sum(
        row.n_tokens for row in fit_suffix_tree(docs_df).score(docs_df).collect()
    )
    assert (
        sum(
            size
            for path, size in get_file_sizes().items()
            if path not in existing_files
        )
        < 10 * n_tokens
    )


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    small_batches, large_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def sliced_spy(batches, limit):
        for batch in batches:
            (small_batches if batch.nbytes < 3_000_000 else large_batches).add(1)
            yield from sliced([batch], limit=limit)

    monkeypatch.setattr("dewline.llm.contexts.sliced", sliced_spy)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    text = F.repeat(F.concat(F.lpad(F.col("id") % 7, 99, "0"), F.lit(" ")), 100)
    docs_df = spark.range(0, 1000, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    scores_df = (
        fit_suffix_tree(docs_df).score(docs_df).select("doc_id", "n_tokens", "n_known")
    )
    assert_rows(scores_df, [(i, 101, 101) for i in range(1000)])
    assert large_batches.value == 0 < small_batches.value
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("size", [0, 1, 50_000])
@pytest.mark.parametrize("scramble", [mix, np.asarray])
def test_distinct_and_lookup_handle_hash_prefix_collisions(size, scramble):
    hashes = scramble(np.random.default_rng(6).integers(0, 30_000, size, np.uint64))
    values, inverse = distinct(hashes)
    assert sorted(values.tolist()) == sorted(set(hashes.tolist()))
    assert values[inverse].tolist() == hashes.tolist()
    for known in (values[::-2], values[:0]):
        indices = {value: index for index, value in enumerate(known.tolist())}
        assert find_hashes(hashes, known).tolist() == [
            indices.get(h, -1) for h in hashes.tolist()
        ]


def test_empty_tables(spark, tree):
    assert tree.score(make_documents_df(spark, [])).collect() == []
    untrained = fit_suffix_tree(make_documents_df(spark, []))
    assert_rows(
        untrained.score(make_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
