"""A word-level probabilistic suffix tree for scoring texts by likelihood.

A *state* is a context: the last few tokens, or none for the root. Following Ron, Singer and Tishby
(1996), a context becomes a state if its next-token distribution diverges from that of its parent,
the context that is one token shorter. Each token is predicted by the longest state that is a suffix
of its history. States and counts grow with the corpus, so they are stored in DataFrames.

A token's probability is its root probability times one factor per state down to the longest match.
The factor is the state's backoff weight, times a boost if the token was observed in that state.

Spark counts the n-grams of the trunk (the top of the tree) and groups token positions by bucket
(see `dewline.llm.contexts`), so each position is shuffled once for all depths. Each bucket is
joined to the trunk counts it needs. Buckets are processed in several passes, so only one pass's
shuffle data is on disk at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    distinct,
    elements,
    find_hashes,
    group_by_hash,
    collect_lists_by_key,
    match_hashes,
    bounds_to_run_ids,
    split_by_weight,
    nonempty_bounds_to_run_ids,
    count_by_hash,
)
from dewline.llm.contexts import (
    BATCH_BYTES,
    NULL_HASH,
    Corpus,
    Trunk,
    Vocabulary,
    extend_contexts,
    map_buffered_tables,
)
from dewline.llm.text import MAX_BATCH_BYTES
from dewline.runtime import materialize_and_release, small_batches

# Additive smoothing at the root, applied to every token plus one entry for all unknown tokens.
ROOT_SMOOTHING = 0.1

# Multiples of this step sum exactly, in any order, for scores of up to half a million.
_WEIGHT_QUANTIZATION_STEP = 2.0**-34
# Scoring also shuffles states, rows and their weights, which more than doubles the shuffle size.
_FITTING_PASSES, _SCORING_PASSES = 2, 5
_MIN_GROUPS_PER_PASS = 8
# Above this many groups, few of a text's positions share a bucket and more counts need the join.
# That shuffles more data per position, so the number of passes grows by a third to compensate.
_GROUP_COUNT_THRESHOLD = 1000
# Small enough for the per-position arrays of a batch of branches to fit in the CPU cache.
_EVALUATION_BATCH_SIZE = 1 << 15

_GROUP_KEYS = ("bucket", "part")
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_LIST_COLUMNS = ("contexts", "totals", "followers", "grams", "counts")


@dataclass(frozen=True)
class _TrunkModel:
    """Trunk statistics shared with every task.

    ``totals`` and ``followers`` hold the total and distinct next-token counts per context.
    ``common`` broadcasts the most frequent n-grams, sorted by hash, and their counts.
    ``vocabulary`` encodes the tokens of each position for the shuffle.
    """

    trunk: Trunk
    totals: np.ndarray
    followers: np.ndarray
    common: Broadcast
    vocabulary: Vocabulary
    discount: float

    @property
    def mass(self) -> float:
        return self.totals[0] + ROOT_SMOOTHING * (self.followers[0] + 1)

    def common_counts(
        self, path: list[int], tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and broadcast count (0 if absent) of each (path context, token) pair."""
        ngrams = extend_contexts(
            self.trunk.contexts, np.array(path)[:, None], tokens
        ).ravel()
        common_ngrams, counts = self.common.value
        if not len(common_ngrams):
            return ngrams, np.zeros(len(ngrams), np.int64)
        idx = np.searchsorted(common_ngrams[:-1], ngrams)
        return ngrams, np.where(common_ngrams[idx] == ngrams, counts[idx], 0)

    def counts(
        self, path: list[int], tokens: np.ndarray, rare_counts: pa.Table
    ) -> np.ndarray:
        """Return token counts per path context, from the broadcast or else ``rare_counts``."""
        ngrams, counts = self.common_counts(path, tokens)
        rare_idx = np.flatnonzero(counts == 0)
        match_idx = find_hashes(ngrams[rare_idx], _hashes(rare_counts, "rare_grams"))
        counts[rare_idx] = np.append(elements(rare_counts["rare_counts"]), 0)[match_idx]
        return counts.reshape(len(path), -1)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``is_state`` marks the trunk contexts that are states, and ``rare_counts`` holds the trunk
    n-grams that ``model`` does not broadcast. ``branches`` lists each bucket's states and their
    n-grams by ``depth``, with the index of the fitting pass that stored them in ``turn``. N-grams
    that occurred only once (the majority) come last and have no entry in ``counts``.
    """

    model: _TrunkModel
    is_state: np.ndarray
    rare_counts: DataFrame
    branches: DataFrame
    bucket_tokens: int

    @property
    def max_depth(self) -> int:
        """The maximum context length, in tokens."""
        return self.model.trunk.max_depth

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.model.totals[0])

    @property
    def unknown(self) -> float:
        """The log10 probability of an out-of-vocabulary token at the root."""
        return math.log10(ROOT_SMOOTHING / self.model.mass)

    @property
    def states(self) -> DataFrame:
        """The ``context`` and ``depth`` of each state, including the root."""
        trunk = self.model.trunk
        trunk_nodes = pa.table(
            {"context": trunk.contexts.view(np.int64), "depth": trunk.depths}
        )
        states_df = self.branches.sparkSession.createDataFrame(
            trunk_nodes.filter(self.is_state)
        )
        states_df = states_df.union(
            self.branches.select(F.explode("contexts"), "depth")
        )
        return states_df.withColumn("depth", F.col("depth").cast("int"))

    def score(
        self, docs_df: DataFrame, block_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        the root (unigram) model. ``n_known`` counts the tokens seen in training. A null or empty
        text consists of just the end token. Null and duplicate ids are scored like any other, and
        other columns are ignored. ``docs_df`` is read several times, so it must be deterministic.
        """
        rows_df = docs_df.select(
            F.col("doc_id").cast("long"), F.ifnull("text", F.lit("")).alias("text")
        )
        rows_df = rows_df.withColumn("row", F.xxhash64("doc_id", "text"))
        corpus = Corpus(rows_df.drop("doc_id"), self.max_depth, block_bytes)
        trunk = self.model.trunk
        with small_batches(docs_df.sparkSession, BATCH_BYTES):
            bucket_sizes = trunk.bucket_sizes(corpus)
        # A bucket's states are replicated to each part, so split only clearly oversized buckets.
        part_counts = bucket_sizes // (2 * self.bucket_tokens) + 1
        pass_dfs = []
        for bucket_mask in _iter_pass_masks(part_counts, _SCORING_PASSES):
            states_df = self._states_per_part(part_counts, bucket_mask)
            positions_df = trunk.histories(
                corpus, part_counts, bucket_mask, self.model.vocabulary
            )
            joined_df = _join_rare_counts(
                positions_df, part_counts, self.model, self.rare_counts
            )
            lookup_df = states_df.unionByName(joined_df, allowMissingColumns=True)
            n_shards = int(bucket_sizes[bucket_mask].sum()) // self.bucket_tokens + 1
            with small_batches(docs_df.sparkSession, BATCH_BYTES):
                pass_dfs.append(
                    materialize_and_release(
                        self._sums(positions_df, lookup_df, n_shards)
                    )
                )

        # Rows with the same id and text were summed together, so divide by the number of copies.
        ids_df = materialize_and_release(rows_df.drop("text"))
        copies_df = ids_df.select("row", F.lit(1).alias("copies"))
        sums_df = (
            reduce(DataFrame.union, pass_dfs)
            .unionByName(copies_df, allowMissingColumns=True)
            .groupBy("row")
            .agg(
                *((F.sum(name) / F.sum("copies")).alias(name) for name in _SUM_COLUMNS)
            )
        )
        all_unknown_score = F.col("n_tokens") * self.unknown
        return ids_df.join(sums_df, "row").select(
            "doc_id",
            *(F.col(name).cast("long") for name in ("n_tokens", "n_known")),
            *(
                (all_unknown_score + F.col(name)).alias(name)
                for name in ("base_score", "score")
            ),
        )

    def _states_per_part(
        self, part_counts: np.ndarray, bucket_mask: np.ndarray
    ) -> DataFrame:
        """Replicate selected buckets' branches per part, reading only the passes that hold them."""
        fit_masks = enumerate(_iter_pass_masks(self.model.trunk.parts, _FITTING_PASSES))
        pass_ids = [
            pass_id for pass_id, fit_mask in fit_masks if np.any(fit_mask & bucket_mask)
        ]
        plan_df = _build_bucket_plan(
            self.branches.sparkSession, part_counts, bucket_mask
        )
        return (
            self.branches.filter(F.col("turn").isin(pass_ids))
            .join(F.broadcast(plan_df), "bucket")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .drop("turn", "parts")
        )

    def _sums(
        self, positions_df: DataFrame, lookup_df: DataFrame, n_shards: int
    ) -> DataFrame:
        """Compute partial sums per ``row`` over the positions of one pass."""
        model, is_state = self.model, self.is_state

        def score_group(group: pa.Table, lookup: pa.Table) -> pa.Table:
            sums = _score_bucket(model, is_state, group, lookup)
            shard = pa.array(sums["row"].to_numpy() % n_shards)
            return collect_lists_by_key(sums.append_column("shard", shard), "shard")

        array_fields = ", ".join(f"{name} array<double>" for name in _SUM_COLUMNS)
        return (
            positions_df.groupBy(*_GROUP_KEYS)
            .cogroup(lookup_df.groupBy(*_GROUP_KEYS))
            .applyInArrow(score_group, f"shard long, row array<long>, {array_fields}")
            .groupBy("shard")
            .applyInArrow(
                _sum_shard_by_row,
                ", ".join(["row long", *(f"{name} double" for name in _SUM_COLUMNS)]),
            )
        )


def fit_suffix_tree(
    docs_df: DataFrame,
    *,
    max_depth: int = 3,
    min_divergence: float = 5.0,
    discount: float = 0.9,
    block_bytes: int = MAX_BATCH_BYTES,
    bucket_tokens: int = 300_000,
    broadcast_grams: int = 1_000_000,
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row, including duplicate rows.

    A context's divergence is its count times the Kullback-Leibler divergence, in nats, of its
    smoothed distribution from its parent's. Estimates are leave-one-out, because sparse counts
    would otherwise always appear to diverge. This requires at least two occurrences, and every such
    context of up to ``max_depth`` tokens is tested, regardless of corpus size.

    A subtree is retained if its nodes reach ``min_divergence`` on average.

    The remaining settings affect only performance. A task tokenizes ``block_bytes`` of text and
    processes about ``bucket_tokens`` positions at a time. The counts of up to ``broadcast_grams``
    frequent n-grams are broadcast, and the rest are looked up with a join.

    An empty corpus produces a root-only tree that assigns probability 1 to every token.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    corpus = Corpus(docs_df.select("text"), max_depth, block_bytes)
    with small_batches(docs_df.sparkSession, BATCH_BYTES):
        trunk = Trunk.of(corpus, bucket_tokens)
        counts_df = materialize_and_release(trunk.count_grams(corpus))
    totals, followers = np.zeros((2, len(trunk.contexts)), np.int64)
    for node, *stats in (
        counts_df.groupBy("node").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[node], followers[node] = stats
    common_broadcast, vocabulary, rare_df = _split_counts_by_frequency(
        counts_df, broadcast_grams
    )
    model = _TrunkModel(
        trunk, totals, followers, common_broadcast, vocabulary, discount
    )

    def fit_bucket(positions: pa.Table, rare_counts: pa.Table) -> pa.Table:
        return _fit_bucket(model, min_divergence, positions, rare_counts)

    array_fields = ", ".join(f"{name} array<long>" for name in _LIST_COLUMNS)
    schema = f"bucket long, path array<long>, gains array<double>, depth long, {array_fields}"
    pass_dfs = []
    for pass_id, bucket_mask in enumerate(
        _iter_pass_masks(trunk.parts, _FITTING_PASSES)
    ):
        positions_df = trunk.histories(corpus, trunk.parts, bucket_mask, vocabulary)
        joined_df = _join_rare_counts(positions_df, trunk.parts, model, rare_df)
        cogrouped = positions_df.groupBy(*_GROUP_KEYS).cogroup(
            joined_df.groupBy(*_GROUP_KEYS)
        )
        with small_batches(docs_df.sparkSession, BATCH_BYTES):
            pass_df = materialize_and_release(
                cogrouped.applyInArrow(fit_bucket, schema)
            )
        pass_dfs.append(pass_df.withColumn("turn", F.lit(pass_id)))
    fitted_df = reduce(DataFrame.union, pass_dfs)

    is_state = _prune_trunk(trunk, fitted_df, min_divergence)
    retained_df = _build_bucket_plan(
        docs_df.sparkSession, trunk.parts, is_state[bounds_to_run_ids(trunk.bounds)]
    )
    branches_df = fitted_df.drop("path", "gains").join(
        F.broadcast(retained_df), "bucket", "left_semi"
    )
    return SuffixTree(model, is_state, rare_df, branches_df, bucket_tokens)


def _split_counts_by_frequency(
    counts_df: DataFrame, limit: int
) -> tuple[Broadcast, Vocabulary, DataFrame]:
    """Return a broadcast of up to ``limit`` frequent n-grams, their vocabulary, and the rest."""
    count_col = F.col("n")
    max_rare_count = 0
    remaining = limit
    histogram_df = counts_df.groupBy(F.floor(4 * F.log2(count_col))).agg(
        F.max(count_col), F.count("*")
    )
    for _, bin_max, bin_size in sorted(histogram_df.collect(), reverse=True):
        remaining -= bin_size
        if remaining < 0:
            max_rare_count = bin_max
            break
    common = counts_df.filter(count_col > max_rare_count).toArrow()
    ngrams = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    lookup = ngrams[order], common["n"].to_numpy()[order]
    # Root n-grams are unigrams, so their hash is the token's hash.
    unigram_idx = np.flatnonzero(common["node"].to_numpy() == 0)
    vocabulary = Vocabulary.of(
        ngrams[unigram_idx[np.argsort(-common["n"].to_numpy()[unigram_idx])]]
    )
    rare_df = counts_df.filter(count_col <= max_rare_count).drop("node")
    return counts_df.sparkSession.sparkContext.broadcast(lookup), vocabulary, rare_df


def _iter_pass_masks(part_counts: np.ndarray, base_passes: int) -> Iterator[np.ndarray]:
    """Yield a boolean mask of the buckets to process in each pass.

    Passes cover contiguous ranges of a fixed ordering that spreads each trunk node's buckets
    evenly, so a scoring pass usually needs the states of only one fitting pass.
    """
    max_passes = (
        math.ceil(base_passes * 4 / 3)
        if part_counts.sum() > _GROUP_COUNT_THRESHOLD
        else base_passes
    )
    n_passes = min(
        max_passes,
        math.ceil(part_counts.sum() / _MIN_GROUPS_PER_PASS),
        len(part_counts),
    )
    buckets = np.arange(len(part_counts))
    order = np.argsort(buckets.astype(np.uint64) * GOLDEN_RATIO_64)
    return (
        np.isin(buckets, pass_buckets)
        for pass_buckets in np.array_split(order, n_passes)
    )


def _build_bucket_plan(
    spark: SparkSession, part_counts: np.ndarray, bucket_mask: np.ndarray
) -> DataFrame:
    """Return each selected ``bucket`` with its number of ``parts``."""
    plan = pa.table(
        {"bucket": np.flatnonzero(bucket_mask), "parts": part_counts[bucket_mask]}
    )
    return spark.createDataFrame(plan)


def _join_rare_counts(
    positions_df: DataFrame,
    part_counts: np.ndarray,
    model: _TrunkModel,
    rare_df: DataFrame,
) -> DataFrame:
    """Look up the trunk's ``rare_grams`` and ``rare_counts``, in a few rows per position group."""
    group_offsets = sizes_to_bounds(part_counts)

    def find_rare_ngrams(group: pa.Table) -> pa.Table:
        bucket, part = (group[name][0].as_py() for name in _GROUP_KEYS)
        tokens, _ = count_by_hash(model.vocabulary.back(0, group))
        ngrams, counts = model.common_counts(model.trunk.path(bucket), tokens)
        ngrams = ngrams[counts == 0].view(np.int64)
        return pa.table(
            {
                "group": np.full(len(ngrams), group_offsets[bucket] + part),
                "gram": ngrams,
            }
        )

    def collect_by_group(table: pa.Table) -> pa.Table:
        groups, ngrams, counts = collect_lists_by_key(table, "group").columns
        bucket = bounds_to_run_ids(group_offsets)[groups.to_numpy()]
        key_columns = {
            "bucket": bucket,
            "part": groups.to_numpy() - group_offsets[bucket],
        }
        return pa.table(key_columns | {"rare_grams": ngrams, "rare_counts": counts})

    # ``collect_list`` would allocate an object per count, at several times the cost of the join.
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map_buffered_tables(
            (pa.Table.from_batches([batch]) for batch in batches), collect_by_group
        )

    # These always resolve to ``back0`` and ``other0``. Spark would prune unreferenced array columns
    # before the shuffle, then tokenize again because it could not reuse the full positions shuffle.
    token_ids, other_hashes = (
        F.coalesce(
            *(name for name, dtype in positions_df.dtypes if dtype == target_dtype)
        )
        for target_dtype in ("array<smallint>", "array<bigint>")
    )
    array_fields = "rare_grams array<long>, rare_counts array<long>"
    return (
        positions_df.select(
            *_GROUP_KEYS, token_ids.alias("back0"), other_hashes.alias("other0")
        )
        .groupBy(*_GROUP_KEYS)
        .applyInArrow(find_rare_ngrams, "group long, gram long")
        .join(rare_df, "gram")
        .mapInArrow(aggregate_batches, f"bucket long, part long, {array_fields}")
    )


def _hashes(table: pa.Table, column: str) -> np.ndarray:
    return elements(table[column]).view(np.uint64)


def _leave_one_out_probability(
    counts: np.ndarray,
    total: np.ndarray,
    followers: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    """Return each token's probability given its context, with one occurrence held out."""
    backoff_mass = discount * (followers - (counts == 1))
    return (np.maximum(counts - 1 - discount, 0) + backoff_mass * parent_probs) / (
        total - 1
    )


@dataclass
class _ContextLevel:
    """A bucket's contexts and n-grams at one depth; ``owner`` is each n-gram's context index."""

    depth: int
    states: tuple[np.ndarray, ...]
    parents: np.ndarray
    worth: np.ndarray
    grams: tuple[np.ndarray, ...]
    owner: np.ndarray


def _fit_bucket(
    model: _TrunkModel,
    min_divergence: float,
    positions: pa.Table,
    rare_counts: pa.Table,
) -> pa.Table:
    """Fit and prune a bucket's branches, returning one row per ``depth``.

    The row for the bucket's trunk node has no states. Instead, its ``gains`` holds the bucket's
    contribution to each node on ``path``.
    """
    bucket = positions["bucket"][0].as_py()
    path = model.trunk.path(bucket)
    depths = range(len(path), model.trunk.max_depth + 1)
    histories = {lag: model.vocabulary.back(lag, positions) for lag in (0, *depths)}
    tokens, token_idx = distinct(histories[0])
    root_counts, *path_counts = model.counts(path, tokens, rare_counts)
    probs = (root_counts - 1 + ROOT_SMOOTHING) / (model.mass - 1)
    gains = [0.0]
    for node, counts in zip(path[1:], path_counts, strict=True):
        node_probs = _leave_one_out_probability(
            counts, model.totals[node], model.followers[node], probs, model.discount
        )
        gains.append(np.sum(np.bincount(token_idx) * np.log(node_probs / probs)))
        probs = node_probs

    arrays_by_depth = defaultdict(list)
    for tokens_by_lag, trunk_probs in _iter_branch_batches(
        histories, depths, probs[token_idx]
    ):
        levels = list(_evaluate_contexts(model, path, tokens_by_lag, trunk_probs))
        gains[-1] += _propagate_surplus(levels, min_divergence)
        for depth, arrays in _iter_retained_states(levels):
            arrays_by_depth[depth].append(arrays)
    rows = [
        (
            bucket,
            path,
            gains,
            len(path) - 1,
            *np.zeros((len(_LIST_COLUMNS), 0), np.int64),
        )
    ]
    rows += [
        (bucket, None, None, depth, *_merge_branch_lists(arrays))
        for depth, arrays in arrays_by_depth.items()
    ]
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    return pa.table(columns, ["bucket", "path", "gains", "depth", *_LIST_COLUMNS])


def _merge_branch_lists(
    branch_arrays: list[list[np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Concatenate branch arrays, moving singleton n-grams last and dropping their counts."""
    *states, ngrams, counts = (
        np.concatenate(chunks).view(np.int64)
        for chunks in zip(*branch_arrays, strict=True)
    )
    repeated_idx = np.flatnonzero(counts > 1)
    return (
        *states,
        ngrams[np.append(repeated_idx, np.flatnonzero(counts == 1))],
        counts[repeated_idx],
    )


def _iter_branch_batches(
    tokens_by_lag: dict[int, np.ndarray], depths: range, probs: np.ndarray
) -> Iterator[tuple[dict[int, np.ndarray], np.ndarray]]:
    """Yield ``tokens_by_lag`` and ``probs`` in batches, without splitting any branch."""
    if not depths:
        return
    _, order, bounds = group_by_hash(tokens_by_lag[depths[0]])
    tokens_by_lag = {lag: tokens.take(order) for lag, tokens in tokens_by_lag.items()}
    probs = probs.take(order)
    for branch_slice in split_by_weight(np.diff(bounds), _EVALUATION_BATCH_SIZE):
        position_slice = slice(bounds[branch_slice.start], bounds[branch_slice.stop])
        yield {
            lag: tokens[position_slice] for lag, tokens in tokens_by_lag.items()
        }, probs[position_slice]


def _evaluate_contexts(
    model: _TrunkModel,
    path: list[int],
    tokens_by_lag: dict[int, np.ndarray],
    probs: np.ndarray,
) -> Iterator[_ContextLevel]:
    """Yield the levels below a trunk node, with each context's divergence in ``worth``.

    ``probs`` holds each position's probability at that trunk node.
    """
    active_idx = np.arange(len(probs))
    contexts = model.trunk.contexts[path[-1:]]
    parent_idx = np.zeros(len(active_idx), np.int64)
    for depth in range(len(path), model.trunk.max_depth + 1):
        lagged_tokens = tokens_by_lag[depth][active_idx]
        contexts, order, bounds = group_by_hash(
            extend_contexts(contexts, parent_idx, lagged_tokens)
        )
        totals = np.diff(bounds)
        first_idx = order[bounds[:-1]]
        candidates = np.flatnonzero(
            (totals > 1) & (lagged_tokens[first_idx] != NULL_HASH)
        )
        if not len(candidates):
            return
        contexts = contexts[candidates]
        totals = totals[candidates]
        parents = parent_idx[first_idx[candidates]]
        candidate_bounds = sizes_to_bounds(totals)
        node_idx = nonempty_bounds_to_run_ids(candidate_bounds)
        order = order[
            np.arange(len(node_idx))
            + (bounds[candidates] - candidate_bounds[:-1])[node_idx]
        ]
        active_idx = active_idx[order]
        probs = probs[order]

        ngrams, order, bounds = group_by_hash(
            extend_contexts(contexts, node_idx, tokens_by_lag[0][active_idx])
        )
        counts = np.diff(bounds)
        first_idx = order[bounds[:-1]]
        context_idx = node_idx[first_idx]
        parent_probs = probs[first_idx]
        followers = np.bincount(context_idx)
        ngram_probs = _leave_one_out_probability(
            counts,
            totals[context_idx],
            followers[context_idx],
            parent_probs,
            model.discount,
        )
        divergence = np.bincount(
            context_idx, counts * np.log(ngram_probs / parent_probs)
        )
        yield _ContextLevel(
            depth,
            (contexts, totals, followers),
            parents,
            divergence,
            (ngrams, counts),
            context_idx,
        )
        if depth < model.trunk.max_depth:
            ngram_idx = nonempty_bounds_to_run_ids(bounds)
            active_idx = active_idx[order]
            parent_idx = context_idx[ngram_idx]
            probs = ngram_probs[ngram_idx]


def _propagate_surplus(levels: list[_ContextLevel], min_divergence: float) -> float:
    """Set each context's ``worth`` to its best subtree's surplus; return the trunk node's gain.

    A subtree's surplus is its total divergence minus ``min_divergence`` per node.
    """
    child_surplus = np.zeros(0)
    for level in reversed(levels):
        level.worth -= min_divergence
        level.worth[: len(child_surplus)] += child_surplus
        child_surplus = np.bincount(level.parents, np.maximum(level.worth, 0))
    return child_surplus.sum()


def _iter_retained_states(
    levels: list[_ContextLevel],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each depth with the arrays of the states and n-grams that remain after pruning."""
    is_retained = np.ones(1, bool)
    for level in levels:
        is_retained = is_retained[level.parents] & (level.worth >= 0)
        state_idx, ngram_idx = np.flatnonzero(is_retained), np.flatnonzero(
            is_retained[level.owner]
        )
        yield level.depth, [
            *(v[state_idx] for v in level.states),
            *(v[ngram_idx] for v in level.grams),
        ]


def _prune_trunk(
    trunk: Trunk, fitted_df: DataFrame, min_divergence: float
) -> np.ndarray:
    """Return a mask of the nodes to retain: the rooted subtree with the greatest total surplus."""
    surplus = np.full(len(trunk.contexts), -float(min_divergence))
    gains_df = (
        fitted_df.select(F.inline(F.arrays_zip("path", "gains")))
        .groupBy("path")
        .sum("gains")
    )
    for node, gain in gains_df.collect():
        surplus[node] += gain
    nodes = range(1, len(surplus))
    for node in reversed(nodes):
        surplus[trunk.parents[node]] += max(surplus[node], 0)
    is_state = np.ones(len(surplus), bool)
    for node in nodes:
        is_state[node] = surplus[node] >= 0 and is_state[trunk.parents[node]]
    return is_state


def _quantize_log_weight(factor: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log10(factor) / _WEIGHT_QUANTIZATION_STEP)
        * _WEIGHT_QUANTIZATION_STEP
    )


def _apply_absolute_discounting(
    counts: np.ndarray,
    total: np.ndarray,
    backoff: np.ndarray,
    parent_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's smoothed probability at a state and its log10 boost over pure backoff."""
    backoff_probs = backoff * parent_probs
    probs = np.maximum(counts - discount, 0) / total + backoff_probs
    return probs, _quantize_log_weight(probs / backoff_probs)


def _score_bucket(
    model: _TrunkModel, is_state: np.ndarray, positions: pa.Table, lookup: pa.Table
) -> pa.Table:
    """Score a bucket's positions and sum by ``row``; scores exclude the ``unknown`` baseline."""
    if not len(positions):
        return _sum_by_row(np.zeros(0, np.int64), *np.zeros((len(_SUM_COLUMNS), 0)))
    path = model.trunk.path(positions["bucket"][0].as_py())
    discount = model.discount
    next_tokens = model.vocabulary.back(0, positions)
    tokens, token_idx = distinct(next_tokens)
    root_counts, *counts = model.counts(path, tokens, lookup)
    probs = (root_counts + ROOT_SMOOTHING) / model.mass
    scores = base_scores = _quantize_log_weight(
        (root_counts + ROOT_SMOOTHING) / ROOT_SMOOTHING
    )
    for node, token_counts in zip(path[1:], counts, strict=True):
        if is_state[node]:
            backoff = discount * model.followers[node] / model.totals[node]
            probs, boost = _apply_absolute_discounting(
                token_counts, model.totals[node], backoff, probs, discount
            )
            scores = scores + _quantize_log_weight(backoff) + boost

    parent_contexts = model.trunk.contexts
    state_idx = np.array(path[-1:])
    active_idx = np.arange(len(token_idx))
    probs = probs[token_idx]
    scores = scores[token_idx]
    row_by_depth = {depth: row for row, depth in enumerate(lookup["depth"].to_pylist())}
    for depth in sorted(
        row_by_depth.keys() & range(len(path), model.trunk.max_depth + 1)
    ):
        level = lookup.slice(row_by_depth[depth], 1)
        contexts = _hashes(level, "contexts")
        ngrams = _hashes(level, "grams")
        totals = elements(level["totals"])
        counts = np.append(elements(level["counts"]), 1)
        backoffs = discount * elements(level["followers"]) / totals
        extended_contexts = extend_contexts(
            parent_contexts,
            state_idx,
            model.vocabulary.back(depth, positions)[active_idx],
        )
        matched, state_idx = match_hashes(extended_contexts, contexts)
        parent_contexts = contexts
        active_idx = active_idx[matched]
        log_weights = _quantize_log_weight(backoffs)[state_idx]

        # A token unseen in a state gets no boost there or deeper, so its probability isn't needed.
        seen, ngram_idx = match_hashes(
            extend_contexts(contexts, state_idx, next_tokens[active_idx]), ngrams
        )
        seen_idx = active_idx[seen]
        seen_states = state_idx[seen]
        token_counts = counts.take(ngram_idx, mode="clip")
        state_probs, boost = _apply_absolute_discounting(
            token_counts,
            totals[seen_states],
            backoffs[seen_states],
            probs[seen_idx],
            discount,
        )
        probs[seen_idx] = state_probs
        log_weights[seen] += boost
        scores[active_idx] += log_weights
    is_known = (root_counts > 0)[token_idx]
    return _sum_by_row(
        elements(positions["row"]),
        np.ones(len(token_idx)),
        is_known,
        base_scores[token_idx],
        scores,
    )


def _sum_by_row(row_keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
    row_keys, row_idx = distinct(row_keys)
    sums = (
        np.bincount(row_idx, values).astype(float, copy=False) for values in columns
    )
    return pa.table([row_keys, *sums], ["row", *_SUM_COLUMNS])


def _sum_shard_by_row(shard: pa.Table) -> pa.Table:
    return _sum_by_row(*(elements(shard[name]) for name in ("row", *_SUM_COLUMNS)))
