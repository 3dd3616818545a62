"""Quality filtering: flag documents whose statistics are outliers for their language and source.

Uses only Spark built-in functions, and runs in roughly linear time in the text length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.frames import let
from dewline.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from dewline.runtime import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Maps each feature expression (transformed to be approximately normal) to its minimum standard
# deviation, which applies even when the feature is constant within a group.
_FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.12,
}


def text_statistics(text: Column) -> Column:
    """Return a generator expression with one row of counts per text; all 0 if null or empty.

    Words are split on ASCII whitespace. The columns are ``n_words``; ``word_chars`` (code points in
    words); ``n_symbols`` (any of ``#*$%&|<>``); ``n_capitals``; ``n_non_letters`` (within words);
    ``n_lines`` (non-blank lines); ``n_dup_lines`` (duplicates of an earlier line); and
    ``n_repeat_words`` (words covered by a repeated 8-gram). An additional ``family`` column holds
    the MinHash of the 8-grams, which near-duplicates are likely to share.
    """
    text = F.coalesce(text, F.lit(""))

    def build_text_struct(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
        )
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
        return F.struct(
            words.alias("words"), hashes.alias("windows"), lines.alias("lines")
        )

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        ngram_hashes = parsed["windows"]
        lines = parsed["lines"]
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(ngram_hashes),
            "family": F.array_min(ngram_hashes),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in columns.items())
        )

    # Chain transforms over a single-element array so Spark evaluates each step once per text.
    words = F.array(F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0))
    return F.inline(F.transform(F.transform(words, build_text_struct), compute_counts))


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    confidence: float = 0.9999,
    min_group_size: int = 25,
) -> DataFrame:
    """Return ``doc_id``, ``group_cols``, the `text_statistics` and quality flags for each row.

    ``base_failed`` flags texts with under 20 words or over 30% repeated words. The rest are used to
    fit a robust estimate of each group's typical ratios, counting near-duplicates once.
    ``distance`` is the squared Mahalanobis distance from that estimate. ``kept`` is false if the
    base rules failed or ``distance`` exceeds the chi-square quantile at ``confidence``.

    A group with fewer than ``min_group_size`` such documents falls back to a coarser group's
    estimate, dropping ``group_cols`` from the right up to the whole corpus. If the corpus is also
    too small, ``distance`` is null and only the base rules apply. A null language or source is a
    regular group key. Null and duplicate ids are evaluated per row. Other columns are ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    stats = materialize(
        docs.select("doc_id", *group_cols, text_statistics(F.col("text")))
    )
    df = stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    features = F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURE_FLOORS)))
    df = df.withColumn("point", features)

    # One key per rollup level, finest first. xxhash64 skips nulls, so hash null indicators too.
    rollup_keys = [
        F.xxhash64(
            F.lit(n), *group_cols[:n], *(F.isnull(column) for column in group_cols[:n])
        )
        for n in reversed(range(len(group_cols) + 1))
    ]
    duplicate_groups = df.filter(~F.col("base_failed")).groupBy(*group_cols, "family")
    deduped = materialize(duplicate_groups.agg(F.min("point").alias("point")))
    points = deduped.select(F.explode(F.array(*rollup_keys)).alias("group"), "point")
    fit = fit_robust_covariance(
        points, list(_FEATURE_FLOORS.values()), min_points=min_group_size
    )

    groups = deduped.select(
        rollup_keys[0].alias("group"), F.array(*rollup_keys).alias("lenders")
    )
    df = fit.borrowed(groups.distinct()).with_distance(
        df, rollup_keys[0], "point", "distance"
    )
    is_outlier = F.col("distance") > chi_square_quantile(
        confidence, len(_FEATURE_FLOORS)
    )
    is_kept = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return df.select(*stats.columns, "base_failed", "distance", is_kept.alias("kept"))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram, given the hashes of all n-grams."""

    def count_covered(starts: Column) -> Column:
        """Count the words covered by the n-grams at ``starts``, counting overlaps once."""
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    ngrams = F.transform(
        hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats, let(let(F.sort_array(ngrams), find_repeat_starts), count_covered)
    ).otherwise(0)
