"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.runtime import can_broadcast, get_group_limit

# Splits grow with the data instead of exceeding this count, which bounds the broadcast size.
MAX_SPLITS = 100_000

_SPLITS_PER_GROUP_LIMIT = 4
_SAMPLES_PER_SPLIT = 64


@dataclass(frozen=True)
class KeySample:
    """A sample used to decide how to split hot keys. It affects partitioning, never results."""

    rows: DataFrame
    per_piece: int

    @property
    def hot_from(self) -> int:
        """The minimum number of sampled rows for a key to be considered hot."""
        return self.per_piece * _SPLITS_PER_GROUP_LIMIT

    @classmethod
    def of(cls, rows: DataFrame) -> "KeySample | None":
        """Return a sample of bounded size, or None if ``rows`` fits in a single task."""
        n_rows = rows.count()
        group_limit = get_group_limit(rows.sparkSession)
        if n_rows <= group_limit:
            return None
        rows_per_split = max(
            1, group_limit // _SPLITS_PER_GROUP_LIMIT, n_rows // MAX_SPLITS
        )
        samples_per_split = min(rows_per_split, _SAMPLES_PER_SPLIT)
        return cls(
            rows.sample(samples_per_split / rows_per_split, seed=0), samples_per_split
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, to a lookup table with few rows per key.

    A small table is broadcast. Otherwise, rows with a hot key are salted by hashing their
    ``spread_by`` column, and the matching lookup rows are replicated once per salt.
    """
    keys = list(keys)
    if can_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(rows, key_hash)
    if hot_keys is None:
        return rows.join(table, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), key_hash == F.col("hot_key"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    n_salts = F.coalesce("n_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(table, all_salts), [*keys, "salt"], how)
        .drop("salt")
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return each ``hot_key`` and its ``n_salts``, collected so both join sides and retries agree."""
    sample = KeySample.of(rows)
    if sample is None:
        return None
    key_counts = sample.rows.groupBy(key_hash.alias("hot_key")).count()
    n_salts = F.ceil(F.col("count") / sample.per_piece).alias("n_salts")
    hot_keys = (
        key_counts.filter(F.col("count") >= sample.hot_from)
        .select("hot_key", n_salts)
        .toArrow()
    )
    return rows.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` if it can be broadcast; otherwise return all rows."""
    keys_df = keys_df.select(*keys)
    if not can_broadcast(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df), list(keys), "left_semi").select(
        *rows.columns
    )
