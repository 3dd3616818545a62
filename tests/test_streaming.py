"""Test streaming jobs across micro-batches: late data, registry updates, crashes and restarts."""

from itertools import count

import pytest
from dewline.jobs.cleanup import cleanup_registry
from dewline.jobs.upkeep import compact_table
from dewline.jobs.watering import OUTBOX
from dewline.operators.statistics import with_mean
from dewline.sources.tables import MANUAL_REQUESTS, MEASUREMENTS, MESSAGES, SENSORS
from dewline.streaming import feed
from dewline.streaming.replay import split_into_ranges
from tests.compare import collect_sorted_rows
from tests.garden import at, make_df


class LandingDir:
    """A streaming source directory that tests write batches of a table's rows to on demand."""

    def __init__(self, spark, table, parent):
        self._spark = spark
        self._table = table
        self._numbers = count()
        self._folder = parent / table.name
        self._folder.mkdir()

    def stream(self):
        return self._table.stream(self._spark, str(self._folder))

    def deliver(self, *rows):
        path = self._folder / str(next(self._numbers))
        make_df(self._spark, self._table, rows).coalesce(1).write.parquet(str(path))


@pytest.fixture
def messages(spark, tmp_path):
    return LandingDir(spark, MESSAGES, tmp_path)


@pytest.fixture
def log(spark, tmp_path):
    return LandingDir(spark, MEASUREMENTS, tmp_path)


@pytest.fixture
def requests(spark, tmp_path):
    return LandingDir(spark, MANUAL_REQUESTS, tmp_path)


def split_into_three_batches(rows):
    return rows[:3], rows[3:7], rows[7:]


def test_split_ranges_are_contiguous_and_complete(spark):
    batches = [
        collect_sorted_rows(batch_df)
        for batch_df in split_into_ranges(spark.range(100, 400), "id")
    ]
    assert sum(batches, []) == [(row_id,) for row_id in range(100, 400)]
    assert all(90 < len(batch) < 110 for batch in batches)


EXPECTED_PASSES = [
    (1, "h1", "OFF"),
    (2, "h1", "OFF"),
    (2, "h2", "OFF"),
    (3, "h1", "ON"),
    (3, "h2", "OFF"),
]
