"""Small synthetic test corpora. They contain no real text."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta re vo é ün".split()
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block bucket count digest document earlier found group item key line order point rank "
    "removed row score start stripe wanted"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text of random pseudo-words, in which shorter words recur more often."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, unusual or long text and null, extreme or repeated ids."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "One"),
        (9005, "ÉTÉ été İx \xa0 a\u2003b 你好 😀 \x00 \x1c\x85 end\r\n\r\nEND"),
        (9006, "x" * 50_000 + " " + "x" * 49_999 + "y"),
        (9007, "\n".join(random_text(rng, 100) for _ in range(300))),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, random_text(rng, 30)),
        (None, random_text(rng, 25)),
        (None, duplicate_text),
        (None, None),
        (-(2**62), random_text(rng, 21)),
        (2**62, random_text(rng, 22)),
    ]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame that also has every column in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert all(
        row[name] == f"my {name}"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
