"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns. Null and empty texts, null and duplicate ids, and empty tables are handled as documented
by each operator: one document with no words is retained and packed as a single end token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.decontamination import remove_contaminated
from dewline.llm.frames import quoted
from dewline.llm.line_dedup import deduplicate_lines
from dewline.llm.packing import pack_documents
from dewline.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_model
from dewline.llm.simhash import remove_near_duplicates
from dewline.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in ``sf_dir``."""
    model = toxicity_model(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update ``n_chars``, and drop documents that lose all their words."""
    extra_cols = [
        quoted(name)
        for name in docs.columns
        if name not in ("doc_id", "text", "n_chars")
    ]
    passthrough = [F.struct(*extra_cols).alias("rest")] if extra_cols else []
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", *passthrough))
    filtered_df = deduped_df.filter("n_lines = 0 OR n_exact + n_near < n_lines")
    n_chars = F.length("text").cast("long").alias("n_chars")
    flattened_df = filtered_df.select(
        "doc_id", "text", n_chars, *(["rest.*"] if extra_cols else [])
    )
    return flattened_df.select(*map(quoted, docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words from one."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1024-token sequence."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
