"""Queries that run each operator with its production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.chat import format_conversations
from dewline.llm.decontamination import find_contamination
from dewline.llm.line_dedup import deduplicate_lines
from dewline.llm.main_text import extract_main_text
from dewline.llm.packing import place_pieces
from dewline.llm.quality import evaluate_quality
from dewline.llm.sharding import assign_shards
from dewline.llm.simhash import find_near_duplicate_groups
from dewline.llm.suffix_tree import fit_suffix_tree
from dewline.llm.tokens import tokenize_into_chunks
from dewline.llm.toxicity import ToxicityModel, fit_from_labels
from dewline.runtime import new_shared_path, materialize

TOXICITY_THRESHOLD = 0.5

_LANGUAGE_MODEL_FOLDS = 10
_TOXICITY_FOLDS = 5
_BYTES_PER_RECORD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag holdout rows: ``doc_id`` is null or its string's CRC-32 is a multiple of ``n_folds``."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return (F.coalesce(fold, F.lit(0)) == 0).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    tree = fit_suffix_tree(docs.filter(~held_out(_LANGUAGE_MODEL_FOLDS)))
    return tree.score(docs).select(
        "doc_id",
        held_out(_LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap by matched words and matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 40,
    map_folder: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a position in it (``slot``), balancing shards by bytes.

    Identical texts share a shard unless they would fill over half of it. Without a ``map_folder``
    from an earlier run, a new slot map is created.
    """
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + _BYTES_PER_RECORD).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    map_folder = map_folder or new_shared_path(spark, "slot-map")
    return assign_shards(
        materialize(digests), n_shards, map_folder, group="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 1024-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packing layout of the documents' chunks, with token ids replaced by a checksum."""
    chunks = tokenize_into_chunks(docs)
    return place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, read_table(spark, data_dir, "labels")).score("text")
    scored = docs.select("doc_id", held_out(_TOXICITY_FOLDS), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier, holding out the texts and labels of 20% of the documents."""
    return fit_from_labels(docs.filter(~held_out(_TOXICITY_FOLDS)), labels)
