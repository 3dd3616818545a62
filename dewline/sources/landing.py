"""The JSON Lines landing format: ``seq``, ``ts``, ``topic`` and a base64-encoded ``payload``.

A bridge from the MQTT broker delivers messages as files in this format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.sources.tables import MESSAGES

_TIMESTAMP_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CORRUPT_RECORD_COLUMN = "_damage"


def serialize_message() -> Column:
    """Serialize a row of the message feed as a JSON line."""
    return F.to_json(
        F.struct("seq", "ts", "topic", "payload"), _TIMESTAMP_WRITE_OPTIONS
    )


def read_lines(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Read a landing directory as ``file``, ``line`` and parsed ``message`` (null if corrupt)."""
    reader = spark.readStream if streaming else spark.read
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = F.from_json(
        "value", f"{MESSAGES.schema}, {_CORRUPT_RECORD_COLUMN} string", options
    )
    lines = reader.text(landing_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
        # The explode ensures each line is parsed once, however many filters use the result.
        F.explode(F.array(parsed)).alias("message"),
    )
    message = F.col("message")
    is_valid = message[_CORRUPT_RECORD_COLUMN].isNull() & message["seq"].isNotNull()
    return lines.withColumn(
        "message", F.when(is_valid, message.dropFields(_CORRUPT_RECORD_COLUMN))
    )


def get_valid_messages(lines: DataFrame) -> DataFrame:
    """Return the valid messages from `read_lines` in the message feed's schema."""
    return lines.filter(F.col("message").isNotNull()).select("message.*")


def get_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from `read_lines` with no valid message, e.g. after a partial write."""
    return lines.filter(F.col("message").isNull()).select("file", "line")
