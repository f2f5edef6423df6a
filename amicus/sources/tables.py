"""Declared layouts of the input tables and readers for them.

Every table is read with an explicit schema; nothing is inferred. Line tables hold one raw text
line per row in a column named ``line``, exactly as the batch jobs read delimited files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

FRIENDSHIP_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("friend_id", T.LongType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

PAIR_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("user_x", T.LongType(), True),
        T.StructField("user_y", T.LongType(), True),
    ]
)

ADJACENCY_LINES = "adjacency_lines"
REVIEW_LINES = "review_lines"
BUSINESS_LINES = "business_lines"
FRIENDSHIP_CHANGES = "friendship_changes"
PAIR_REQUESTS = "pair_requests"
SIGNUP_LINES = "signup_lines"

SCHEMAS = {
    ADJACENCY_LINES: LINE_SCHEMA,
    REVIEW_LINES: LINE_SCHEMA,
    BUSINESS_LINES: LINE_SCHEMA,
    FRIENDSHIP_CHANGES: FRIENDSHIP_CHANGE_SCHEMA,
    PAIR_REQUESTS: PAIR_REQUEST_SCHEMA,
    SIGNUP_LINES: LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """A pattern that names just this table, for streams.

    A table is one file or a folder of files. A stream takes a plain path only for a folder, but a
    pattern for both.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text files (a file or a folder) as one ``line`` column, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))
