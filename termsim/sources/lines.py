"""Reading corpus lines and the other landed tables.

Two line sources are supported:

* plain text files, one row per physical line, blank lines kept
  (``read_corpus``); and
* the landed ``corpus_lines`` Parquet table, whose rows carry the file name,
  the line number and the arrival time next to the line text
  (``read_corpus_lines``).

Every downstream operator needs only a ``value`` column, so both sources feed
the same operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CORPUS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)

TERM_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requester", T.StringType()),
        T.StructField("query_term", T.StringType()),
    ]
)

TERM_PAIR_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("term_a", T.StringType()),
        T.StructField("term_b", T.StringType()),
        T.StructField("related", T.BooleanType()),
        T.StructField("curator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

DECLARED_SCHEMAS = {
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "term_requests": TERM_REQUESTS_SCHEMA,
    "term_pair_labels": TERM_PAIR_LABELS_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """A landed table does not have the columns and types it is declared with."""


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as corpus lines: one ``value`` row per line.

    Blank lines are kept. ``path`` may be a file, a folder or a glob.
    """
    return spark.read.text(path)


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Stop with a message unless ``df`` has the expected columns and types.

    Nullability is not compared: Parquet writers mark every column nullable.
    Extra columns are allowed and are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<tables_dir>/<name>.parquet``.

    Tables with a declared schema are checked against it, so a drifted
    landing stops the job instead of producing wrong numbers.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    expected = DECLARED_SCHEMAS.get(name)
    if expected is not None:
        df = check_schema(df, expected, name)
    return df


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ``corpus_lines`` table, checked against its declared schema."""
    return read_table(spark, tables_dir, "corpus_lines")
