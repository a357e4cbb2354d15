"""Plain-text and JSON Lines folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row (``value``) per line of every file under ``folder``.

    Lines are cut at line feeds only, so carriage returns, tabs and other
    white space inside a line are kept exactly.
    """
    # Spark lists many subfolders in a job with a task for each of them, which
    # takes far longer to schedule than to run.
    before = spark.conf.get(_LISTING_TASKS, None)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return (spark.read.option("lineSep", "\n")
                .option("recursiveFileLookup", "true")
                .text(folder))
    finally:
        if before is None:
            spark.conf.unset(_LISTING_TASKS)
        else:
            spark.conf.set(_LISTING_TASKS, before)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row into part files under ``folder``.

    Null fields are written explicitly so a reader sees every column.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)


# Options that make delimited text round-trip exactly: white space inside
# fields is data, null is written as \N and the empty string as "".
_TSV_OPTIONS = {"sep": "\t", "header": "true", "quote": '"', "escape": '"',
                "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A backslash is only ever written as part of one of these pairs, so they can be
# undone in reverse order.
_TSV_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _replace_in_strings(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    def replaced(name: str) -> Column:
        return reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), pairs, F.col(f"`{name}`"))

    return df.withColumns({f.name: replaced(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write tab-separated text with a header line.  Fields holding tabs or
    quotes are quoted; line breaks become ``\\n`` and ``\\r``, so that every row
    is one line and large files can be split."""
    (_replace_in_strings(df, _TSV_ESCAPES)
     .write.mode("errorifexists").options(**_TSV_OPTIONS).csv(folder))


def read_tsv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_tsv`` wrote, with a declared schema (no inference pass
    over the data)."""
    rows = spark.read.options(**_TSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(folder)
    return _replace_in_strings(rows, [(to, of) for of, to in reversed(_TSV_ESCAPES)])


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` (a fresh folder under the shared root) and
    read it back: later passes start from the written table instead of
    recomputing, and the lineage is cut."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
