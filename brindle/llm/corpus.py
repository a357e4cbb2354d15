"""Reading corpus tables, and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.session import fresh_dir


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold 0..folds-1 of a document, from the CRC-32 of its id as text
    (documents without an id belong to fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def saved(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    This cuts the lineage, and several later steps can scan the result without
    computing it again, also after an executor is lost.  Readers hold thousands
    of rows of a file in memory at once, so rows of megabytes need
    ``rows_per_file`` (0: no limit)."""
    path = fresh_dir(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with its texts compressed, for steps that move whole texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else zstandard.compress(t.encode(), 1) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    kinds = [f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(pack, ", ".join(kinds))


def unpacked(blob: bytes | None) -> str | None:
    """A text of ``packed_texts``."""
    return None if blob is None else zstandard.decompress(blob).decode()
