"""Alerts for arriving points that lie near a stored query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brindle.operators.collisions import BATCH_QUERIES, nearest_queries, query_batches
from brindle.operators.similarity import check_search_parameters, complete_codes
from brindle.plans.search import CODE_LENGTH
from brindle.session import fresh_dir
from brindle.sources.tables import read_table
from brindle.streaming.common import append_with_batch_id, latest_per_key, run_to_end, stored_table_stream

STREAMING_NEAR_POINT_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT point_id, hashes FROM point_hashes
           WHERE len(hashes) = 24 AND NOT list_contains(list_transform(hashes, lambda x: x IS NULL), true)),
r AS (SELECT point_id, query_id,
             list_sort(list_transform(range(1, 25), lambda i: abs(p.hashes[i] - q.hashes[i])))[10] AS radius
      FROM p, hash_queries q)
SELECT point_id, query_id, radius FROM r WHERE radius <= 5
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY radius, query_id) = 1
"""


def start_near_point_alerts(points: DataFrame, queries: DataFrame, out_dir: str, checkpoint_dir: str, alpha_m: int = 10,
                            offset: int = 5, code_length: int = CODE_LENGTH, available_now: bool = True) -> StreamingQuery:
    """Append to ``out_dir``, after every batch of ``points`` (point_id, hashes),
    an alert for each new valid point within ``offset`` of a valid query, with
    the nearest such query.

    The ids of all valid points stay in the stream's state, so that a point sent
    again is no news, however late it comes."""
    check_search_parameters(alpha_m, 1, code_length)
    queries = queries.filter(complete_codes(F.col("hashes"), code_length)).select("query_id", "hashes")
    new = (points.filter(complete_codes(F.col("hashes"), code_length)).select("point_id", "hashes").dropDuplicates(["point_id"]))
    append = append_with_batch_id(out_dir)

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read once for every few thousand queries.
        batch = batch.persist()
        near = [nearest_queries(batch, ids, codes, offset, alpha_m)
                for ids, codes in query_batches(queries, max(1, 4 * BATCH_QUERIES // (offset + 1)))]
        nearest = reduce(DataFrame.union, near, spark.createDataFrame([], "point_id long, query_id long, radius long")).groupBy(
            "point_id").agg(F.min(F.struct("radius", "query_id")).alias("best"))
        append(nearest.select("point_id", "best.query_id", "best.radius"), batch_id)
        batch.unpersist()

    writer = new.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(alert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_near_point_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert written so far: point_id, query_id, radius."""
    return latest_per_key(spark, out_dir, ["point_id"], "point_id bigint, query_id bigint, radius bigint")


def streaming_near_point_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``point_hashes`` of ``data_dir`` past the queries of
    ``hash_queries``; return the alerts."""
    run = fresh_dir(spark, "streaming_near_point_alerts")
    points = stored_table_stream(spark, data_dir, "point_hashes")
    run_to_end(start_near_point_alerts(points, read_table(spark, data_dir, "hash_queries"), f"{run}/alerts", f"{run}/checkpoint"))
    return read_near_point_alerts(spark, f"{run}/alerts")
