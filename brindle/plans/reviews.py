"""Review-sentence jobs: ingestion with validation and quarantine, split and
category balance, arrival delays, busiest restaurants, city mix, counts,
first arrivals and repeatable samples.

Rows that share a sentence_id are copies of one sentence.  Wherever a job
counts sentences it removes copies first -- with ``distinct()`` over the few
columns it needs (a hash aggregate; copies agree on every column) or with
``dropDuplicates(["sentence_id"])`` for whole rows -- both partial/final
aggregates keyed by the id, so no restaurant or category (however large) is
ever gathered in one task for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.functions.text import normalized_category, valid_category
from brindle.operators.sampling import sample_with_replacement as keyed_poisson_sample
from brindle.operators.sampling import sample_without_replacement as keyed_bernoulli_sample
from brindle.session import fresh_dir
from brindle.sources.tables import SCHEMAS, read_table

SENTENCE_COLUMNS = [f.name for f in SCHEMAS["review_sentences"].fields]

# Largest dimension table joined by broadcast; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 1_000_000


def read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review sentences with their declared schema."""
    return read_table(spark, data_dir, "review_sentences")


def normalize_sentences(raw: DataFrame) -> DataFrame:
    """Category trimmed and upper-cased, null text as the empty string."""
    return (raw.withColumn("category", normalized_category("category"))
            .withColumn("descript", F.coalesce(F.col("descript"), F.lit(""))))


def valid_sentences(raw: DataFrame) -> DataFrame:
    """Sentences with a known category (FOOD, PAS or MISC), each once."""
    normalized = normalize_sentences(raw)
    return (normalized.filter(valid_category(F.col("category")))
            .dropDuplicates(["sentence_id"]))


def invalid_reason(raw_category: Column) -> Column:
    """Why a row is quarantined (null for a valid category)."""
    norm = normalized_category("category")
    return (F.when(raw_category.isNull(), F.lit("null category"))
            .when(~valid_category(norm), F.concat(F.lit("unknown category: "), raw_category)))


def ingest_review_sentences(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate, de-duplicate and write review sentences.

    Valid sentences (normalised category, null text as '') go to
    ``<out_dir>/clean``, partitioned by split, so each split is its own
    folder; invalid ones go once each, unchanged and with a ``reason``, to
    ``<out_dir>/quarantine``.  Copies of a sentence agree, so each output drops
    them among its own rows.  Returns the two folder paths.
    """
    valid_sentences(raw).select(*SENTENCE_COLUMNS).write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/clean")
    # Few rows are invalid; only they are shuffled here.
    (raw.withColumn("reason", invalid_reason(F.col("category"))).filter(F.col("reason").isNotNull())
     .dropDuplicates(["sentence_id"]).select(*SENTENCE_COLUMNS, "reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return f"{out_dir}/clean", f"{out_dir}/quarantine"


def read_clean_sentences(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean table written by ``ingest_review_sentences`` (all splits)."""
    return spark.read.schema(SCHEMAS["review_sentences"]).parquet(clean_dir).select(*SENTENCE_COLUMNS)


REVIEW_SENTENCE_INGEST_SQL = """
SELECT DISTINCT sentence_id, review_id, venue_id, split, upper(trim(category)) AS category,
       coalesce(descript, '') AS descript,
       timezone('UTC', posted_at) AS posted_at, timezone('UTC', received_at) AS received_at
FROM review_sentences WHERE upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')
"""


def review_sentence_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review sentences of ``data_dir``; returns the clean rows."""
    clean_dir, _ = ingest_review_sentences(read_sentences(spark, data_dir),
                                           fresh_dir(spark, "review_sentence_ingest"))
    return read_clean_sentences(spark, clean_dir)


CATEGORY_COUNTS_BY_SPLIT_SQL = """
SELECT split, CASE WHEN upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')
                   THEN upper(trim(category)) END AS category, count(*) AS n
FROM (SELECT DISTINCT sentence_id, split, category FROM review_sentences)
GROUP BY 1, 2
"""


def category_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sentences per split and category; invalid labels as null."""
    norm = normalized_category("category")
    return (read_sentences(spark, data_dir).select("sentence_id", "split", "category")
            .distinct()
            .select("split", F.when(valid_category(norm), norm).alias("category"))
            .groupBy("split", "category").agg(F.count(F.lit(1)).alias("n")))


LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(posted_at) > 86400000000) AS n_late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(posted_at)) / 1000000.0) AS BIGINT))
           AS max_delay_seconds
FROM (SELECT DISTINCT sentence_id, posted_at, received_at FROM review_sentences)
GROUP BY 1
"""

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int"))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day: sentences, those arriving over 24 h late, and
    the longest delay in whole seconds (rounded down)."""
    delay = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return (read_sentences(spark, data_dir).select("sentence_id", "posted_at", "received_at")
            .distinct()
            .select(utc_day(F.col("posted_at")).alias("day"), delay.alias("_delay"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("_delay") > F.lit(_MICROS_PER_DAY), True)).alias("n_late"),
                F.max(((F.col("_delay") - F.pmod(F.col("_delay"), F.lit(1_000_000)))
                       / F.lit(1_000_000)).cast("long")).alias("max_delay_seconds")))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count."""
    return F.broadcast(df) if df.count() <= max_rows else df


BUSIEST_VENUES_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, venue_id FROM review_sentences),
c AS (SELECT venue_id, count(*) AS n FROM s GROUP BY venue_id),
t AS (SELECT count(*) AS total FROM s),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, venue_id) AS INTEGER) AS rank, venue_id, n FROM c)
SELECT r.rank, r.venue_id, v.venue_name, v.city, r.n, r.n / t.total AS share
FROM r LEFT JOIN venues v USING (venue_id) CROSS JOIN t WHERE r.rank <= 10
"""


def busiest_venues(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k restaurants with the most distinct sentences, with their share.

    Only the k winners meet the venue table; the
    total is a scalar subquery over the per-venue counts.
    """
    counts = (read_sentences(spark, data_dir).select("sentence_id", "venue_id")
              .distinct()
              .groupBy("venue_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    order = [F.desc("n"), F.asc("venue_id")]
    top = (counts.orderBy(*order).limit(k)
           .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    venues = read_table(spark, data_dir, "venues").select("venue_id", "venue_name", "city")
    return (top.join(venues, "venue_id", "left")
            .select("rank", "venue_id", "venue_name", "city", "n",
                    (F.col("n") / total).alias("share")))


CATEGORY_MIX_BY_CITY_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, venue_id, upper(trim(category)) AS category
           FROM review_sentences WHERE upper(trim(category)) IN ('FOOD', 'PAS', 'MISC')),
c AS (SELECT v.city, s.category, count(*) AS n FROM s LEFT JOIN venues v USING (venue_id) GROUP BY 1, 2)
SELECT city, category, n, n / sum(n) OVER (PARTITION BY city) AS share FROM c
"""


def category_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sentences per (city, category) and their share of the city.

    Sentences are counted per (venue, category) before the venue join, so
    the join sees one row per venue and category rather than one per
    sentence, and the dominant restaurant costs nothing extra.
    """
    sentences = read_sentences(spark, data_dir).select(
        "sentence_id", "venue_id", normalized_category("category").alias("category"))
    per_venue = (sentences.filter(valid_category(F.col("category"))).distinct()
                 .groupBy("venue_id", "category").agg(F.count(F.lit(1)).alias("n")))
    venues = read_table(spark, data_dir, "venues").select("venue_id", "city")
    by_city = (per_venue.join(broadcast_if_small(venues), "venue_id", "left")
               .groupBy("city", "category").agg(F.sum("n").alias("n")))
    return by_city.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("city")))


ROLLING_DISTINCT_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT v.city, s.review_id, s.venue_id, CAST(timezone('UTC', s.posted_at) AS DATE) AS posted
           FROM review_sentences s LEFT JOIN venues v USING (venue_id)),
d AS (SELECT CAST(unnest(generate_series(min(posted), max(posted), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT day, city, count(DISTINCT review_id) AS n_reviews, count(DISTINCT venue_id) AS n_venues
FROM d JOIN r ON posted BETWEEN day - 27 AND day GROUP BY day, city
"""


def rolling_distinct_reviews(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """For each city and day, the distinct reviews written and restaurants
    reviewed in the ``days`` days that end with it: day, city, n_reviews, n_venues.

    A review counts from the day on which it is posted until ``days`` days later,
    or longer if it is posted again by then.  Only these beginnings and ends are
    summed, so the counts are exact and no row is copied into every window it
    belongs to."""
    rows = read_sentences(spark, data_dir).select("venue_id", "review_id", utc_day(F.col("posted_at")).alias("day")).distinct()
    venues = read_table(spark, data_dir, "venues").select("venue_id", "city")
    rows = rows.join(broadcast_if_small(venues), "venue_id", "left")

    def changes(key: str, reviews: int, restaurants: int) -> DataFrame:
        before = F.lag("day").over(Window.partitionBy("city", key).orderBy("day"))
        # Null, for the first time, is ignored.
        start, end = F.greatest("day", F.date_add(before, days)), F.date_add("day", days)
        return (rows.select("city", key, "day").distinct().select("city", start.alias("start"), end.alias("end"))
                .select("city", F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("by")),
                                                  F.struct(F.col("end").alias("day"), F.lit(-1).alias("by")))).alias("x"))
                .select("city", "x.day", (F.col("x.by") * reviews).alias("n_reviews"), (F.col("x.by") * restaurants).alias("n_venues")))

    by_day = Window.partitionBy("city").orderBy("day")
    # One row per city and day at most reaches these windows.
    totals = (changes("review_id", 1, 0).union(changes("venue_id", 0, 1))
              .groupBy("city", "day").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_venues").alias("n_venues"))
              .select("city", "day", F.lead("day").over(by_day).alias("next"),
                      *[F.sum(c).over(by_day).alias(c) for c in ("n_reviews", "n_venues")]))
    last = rows.agg(F.max("day").alias("last"))
    return (totals.where("n_reviews > 0").crossJoin(F.broadcast(last)).where("day <= last")
            .select(F.explode(F.sequence("day", F.least(F.date_sub("next", 1), "last"))).alias("day"), "city", "n_reviews", "n_venues"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM review_sentences"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows, copies and rows with nulls included."""
    return read_sentences(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COLLECT_BY_KEY_SQL = """
SELECT review_id, list(sentence_id ORDER BY sentence_id) AS sentence_ids
FROM review_sentences GROUP BY review_id
"""


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence id of each review, ascending, copies included."""
    return (read_sentences(spark, data_dir).groupBy("review_id")
            .agg(F.sort_array(F.collect_list("sentence_id")).alias("sentence_ids")))


COUNT_BY_KEY_SQL = "SELECT venue_id, count(*) AS n FROM review_sentences GROUP BY venue_id"


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per restaurant.  The partial count runs before the shuffle, so
    the restaurant holding a tenth of the rows sends one row per partition."""
    return read_sentences(spark, data_dir).groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"))


TAKE_FIRST_SQL = """
SELECT sentence_id, review_id, venue_id, split, category, descript,
       timezone('UTC', posted_at) AS posted_at, timezone('UTC', received_at) AS received_at
FROM review_sentences ORDER BY review_sentences.received_at, sentence_id LIMIT 10
"""


def take_first(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n rows to arrive (received_at, then sentence_id): a
    per-partition top-n merged once (TakeOrderedAndProject)."""
    return read_sentences(spark, data_dir).orderBy("received_at", "sentence_id").limit(n)


def sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 2.0,
                            seed: int = 1024) -> DataFrame:
    """Poisson(fraction) copies of every row, repeatable for a seed."""
    return keyed_poisson_sample(read_sentences(spark, data_dir), fraction, seed,
                                key_cols=["sentence_id"])


def sample_without_replacement(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                               seed: int = 1024) -> DataFrame:
    """Every row kept independently with probability fraction, repeatable."""
    return keyed_bernoulli_sample(read_sentences(spark, data_dir), fraction, seed,
                                  key_cols=["sentence_id"])


def partition_profile(df: DataFrame, partitions: int, key: str) -> DataFrame:
    """Rows per partition when ``df`` is hash-partitioned by ``key`` into
    ``partitions`` parts: (partition, n, n_keys, min_key, max_key).  A part
    far above the others shows a hot key before it slows a join or window."""
    # Rows are counted per key first, so a hot key isn't gathered to be counted.
    # The hash is the one that repartition() deals rows out by.
    return (df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"))
            .agg(F.sum("n").alias("n"), F.count("key").alias("n_keys"),
                 F.min("key").alias("min_key"), F.max("key").alias("max_key")))


def venue_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """How review sentences spread over partitions keyed by restaurant."""
    return partition_profile(read_sentences(spark, data_dir), partitions, "venue_id")
