"""Grade-table jobs: extremes per student, filtering, totals, the current
grade after regrades and the average grade over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle.sources.tables import read_table


def _grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_grades")


GRADE_EXTREMES_BY_ID_SQL = """
SELECT id, max(grade) AS max, min(grade) AS min FROM course_grades GROUP BY id ORDER BY id
"""


def grade_extremes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest grade of each student id, ordered by id.  One
    aggregate gives both (no join of a max table with a min table); the
    final sort is a range-partitioned sort, not a single-task one."""
    return (_grades(spark, data_dir).groupBy("id")
            .agg(F.max("grade").alias("max"), F.min("grade").alias("min"))
            .orderBy("id"))


FILTER_ROWS_SQL = """
SELECT id, course_id, grade, graded_at FROM course_grades
WHERE grade >= 50 AND course_id % 2 = 0 AND NOT (grade = 100)
"""


def passing_even_course_grades(grades: DataFrame) -> DataFrame:
    """Rows with grade >= 50, an even course id and a grade other than 100;
    a null grade fails.  The comparison parts reach the Parquet scan as
    pushed filters."""
    grade = F.col("grade")
    return grades.filter((grade >= 50) & (F.pmod(F.col("course_id"), F.lit(2)) == 0)
                         & ~(grade == 100))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade rows passing ``passing_even_course_grades``, repeats kept."""
    return passing_even_course_grades(_grades(spark, data_dir))


SUM_ALL_SQL = "SELECT CAST(sum(grade) AS BIGINT) AS total FROM course_grades"


def sum_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all non-null grades.  Summed as a 38-digit decimal so the total
    cannot overflow, then returned as a bigint (an overflow there raises
    rather than wraps)."""
    return _grades(spark, data_dir).agg(
        F.sum(F.col("grade").cast("decimal(38,0)")).cast("bigint").alias("total"))


CURRENT_GRADES_SQL = """
SELECT id, course_id, grade, timezone('UTC', graded_at) AS graded_at, n_records FROM (
  SELECT id, course_id, grade, graded_at,
         count(*) OVER (PARTITION BY id, course_id) AS n_records,
         row_number() OVER (PARTITION BY id, course_id
                            ORDER BY graded_at DESC, grade DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT id, course_id, graded_at, grade FROM course_grades))
WHERE rn = 1
"""


def current_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest grade of each (id, course_id); among records with the latest
    time the highest grade wins, a null grade counting lowest.

    Exact repeats are removed first (map-side combined), then one aggregate
    takes the maximum of (graded_at, grade) -- struct order puts null below
    every value -- and counts the distinct records.
    """
    records = _grades(spark, data_dir).select("id", "course_id", "graded_at", "grade").distinct()
    return (records.groupBy("id", "course_id")
            .agg(F.max(F.struct("graded_at", "grade")).alias("cur"),
                 F.count(F.lit(1)).alias("n_records"))
            .select("id", "course_id", F.col("cur.grade").alias("grade"),
                    F.col("cur.graded_at").alias("graded_at"), "n_records"))


GRADE_AVERAGE_OVER_TIME_SQL = """
WITH g AS (SELECT id, course_id, graded_at, max(grade) AS grade FROM course_grades GROUP BY ALL),
t AS (SELECT DISTINCT id, graded_at AS moment FROM g),
held AS (SELECT t.id, t.moment, g.course_id, arg_max(struct_pack(v := g.grade), g.graded_at).v AS grade
         FROM t JOIN g ON g.id = t.id AND g.graded_at <= t.moment GROUP BY ALL)
SELECT id, timezone('UTC', moment) AS graded_at, count(grade) AS n_courses, avg(grade) AS mean_grade FROM held GROUP BY id, moment
"""


def grade_average_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's mean grade over their courses after every time at which a
    grade was recorded: id, graded_at, n_courses, mean_grade.

    A record changes the number and the sum of the student's grades by the
    difference to the same course's grade before; running totals of these changes
    give the means.  They run within a day, on top of those of whole days, so
    that even a student with very many records is spread over tasks."""
    records = _grades(spark, data_dir).groupBy("id", "course_id", "graded_at").agg(F.max("grade").alias("grade"))
    before = F.lag("grade").over(Window.partitionBy("id", "course_id").orderBy("graded_at"))
    changes = (records.withColumn("before", before).groupBy("id", "graded_at", F.to_date("graded_at").alias("day")).agg(
        F.sum(F.col("grade").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("n"),
        F.sum(F.coalesce("grade", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("total")))
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")])
    within = Window.partitionBy("id", "day").orderBy("graded_at")
    n, total = (F.sum(c).over(within) + F.col(f"{c}_before") for c in ("n", "total"))
    return changes.join(days, ["id", "day"]).select("id", "graded_at", n.alias("n_courses"),
                                                    F.try_divide(total, n).alias("mean_grade"))
