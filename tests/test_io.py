"""Sources and sinks: JSON Lines round trip, text folders, ingestion."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from brindle.plans.reviews import ingest_review_sentences, read_clean_sentences
from brindle.plans.scores import export_json_lines
from brindle.sources.files import read_text_lines
from brindle.sources.tables import SCHEMAS


def test_json_lines_round_trip_keeps_odd_rows(spark, scratch):
    rows = [("Vela", "Latin", 80), ("Vela ", "Latin", None), ("VELA", "Maths", 7),
            ("Zoë 雪", "Art", 100), ("Vela", "Latin", 80)]
    df = spark.createDataFrame(rows, SCHEMAS["subject_scores"])
    back = export_json_lines(df, f"{scratch}/json")
    assert back.schema == df.schema
    assert Counter(back.collect()) == Counter(df.collect())


def test_text_folder_keeps_lines_exactly(spark, scratch):
    lines = ["first line", "", "   ", "\tindented", "tail  ", "雪 ☃ emoji 🙂", "last"]
    path = f"{scratch}/text/a.txt"
    import os

    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = [r["value"] for r in read_text_lines(spark, f"{scratch}/text").collect()]
    assert Counter(got) == Counter(lines)


def test_many_text_folders_are_listed_in_few_tasks(spark, scratch):
    lines = spark.range(150).selectExpr("id AS file", "concat('line ', id) AS line")
    lines.coalesce(1).write.partitionBy("file").text(f"{scratch}/text")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    context, before = spark.sparkContext, spark.conf.get(setting, None)
    context.setJobGroup(scratch, "listing")
    try:
        found = read_text_lines(spark, f"{scratch}/text")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds]
    tasks = [status.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism
    assert spark.conf.get(setting, None) == before
    assert Counter(r["value"] for r in found.collect()) == Counter(f"line {k}" for k in range(150))


def test_ingest_splits_valid_and_quarantined_sentences(spark, scratch):
    ts = "2024-03-01 10:00:00"
    # Made-up review sentences covering every validation outcome.
    rows = [(1, 10, 100, "train", "FOOD", "good soup", ts, ts),
            (1, 10, 100, "train", "FOOD", "good soup", ts, ts),
            (2, 10, 100, "dev", " pas ", None, ts, ts),
            (3, 11, 100, "test", "misc\t", "  spaced  text ", ts, ts),
            (4, 11, 101, "train", None, "no label", ts, ts),
            (5, 12, 101, "train", "DRINK", "unknown label", ts, ts),
            (5, 12, 101, "train", "DRINK", "unknown label", ts, ts)]
    raw = (spark.createDataFrame(rows, "sentence_id long, review_id long, venue_id long, split string, "
                                       "category string, descript string, posted_at string, "
                                       "received_at string")
           .withColumn("posted_at", F.to_timestamp("posted_at"))
           .withColumn("received_at", F.to_timestamp("received_at")))
    clean_dir, quarantine_dir = ingest_review_sentences(raw, f"{scratch}/ingest")
    clean = {r["sentence_id"]: r for r in read_clean_sentences(spark, clean_dir).collect()}
    assert set(clean) == {1, 2, 3}
    assert clean[2]["category"] == "PAS" and clean[2]["descript"] == ""
    assert clean[3]["category"] == "MISC" and clean[3]["descript"] == "  spaced  text "
    quarantined = spark.read.parquet(quarantine_dir).collect()
    assert sorted(r["sentence_id"] for r in quarantined) == [4, 5]
    assert {r["sentence_id"]: r["reason"] for r in quarantined} == \
        {4: "null category", 5: "unknown category: DRINK"}
    import os

    assert {d for d in os.listdir(clean_dir) if d.startswith("split=")} == \
        {"split=train", "split=dev", "split=test"}


def test_tsv_round_trip_keeps_tabs_quotes_empty_and_null(spark, scratch):
    from brindle.sources.files import read_tsv, write_tsv

    # Made-up rows with the characters that delimited text must escape.
    rows = [(1, "FOOD", "plain"), (2, "PAS", ""), (3, None, None), (4, "MISC", "tab\there"),
            (5, "FOOD", 'say "hi"'), (6, "PAS ", "two\nlines"), (7, "MISC", "  padded  "),
            (8, "\\N", "a\r\nb\\n \\\\s\n"), (9, "\n", '"\t"\n"')]
    schema = "sentence_id bigint, category string, descript string"
    df = spark.createDataFrame(rows, schema)
    write_tsv(df, f"{scratch}/tsv")
    back = read_tsv(spark, f"{scratch}/tsv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    # Every row is one line, below one header line a file.
    lines = spark.read.text(f"{scratch}/tsv")
    assert lines.count() - lines.where("value LIKE 'sentence_id%'").count() == len(rows)


def test_partition_profile_accounts_for_every_row(spark):
    from brindle.plans.reviews import partition_profile

    rows = [(i % 5 if i % 3 else 0,) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint")
    prof = partition_profile(df, 4, "k").collect()
    assert sum(r["n"] for r in prof) == 300
    assert sum(r["n_keys"] for r in prof) == 5
    assert max(r["n"] for r in prof) >= 100
