"""The nightly batch: landed raw feeds to three stored datasets, three leaderboards and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.leaderboards import top_raw_tags, top_starred_repos, top_stories
from tagpulse.operators.report import build_report, write_report
from tagpulse.plans.collect import SNAPSHOT_DAY, collect_all
from tagpulse.plans.learned import TagAnalysis
from tagpulse.session import workspace
from tagpulse.sources.catalog import DATABASE, register_feed_tables


def nightly_batch(spark: SparkSession, root: str, out_root: str | None = None, as_of: str = SNAPSHOT_DAY) -> DataFrame:
    """Collect, declare the tables, store the leaderboards and the report under ``out_root``.

    Returns one row per output with its row count. Every output is overwritten, so a rerun gives the
    same result without error.
    """
    out_root = out_root or workspace(spark, "nightly")
    folders = collect_all(spark, root, out_root, as_of)
    counts = register_feed_tables(spark, folders).collect()
    outputs = {
        "raw_tag_leaderboard": top_raw_tags(spark, f"{DATABASE}.articles"),
        "story_leaderboard": top_stories(spark, f"{DATABASE}.stories"),
        "repo_star_leaderboard": top_starred_repos(spark, f"{DATABASE}.stars"),
    }
    summary = [(f"table:{r['table_name']}", int(r["row_count"])) for r in counts]
    for name, df in outputs.items():
        df.write.mode("overwrite").json(f"{out_root}/{name}")
        summary.append((name, spark.read.json(f"{out_root}/{name}").count()))
    analysis = TagAnalysis(spark.table(f"{DATABASE}.articles"))
    report = build_report(analysis.trend(), analysis.clusters(), analysis.recommendations(), analysis.seeds())
    write_report(report, f"{out_root}/dashboard")
    summary.append(("dashboard", spark.read.text(f"{out_root}/dashboard").count()))
    return spark.createDataFrame(summary, "output string, rows bigint").withColumn("folder", F.lit(out_root))
