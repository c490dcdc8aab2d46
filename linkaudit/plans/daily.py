"""The daily run: clean, score, schedule, publish and check freshness."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import PRODUCTION, WEEKEND_WINDOW_DAYS, WINDOW_DAYS, WEEKEND, WORKDAY
from linkaudit.operators import describe, evaluate, prepare, release, scorecard, service
from linkaudit.plans.common import tables
from linkaudit.plans.published_lists import freshness
from linkaudit.plans.scheduling import ScheduleBuild
from linkaudit.plans.scorecards import score
from linkaudit.sources import sinks

log = logging.getLogger(__name__)

# Release checks that should find nothing.
FAULTS = ["missing_sites", "repeated_rows", "null_site_id", "null_plan", "null_hour"]


def run_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_date: date | None = None,
) -> DataFrame:
    """Run the whole daily chain and return the newly published hour lists.

    1. Clean the extract and store the history (date-partitioned) under
       ``out_dir/history``; every later step reads that stored table.
    2. Write the working-day and weekend scorecards and site summaries and
       the compliance curves, stamped with ``run_date``, and the sites that are
       still down, for the repair crews.
    3. Build the production schedule for both day types, write its release
       checks, crosstabs and the hours in which its sites meet their plan, and
       log a warning for each check that found a fault.
    4. Publish one ``ID;BANDA;HORA`` list per day type under ``out_dir/schedule``.
    5. Check the freshness of the lists, earlier publications included, for
       ``run_date`` and log a warning for a stale one.

    ``out_dir`` must not hold the outputs of another run; nothing is replaced.
    Intermediate tables are deleted at the end; the built schedule stays in
    ``out_dir/built_schedule``, from which the returned lists are read.
    """
    with session.temporary_stages(spark):
        return _run(spark, data_dir, out_dir, run_date)


def _run(spark: SparkSession, data_dir: str, out_dir: str, run_date: date | None) -> DataFrame:
    run_date = run_date or date.today()
    t = tables(spark, data_dir)
    out = out_dir.rstrip("/")

    history_path = f"{out}/history"
    sinks.store_history(prepare.build_history(t.speed_tests, t.holiday_calendar), history_path)
    hist = sinks.read_history(spark, history_path)
    last = prepare.last_test_date(t.speed_tests)
    recent = prepare.trailing_window(hist, last, WINDOW_DAYS)
    month = prepare.trailing_window(hist, last, WEEKEND_WINDOW_DAYS)

    reports = f"{out}/reports"
    workday = session.cut_lineage(score(recent, recent, WORKDAY))
    weekend = session.cut_lineage(score(month, recent, WEEKEND))
    sinks.write_scorecard(workday, reports, "scorecard_hab", run_date)
    sinks.write_scorecard(weekend, reports, "scorecard_fds", run_date)
    sinks.write_scorecard(scorecard.site_summary(workday), reports, "site_summary_hab", run_date)
    sinks.write_scorecard(scorecard.site_summary(weekend), reports, "site_summary_fds", run_date)
    sinks.write_curve(describe.compliance_curve(recent), reports)
    sinks.write_open_outages(service.site_outages(hist), reports, run_date)

    build = ScheduleBuild(recent, t.speed_tests, PRODUCTION, stored=True)
    build.schedule.write.parquet(f"{out}/built_schedule")
    schedule = spark.read.parquet(f"{out}/built_schedule")
    checks = session.cut_lineage(release.release_checks(schedule, build.recent), "release-checks")
    for row in checks.where(F.col("check_name").isin(FAULTS) & (F.col("cases") > 0)).collect():
        log.warning("schedule for %s: %s has %d cases", row.day_type, row.check_name, row.cases)
    sinks.write_scorecard(checks, reports, "release_checks", run_date)
    sinks.write_scorecard(release.built_crosstab(schedule), reports, "schedule_crosstab", run_date)
    compliance = evaluate.slot_compliance(evaluate.match_schedule(hist, schedule), t.plan_limits)
    sinks.write_scorecard(evaluate.slots_met(compliance), reports, "schedule_slots_met", run_date)

    export = schedule.select("day_type", "site_id", "plan", "hour")
    schedule_dir = f"{out}/schedule"
    sinks.write_schedule(export, schedule_dir)

    written = spark.read.option("header", True).option("sep", ";").csv(schedule_dir)
    lists = written.select(
        "day_type",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("published_at"),
    )
    lists = lists.unionByName(t.published_schedule.select("day_type", "published_at"))
    for row in freshness(lists, t.holiday_calendar, run_date).where("stale").collect():
        log.warning("hour list for %s was last written %s, not on %s", row.day_type, row.last_written, run_date)
    return export


def daily_schedule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run with its outputs in a new folder under the checkpoint folder."""
    return run_daily(spark, data_dir, session.scratch_path(spark, "daily"))
