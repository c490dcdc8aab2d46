"""The daily run writes all its outputs and replaces none."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from linkaudit.plans import daily
from linkaudit.session import checkpoint_root


def test_daily_run_publishes_checked_lists_once(spark, sf001, scratch):
    stages = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(stages))
    out, day = os.path.join(scratch, "run"), dt.date(2026, 11, 2)
    export = daily.run_daily(spark, sf001, out, day)
    assert set(os.listdir(stages)) == before
    assert set(os.listdir(out)) == {"history", "reports", "built_schedule", "schedule"}
    read = lambda path: spark.read.option("header", True).option("sep", ";").csv(path)
    assert read(f"{out}/schedule").count() == export.count() > 0
    checks = {(r.day_type, r.check_name): int(r.cases) for r in read(f"{out}/reports/release_checks_20261102").collect()}
    assert checks["hab", "rows"] + checks["fds", "rows"] == export.count()
    assert read(f"{out}/reports/schedule_crosstab_20261102").count() > 0
    down = read(f"{out}/reports/open_outages_20261102")
    assert down.columns == ["site_id", "date_text", "day_name", "down_days", "tests", "last_success"] and down.count() > 0
    assert read(f"{out}/reports/schedule_slots_met_20261102").where("int(down_hours) > int(hours)").count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        daily.run_daily(spark, sf001, out, day)
