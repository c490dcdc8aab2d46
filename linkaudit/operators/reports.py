"""Monthly report files: parse the text fields into the test layout.

Reports arrive as four files (principal and additional, previous and current
month) with decimal commas and ``dd/mm/yyyy`` dates.  Lines are ordered
principal before additional, earlier month first, then by line, so that
when the additional file repeats a principal test the principal copy wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.config import NO_BEAM, PRINCIPAL, REPORT_SITE_CLASS
from linkaudit.functions.dates import normalize_date
from linkaudit.functions.speed import nan_to_null
from linkaudit.operators import prepare
from linkaudit.sources.schemas import DEDUP_KEY

REPORT_COLUMNS = [
    "line_id",
    "site_id",
    "plan",
    "up_limit",
    "down_limit",
    "test_date",
    "hour",
    "status",
    "down_kbps",
    "up_kbps",
    "meets_plan",
    "meets_up",
    "meets_down",
    "source",
    "beam",
    "day_type",
]

REPORT_DATE_FORMAT = "dd/MM/yyyy"


def decimal_comma(text) -> Column:
    """A decimal-comma number as a double; unparsable text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return nan_to_null(F.translate(F.trim(c), ",", ".").try_cast("double"))


def class_sites(register: DataFrame, site_class: str = REPORT_SITE_CLASS) -> DataFrame:
    """Sites with a register row of exactly ``site_class``, and their class count."""
    qualifying = register.where(F.col("site_class") == site_class).select("site_id").distinct()
    classes = register.groupBy("site_id").agg(F.count_distinct("site_class").alias("classes"))
    return classes.join(qualifying, "site_id", "left_semi")


def report_order(report_file: str = "report_file", line_id: str = "line_id") -> Column:
    """Principal before additional, earlier month first, then line number."""
    source = F.substring_index(F.col(report_file), "_", 1)
    month = F.substring_index(F.col(report_file), "_", -1)
    return F.struct(
        F.when(source == PRINCIPAL, 0).otherwise(1).alias("source_rank"),
        month.alias("month"),
        F.col(line_id).alias("line_id"),
    )


def parse_report(lines: DataFrame) -> DataFrame:
    """Typed test rows from report text; ``report_order`` kept as ``_order``."""
    return lines.select(
        "line_id",
        "site_id",
        "plan",
        decimal_comma("up_limit_text").alias("up_limit"),
        decimal_comma("down_limit_text").alias("down_limit"),
        normalize_date("test_date_text", REPORT_DATE_FORMAT).alias("test_date"),
        "hour",
        "status",
        decimal_comma("down_text").alias("down_kbps"),
        decimal_comma("up_text").alias("up_kbps"),
        "meets_plan",
        "meets_up",
        "meets_down",
        F.substring_index(F.col("report_file"), "_", 1).alias("source"),
        report_order().alias("_order"),
    )


def ingest_reports(lines: DataFrame, register: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clean report rows of register class 1A sites, repeated tests removed.

    Keeps ``_order`` for callers that need report order (profiles).
    """
    parsed = parse_report(lines).join(class_sites(register).select("site_id"), "site_id", "left_semi")
    deduped = prepare.dedup_tests(parsed, DEDUP_KEY, order="_order")
    kept = prepare.filter_hours(deduped)
    tagged = prepare.tag_day_type(kept, prepare.holiday_dates(calendar))
    return tagged.withColumn("beam", F.lit(NO_BEAM)).select(*REPORT_COLUMNS, "_order")


def last_report_date(lines: DataFrame) -> DataFrame:
    """One-row table with the greatest parsed test date of all report lines."""
    return lines.select(F.max(normalize_date("test_date_text", REPORT_DATE_FORMAT)).alias("last_date"))
