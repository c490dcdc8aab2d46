"""Delimited-file inputs: the daily extract, monthly reports and lookups.

Files are read as text with their delivered header names and mapped to the
library's columns by name and meaning, never by position.  Input order is
kept in an ordering column built at the scan from the file path, the block
start and the row position, which survives a file read in several splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkaudit import session
from linkaudit.operators.joins import checked_broadcast

# Header of the daily extract (";"-separated) and the column each feeds.
EXTRACT_HEADER = {
    "ID": "site_id",
    "BANDA": "plan",
    "SUBIDA_LIM": "up_limit",
    "BAJADA_LIM": "down_limit",
    "FECHA": "test_time",
    "HORA": "hour",
    "CONDICION": "status",
    "VELOCIDAD_BAJADA": "down_kbps",
    "VELOCIDAD_SUBIDA": "up_kbps",
    "CUMPLE_BANDA": "meets_plan",
    "CUMPLE_SUBIDA": "meets_up",
    "CUMPLE_BAJADA": "meets_down",
    "BASE": "beam",
    "FASE": "phase",
}

# Header of the monthly reports (";"-separated, Latin-1) and the text column
# each feeds.  The two per-direction flags are mapped by meaning.
REPORT_HEADER = {
    "ID Beneficiario": "site_id",
    "Perfil Ancho de banda": "plan",
    "Kbps de Subida": "up_limit_text",
    "Kbps de Bajada": "down_limit_text",
    "Fecha de la prueba": "test_date_text",
    "Hora de la prueba": "hour",
    "Condición Encontrada": "status",
    "Velocidad Efectiva (Download)": "down_text",
    "Velocidad Efectiva (Upload)": "up_text",
    "Cumple Ancho de Banda": "meets_plan",
    "Cumple BW de Bajada": "meets_down",
    "Cumple BW de Subida": "meets_up",
}

# Holiday calendar and site register headers.
HOLIDAY_HEADER = {"YEAR": "year", "MONTH": "month", "DAY": "day", "NAME": "name"}
REGISTER_HEADER = {"ID BENEFICIARIO": "site_id", "TIPO": "site_class", "ESTADO": "state"}

_TYPES = {
    "site_id": "bigint",
    "up_limit": "double",
    "down_limit": "double",
    "hour": "int",
    "down_kbps": "double",
    "up_kbps": "double",
    "beam": "int",
    "year": "int",
    "month": "int",
    "day": "int",
}


def _read_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("encoding", encoding)
        .option("inferSchema", False)
        .csv(path)
    )


def _mapped(df: DataFrame, header: dict[str, str]) -> list[Column]:
    missing = [h for h in header if h not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing} in {df.columns}")
    return [F.col(f"`{h}`").try_cast(_TYPES.get(n, "string")).alias(n) for h, n in header.items()]


def with_input_position(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0-based position of each row in file order.

    Each scan split is numbered by ``monotonically_increasing_id`` (stored
    once, so recomputation cannot renumber it); a small table of split sizes
    ordered by file and block start gives each split its offset.  No step
    sorts all rows in one task.
    """
    scanned = session.cut_lineage(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = scanned.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long")
    return (
        scanned.join(checked_broadcast(offsets), ["_file", "_block"])
        .withColumn(name, position)
        .drop("_file", "_block", "_mono", "_first", "_offset", "_metadata")
    )


def read_tests_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``;`` extract with a header into the extract layout.

    ``seq`` is a dense rank of the input order, so later keep-first and
    keep-last rules follow the file order.
    """
    raw = _read_text(spark, path)
    typed = raw.select(*_mapped(raw, EXTRACT_HEADER), F.col("_metadata"))
    typed = typed.withColumn("test_time", F.try_to_timestamp(F.col("test_time")).cast("timestamp_ntz"))
    return with_input_position(typed, "seq").select("seq", *EXTRACT_HEADER.values())


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly report files (Latin-1, ``;``) as text in the report layout.

    ``report_file`` is the file name without extension and ``line_id`` the
    position of the line in the whole file set.
    """
    raw = _read_text(spark, path, encoding="ISO-8859-1")
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    typed = raw.select(name.alias("report_file"), *_mapped(raw, REPORT_HEADER), F.col("_metadata"))
    ranked = with_input_position(typed, "line_id")
    return ranked.select(
        "line_id",
        "report_file",
        "site_id",
        "plan",
        "up_limit_text",
        "down_limit_text",
        "test_date_text",
        "hour",
        "status",
        "down_text",
        "up_text",
        "meets_plan",
        "meets_down",
        "meets_up",
    )


def read_holidays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Holiday calendar with ``YEAR;MONTH;DAY`` (and an optional ``NAME``)."""
    raw = _read_text(spark, path)
    header = {h: n for h, n in HOLIDAY_HEADER.items() if h in raw.columns}
    out = raw.select(*_mapped(raw, header))
    if "name" not in out.columns:
        out = out.withColumn("name", F.lit(None).cast(T.StringType()))
    return out


def read_site_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Site register; its own ``ID`` column is dropped."""
    raw = _read_text(spark, path)
    return raw.select(*_mapped(raw, REGISTER_HEADER))
