"""Alerts while tests arrive: sites that have just gone down, and those that are back.

Every site keeps a few numbers in the stream's state: its latest test, the run
of failures it is in and its last success.  State, progress and alerts written
share one checkpoint, so a stopped query resumes without losing or repeating an
alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linkaudit.config import RAN

# Failures in a row after which a site is down.
FAILURES = 3

# Times are whole microseconds since 1970 on the local clock, without zone.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
ALERTS = "seq bigint, site_id bigint, event string, changed_at bigint, failing_since bigint, last_success bigint"
STATE = "latest bigint, failures bigint, failing_since bigint, last_success bigint"
TIMES = ("changed_at", "failing_since", "last_success")


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(time))


def follow(tests: Iterable[tuple[int, int, bool]], state: tuple, failures: int) -> tuple[list[tuple], tuple]:
    """Alerts (seq, event, changed_at, failing_since, last_success) of one site's next tests, and its new state.

    ``tests`` are (seq, time, ran) in the order of ``seq``.  One that is not
    later than all before it is a repeated or late delivery and counts nothing.
    """
    latest, run, since, success = state
    alerts = []
    for seq, time, ran in tests:
        if latest is not None and time <= latest:
            continue
        latest = time
        if ran:
            if run >= failures:
                alerts.append((seq, "up", time, since, success))
            run, since, success = 0, None, time
        else:
            run, since = run + 1, time if run == 0 else since
            if run == failures:
                alerts.append((seq, "down", time, since, success))
    return alerts, (latest, run, since, success)


def outage_alerts(tests: DataFrame, failures: int = FAILURES) -> DataFrame:
    """The stream of alerts from the stream of extract rows ``tests``.

    A site goes down with its ``failures``-th failure in a row and up with its
    next success.  Rows of one batch are put in the order of ``seq``; batches
    must arrive in that order.
    """
    slim = tests.where(F.col("test_time").isNotNull()).select(
        "seq", "site_id", _micros("test_time").alias("time"), F.coalesce(F.col("status") == RAN, F.lit(False)).alias("ran")
    )

    def step(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(parts)).sort_values("seq")
        before = state.get if state.exists else (None, 0, None, None)
        alerts, after = follow(zip(*(batch[c].tolist() for c in ("seq", "time", "ran"))), before, failures)
        state.update(after)
        rows = [(seq, key[0], event, *times) for seq, event, *times in alerts]
        yield pd.DataFrame(rows, columns=["seq", "site_id", "event", *TIMES]).astype({c: "Int64" for c in TIMES})

    found = slim.groupBy("site_id").applyInPandasWithState(step, ALERTS, STATE, "append", GroupStateTimeout.NoTimeout)
    return found.withColumns({c: F.timestamp_add("MICROSECOND", F.col(c), F.expr(EPOCH)) for c in TIMES})


def start_outage_alerts(tests: DataFrame, path: str, checkpoint_path: str, failures: int = FAILURES, available_now: bool = True) -> StreamingQuery:
    """Append the alerts to the Parquet table at ``path``, each exactly once.

    With ``available_now`` the query takes what is there and stops; otherwise it runs until stopped.
    """
    writer = outage_alerts(tests, failures).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
