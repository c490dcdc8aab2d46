"""linkaudit: broadband speed-test analytics on Apache Spark.

The library cleans speed-test results from a fleet of sites, scores every site
and hour against the contracted speed, builds stratified, capacity-limited
hourly test schedules and backtests them.  Every operator is a composable
``DataFrame -> DataFrame`` function planned by Catalyst; the runnable jobs in
:mod:`linkaudit.plans` read a folder of Parquet tables and return DataFrames.
"""

from linkaudit.config import BY_PLAN, PRODUCTION, UNSTRATIFIED, ScheduleConfig

__all__ = ["BY_PLAN", "PRODUCTION", "UNSTRATIFIED", "ScheduleConfig"]
