"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

The jobs compose the operators of :mod:`linkaudit.operators` into the
queries a data team runs: cleaning, scorecards, statistics, schedules,
backtests and checks of the published hour lists.
"""
