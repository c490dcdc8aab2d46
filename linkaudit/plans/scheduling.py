"""Schedule building: stratified, capacity-limited hourly test lists.

:class:`ScheduleBuild` runs the passes of :mod:`linkaudit.operators.allocate`
for every day type and stratum at once and exposes each stage, so the jobs
below can return any intermediate table.  Stages that are read more than
once are checkpointed into the session's checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import BY_PLAN, DAY_TYPES, PRODUCTION, RAN, UNSTRATIFIED, ScheduleConfig
from linkaudit.operators import allocate, profile, quotas, ranking, repair, stats
from linkaudit.plans.common import recent, tables

SCHEDULE_COLUMNS = [
    "day_type",
    "plan",
    "phase",
    "hour",
    "slot",
    "site_id",
    "cause",
    "beam",
    "health",
    "passes",
    "fails",
    "site_pass_rate",
    "margin",
    "n",
    "hour_pass_rate",
]


class ScheduleBuild:
    """All stages of one schedule build over a recent window.

    ``recent`` is the trailing window of the history and ``raw`` the raw
    extract (for the fleet size).  Day type and strata are grouping columns;
    no stage loops over groups in Python.  The window is stored first, unless
    it is read from a ``stored`` history.
    """

    def __init__(
        self, recent_tests: DataFrame, raw: DataFrame, config: ScheduleConfig = PRODUCTION, stored: bool = False
    ):
        self.config = config
        self._stored = stored
        self._raw = raw
        if config.strata:
            self.strata = list(config.strata)
            self._recent = recent_tests
        else:
            self.strata = ["stratum"]
            self._recent = recent_tests.withColumn("stratum", F.lit("all"))
        self.keys = ["day_type", *self.strata]

    # -- inputs ---------------------------------------------------------------

    @cached_property
    def recent(self) -> DataFrame:
        cols = ["seq", "site_id", "hour", "status", "plan", "phase", "beam", "up_limit", "down_limit",
                "up_kbps", "down_kbps", "meets_plan", "day_type", *[s for s in self.strata if s == "stratum"]]
        window = self._recent.select(*cols)
        return window if self._stored else session.cut_lineage(window)

    @cached_property
    def target(self) -> DataFrame:
        sizes = quotas.sample_size(self._raw)
        column = "target" if self.config.rounding == "ceil" else "older_target"
        return sizes.select(F.col(column).alias("target"))

    @cached_property
    def quotas(self) -> DataFrame:
        return session.cut_lineage(
            quotas.stratum_quotas(self.recent, self.target, self.strata, self.config.fraction, self.config.rounding)
        )

    @cached_property
    def groups(self) -> DataFrame:
        """(G, quota) for both day types of every stratum with a positive quota."""
        types = F.explode(F.array(*[F.lit(t) for t in DAY_TYPES])).alias("day_type")
        return self.quotas.where(F.col("adjusted_quota") > 0).select(
            types, *self.strata, F.col("adjusted_quota").alias("quota")
        )

    @cached_property
    def grid_hours(self) -> DataFrame:
        return allocate.group_hours(self.groups, self.keys)

    # -- statistics -----------------------------------------------------------

    @cached_property
    def stats(self) -> DataFrame:
        return session.cut_lineage(stats.site_hour_stats(self.recent, self.keys))

    @cached_property
    def ranges(self) -> int:
        """Tasks that sort a stage: from the site-hours, which no stage exceeds by much."""
        return ranking.ranges_for(self.stats)

    @cached_property
    def rates(self) -> DataFrame:
        return session.cut_lineage(stats.site_pass_rates(self.recent, self.keys))

    @cached_property
    def attributes(self) -> DataFrame:
        return profile.site_attributes(self.recent)

    @cached_property
    def best(self) -> DataFrame:
        return stats.best_hours(self.stats, self.keys)

    @cached_property
    def set_aside(self) -> DataFrame:
        """Zero-margin sites kept out of the first two passes, when configured."""
        if not self.config.set_aside_zero_margin:
            return self.best.where(F.lit(False)).select(*self.keys, "site_id")
        return self.best.where(F.col("margin") == 0).select(*self.keys, "site_id")

    @cached_property
    def serpentine(self) -> DataFrame:
        low = stats.low_sites(self.best)
        return session.cut_lineage(
            allocate.serpentine_low_sites(low, self.keys, self.config.reserve_rounding, self.ranges)
        )

    @cached_property
    def capacity(self) -> DataFrame:
        """Hourly room for the regret pass: quota minus the low-site reserve."""
        reserve = self.serpentine.groupBy(*self.keys).agg(F.max("reserve").alias("reserve"))
        default = 0 if self.config.reserve_rounding == "ceil" else 1
        return (
            self.groups.join(reserve, self.keys, "left")
            .select(
                *self.keys,
                "quota",
                (F.col("quota") - F.coalesce(F.col("reserve"), F.lit(default))).alias("capacity"),
            )
        )

    @cached_property
    def options(self) -> DataFrame:
        excluded = self.serpentine.select(*self.keys, "site_id").unionByName(self.set_aside)
        return self.stats.join(excluded, [*self.keys, "site_id"], "left_anti").select(
            *self.keys, "site_id", "hour", "margin", "n"
        )

    # -- passes ---------------------------------------------------------------

    @cached_property
    def overflow(self) -> DataFrame:
        return allocate.hour_overflow(self.options, self.capacity.select(*self.keys, "capacity"), self.keys)

    @cached_property
    def assigned(self) -> DataFrame:
        return allocate.assign_by_regret(
            self.options, self.capacity.select(*self.keys, "capacity"), self.keys, ranges=self.ranges
        )

    @cached_property
    def first_passes(self) -> DataFrame:
        """Regret pass then low sites, with slot numbers."""
        first = allocate.regret_placements(self.assigned, self.keys, self.ranges)
        low = allocate.low_placements(self.serpentine, first, self.keys, self.ranges)
        return session.cut_lineage(first.unionByName(low))

    @cached_property
    def leftovers(self) -> DataFrame:
        """(G, site_id, first_seq) of sites the third pass places."""
        keys, rule = self.keys, self.config.leftover_rule
        members = self.recent
        for s in self.strata:
            members = members.where(F.col(s).isNotNull())
        successful = members.where(F.col("status") == RAN).select(*keys, "site_id").distinct()
        if rule == "no_success_any_type":
            types = F.explode(F.array(*[F.lit(t) for t in DAY_TYPES])).alias("day_type")
            seen = members.groupBy(*self.strata, "site_id").agg(F.min("seq").alias("first_seq"))
            seen = seen.select(types, *self.strata, "site_id", "first_seq")
        else:
            seen = members.groupBy(*keys, "site_id").agg(F.min("seq").alias("first_seq"))
        if rule == "unplaced":
            done = self.first_passes.select(*keys, "site_id").unionByName(self.set_aside)
        else:
            done = successful
        return seen.join(done, [*keys, "site_id"], "left_anti").join(self.groups.select(*keys), keys)

    @cached_property
    def third_pass(self) -> DataFrame:
        loads = allocate.hour_loads(self.grid_hours, self.first_passes, self.keys)
        rows = allocate.place_leftovers(
            self.leftovers, loads, self.keys, self.config.leftover_placement, self.config.seed, self.ranges
        )
        return session.cut_lineage(self.first_passes.unionByName(rows))

    @cached_property
    def reliable(self) -> DataFrame:
        """Reliable site-hours to fill up with; sites that were set aside stay out."""
        return stats.reliable_site_hours(self.stats).join(self.set_aside, [*self.keys, "site_id"], "left_anti")

    @cached_property
    def fourth_pass(self) -> DataFrame:
        loads = allocate.hour_loads(self.grid_hours, self.third_pass, self.keys)
        rows = allocate.fill_reliable(self.reliable, self.third_pass, loads, self.keys, self.ranges)
        return session.cut_lineage(self.third_pass.unionByName(rows))

    @cached_property
    def ranked(self) -> DataFrame:
        return stats.ranked_sites(self.rates, self.keys, self.ranges)

    @cached_property
    def fifth_pass(self) -> DataFrame:
        loads = allocate.hour_loads(self.grid_hours, self.fourth_pass, self.keys)
        rows = allocate.fill_ranked(self.ranked, self.fourth_pass, loads, self.keys, self.ranges)
        return session.cut_lineage(self.fourth_pass.unionByName(rows))

    # -- repair and output ----------------------------------------------------

    @cached_property
    def pool(self) -> DataFrame:
        return repair.replacement_pool(self.rates, self.attributes, self.keys)

    @cached_property
    def repaired(self) -> DataFrame:
        if self.config.beam_cap is None:
            return self.fifth_pass
        return session.cut_lineage(
            repair.enforce_beam_cap(
                self.fifth_pass,
                self.attributes,
                self.pool,
                self.keys,
                self.config.beam_cap,
                self.config.seed,
                self.ranges,
            )
        )

    def enriched(self, placed: DataFrame) -> DataFrame:
        out = repair.enrich_schedule(placed, self.rates, self.attributes, self.stats, self.keys)
        return out.select(*SCHEDULE_COLUMNS)

    @cached_property
    def schedule(self) -> DataFrame:
        return self.enriched(self.repaired)


def _build(spark: SparkSession, data_dir: str, config: ScheduleConfig = PRODUCTION) -> ScheduleBuild:
    return ScheduleBuild(recent(spark, data_dir), tables(spark, data_dir).speed_tests, config)


def production_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stratified, beam-capped schedule for working days and weekends."""
    return _build(spark, data_dir).schedule


def by_plan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older schedule: strata by plan, floor-plus-one quotas, no beam repair."""
    return _build(spark, data_dir, BY_PLAN).schedule


def unstratified_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest schedule: one group per day type, zero-margin sites set aside."""
    return _build(spark, data_dir, UNSTRATIFIED).schedule


def serpentine_low_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low sites dealt over the hours back and forth, worst first."""
    b = _build(spark, data_dir)
    return b.serpentine.select(*b.keys, "site_id", "hour", "cause", "reserve")


def hour_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-choice demand above the regret pass's capacity, per group and hour."""
    return _build(spark, data_dir).overflow


def regret_hour_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pass: each site's hour after the regret rounds, with the round."""
    b = _build(spark, data_dir)
    return b.assigned.join(b.first_passes, [*b.keys, "site_id", "hour"]).select(
        *b.keys, "hour", "slot", "site_id", "cause", "round"
    )


def leftover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites the first two passes left unplaced, with their first extract row."""
    return _build(spark, data_dir).leftovers


def least_loaded_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third pass: leftover sites in the emptiest open hour of their group."""
    b = _build(spark, data_dir)
    return b.third_pass.where(F.col("cause") == "3.sin_E")


def reliable_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth pass: reliable site-hours added while the hour has room."""
    b = _build(spark, data_dir)
    return b.fourth_pass.where(F.col("cause") == "4.mc_hora")


def ranked_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifth pass: remaining slots filled in rank order."""
    b = _build(spark, data_dir)
    return b.fifth_pass.where(F.col("cause") == "5.mc")


def beam_cap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule after evicting spare-slot sites from beam-hours over the cap."""
    return _build(spark, data_dir).schedule


def replacement_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliable, non-satellite sites that may replace evicted ones."""
    return _build(spark, data_dir).pool
