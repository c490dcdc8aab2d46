"""Schedule settings and the three presets the library ships.

The three presets are the three generations of the scheduling rules:

* ``PRODUCTION``: strata are plan x phase, quotas are ``ceil(0.3 N)``, the
  beam cap of 18 sites per satellite beam and hour is enforced.
* ``BY_PLAN``: strata are plans only, quotas are ``floor(0.1 N) + 1`` and
  there is no beam repair.
* ``UNSTRATIFIED``: one group per day type, zero-margin sites are set aside
  and leftover sites are placed in a random open slot.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

# Test hours of the day, both ends included.
FIRST_HOUR = 6
LAST_HOUR = 20
HOURS = LAST_HOUR - FIRST_HOUR + 1

# Look-back windows in days.
WINDOW_DAYS = 14
WEEKEND_WINDOW_DAYS = 28

# Day type labels: working day, and weekend or public holiday.
WORKDAY = "hab"
WEEKEND = "fds"
DAY_TYPES = (WORKDAY, WEEKEND)

# Status code of a test that ran, and the yes/no flag values.
RAN = "E"
YES = "SI"
NO = "NO"

# The source label of extract rows and the two report sources.
PRINCIPAL = "principal"
ADDITIONAL = "adicional"

# Beam value of a site that is not on a satellite beam.
NO_BEAM = -1

# Placement causes, in placement order.
CAUSE_REGRET = "1.m_aps"
CAUSE_LOW = "2.bajos"
CAUSE_LEFTOVER = "3.sin_E"
CAUSE_RELIABLE = "4.mc_hora"
CAUSE_RANKED = "5.mc"

# Health classes of a pass rate.
GOOD = "BUENO"
FAIR = "REGULAR"
CRITICAL = "CRITICO"

# Fewest successful tests that make a site-hour reliable.
RELIABLE_MIN_TESTS = 3

# The register class the monthly reports are restricted to.
REPORT_SITE_CLASS = "1A"


@dataclass(frozen=True)
class ScheduleConfig:
    """Settings of one schedule generation.

    ``rounding`` turns ``fraction x sites`` into a quota: ``"ceil"`` or
    ``"floor_plus_one"``.  ``reserve_rounding`` sizes the per-hour reserve for
    low sites from ``low / HOURS`` the same way.  ``leftover_rule`` picks the
    sites the third pass places: ``"unplaced"`` (seen in the group, not yet
    placed), ``"no_success"`` (seen in the group, no successful test in it) or
    ``"no_success_any_type"`` (seen on any day type, no successful test in the
    group).  ``beam_cap`` of ``None`` skips the satellite repair.
    """

    name: str
    strata: tuple[str, ...]
    fraction: Fraction
    rounding: str
    reserve_rounding: str
    leftover_rule: str
    leftover_placement: str
    set_aside_zero_margin: bool
    beam_cap: int | None
    seed: int = 7

    def __post_init__(self) -> None:
        if self.rounding not in ("ceil", "floor_plus_one"):
            raise ValueError(f"unknown rounding {self.rounding!r}")
        if self.reserve_rounding not in ("ceil", "floor_plus_one"):
            raise ValueError(f"unknown reserve rounding {self.reserve_rounding!r}")
        if self.leftover_rule not in ("unplaced", "no_success", "no_success_any_type"):
            raise ValueError(f"unknown leftover rule {self.leftover_rule!r}")
        if self.leftover_placement not in ("least_loaded", "random"):
            raise ValueError(f"unknown leftover placement {self.leftover_placement!r}")


PRODUCTION = ScheduleConfig(
    name="production",
    strata=("plan", "phase"),
    fraction=Fraction(3, 10),
    rounding="ceil",
    reserve_rounding="ceil",
    leftover_rule="unplaced",
    leftover_placement="least_loaded",
    set_aside_zero_margin=False,
    beam_cap=18,
)

BY_PLAN = ScheduleConfig(
    name="by_plan",
    strata=("plan",),
    fraction=Fraction(1, 10),
    rounding="floor_plus_one",
    reserve_rounding="floor_plus_one",
    leftover_rule="no_success",
    leftover_placement="least_loaded",
    set_aside_zero_margin=False,
    beam_cap=None,
)

UNSTRATIFIED = ScheduleConfig(
    name="unstratified",
    strata=(),
    fraction=Fraction(1, 10),
    rounding="floor_plus_one",
    reserve_rounding="floor_plus_one",
    leftover_rule="no_success_any_type",
    leftover_placement="random",
    set_aside_zero_margin=True,
    beam_cap=None,
)
