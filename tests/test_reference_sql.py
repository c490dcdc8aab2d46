"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from linkaudit.plans import  scorecards
from tests.compare import assert_same


def test_preview_is_ordered(spark, sf001):
    assert_same(
        scorecards.scorecard_preview(spark, sf001), sf001, scorecards.SCORECARD_PREVIEW_SQL, ordered=True
    )
