"""Live alerts: hand-made runs of failures, and a stream that stops and resumes."""

import os
from linkaudit.streaming import outage_alerts


def test_third_failure_brings_a_site_down_and_a_success_brings_it_back():
    tests = [(1, 10, True), (2, 20, False), (3, 30, False), (4, 25, True), (5, 30, False), (6, 40, False), (7, 50, False), (8, 60, True), (9, 70, False), (10, 80, True)]
    start = (None, 0, None, None)
    alerts, state = outage_alerts.follow(tests, start, 3)
    # The rows numbered 4 and 5 are late or repeated, so the third failure is that of time 40.
    assert alerts == [(6, "down", 40, 20, 10), (8, "up", 60, 20, 10)]
    assert state == (80, 0, None, 80)
    for cut in range(len(tests)):
        first, middle = outage_alerts.follow(tests[:cut], start, 3)
        second, end = outage_alerts.follow(tests[cut:], middle, 3)
        assert (first + second, end) == (alerts, state)
