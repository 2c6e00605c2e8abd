"""Tests for aggregating updates into snapshots: worked examples, long-running series and high-volume series."""

import itertools
import json
import math
import random
import statistics

import pytest
from tests.support.compare import close
from tests.support.rows import at, update
from tickwire.functions.clock import HOUR
from tickwire.options import ReportOptions
from tickwire.schemas import KINDS, SERIES_KEY

KEY = [*SERIES_KEY, "report_ts"]


def random_updates(time_offsets: list[float], seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        update(rng.choice(KINDS), "m", seconds, rng.randrange(1_000))
        for seconds in time_offsets
    ]


def long_running_updates() -> list[dict]:
    """Generate bursts around decay epoch boundaries, a day of steady updates, and gaps longer than an epoch."""
    rng = random.Random(3)
    bursts = [
        hour * HOUR + rng.uniform(-200, 30)
        for hour in (0, 10, 20, 31, 60, 61, 90)
        for _ in range(40)
    ]
    return random_updates(bursts + [rng.uniform(0, 24 * HOUR) for _ in range(400)], 4)


def low_variance_updates() -> list[dict]:
    """Generate one short call, then two hours of identical long calls, for a near-zero standard deviation."""
    return [
        update("timer", "t", seconds, 10**12 * (seconds > 0))
        for seconds in range(0, 2 * HOUR, 30)
    ]


def high_volume_updates() -> list[dict]:
    """Generate heavy-tailed, constant and full bigint range series above a group limit of 300, plus a small series."""
    rng = random.Random(5)
    samplers = {
        "tailed": lambda: int(rng.lognormvariate(10, 1)),
        "constant": lambda: 7,
        "extreme": lambda: rng.choice(
            [-(2**63), 2**63 - 1, rng.randrange(-(2**63), 2**63)]
        ),
    }
    hot_rows = [
        update("histogram", name, rng.uniform(-15, 15), samplers[name]())
        for name in samplers
        for _ in range(900)
    ]
    return hot_rows + [
        update("histogram", "quiet", seconds, 5 - seconds) for seconds in range(9)
    ]


@pytest.mark.parametrize("period", [0, -5, 2.5])
def test_period_must_be_positive_integer(period):
    with pytest.raises(ValueError, match="period"):
        ReportOptions(period=period)
