"""Tests for analytics code paths that only run for large groups."""

import bisect
import itertools
import random
import statistics

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import create_df, update
from tickwire.analytics import gauges, heap, level_shifts, sketches
from tickwire.scale.summaries import RankSummary
from tickwire.schemas import QUANTILES


@pytest.fixture(scope="module")
def busy_timer() -> list[dict]:
    """Generate two minutes of timer updates whose durations trend upwards."""
    rng = random.Random(1)
    return [
        update("timer", "t", n / 200, int(rng.lognormvariate(12 + n / 8_000, 1)))
        for n in range(24_000)
    ]


@pytest.mark.parametrize(("rank_error", "kept"), [(0.001, 12_000), (0.004, 501)])
def test_approximate_percentiles_stay_within_rank_error(
    spark, busy_timer, rank_error, kept
):
    updates_df = sketches.distribution_updates(
        create_df(spark, "observations", busy_timer)
    )
    assert [
        len(row.values)
        for row in sketches.period_summaries(updates_df, 60, rank_error).collect()
    ] == [kept] * 2
    estimates = collect_rows(
        sketches.approx_percentiles(updates_df, rank_error=rank_error)
    )
    assert sorted(row["count"] for row in estimates) == [12_000, 24_000]
    for row in estimates:
        values = sorted(
            event["long_value"]
            for event in busy_timer
            if event["ts"] < row["report_ts"]
        )
        for name, permille in QUANTILES.items():
            assert (
                abs(
                    bisect.bisect_left(values, row[name]) / len(values)
                    - permille / 1_000
                )
                <= rank_error
            )


@pytest.mark.parametrize("drift", [0, 1, -1])
def test_rank_summary_size_and_error_stay_bounded_for_long_series(drift):
    batches = np.sort(
        np.random.default_rng(0).normal(size=(3_000, 60))
        + drift * np.arange(3_000)[:, None] / 100
    )
    summary = RankSummary.of(batches[0], 60)
    for values in batches[1:]:
        summary = summary.thinned(0.001).merged(RankSummary.of(values, 60))
        assert len(summary.values) < (
            np.log2(batches.size / 1_000) * 1_000 if drift else 3_000
        )
    target_ranks = np.arange(batches.size)
    actual_ranks = np.searchsorted(np.sort(batches.ravel()), summary.at(target_ranks))
    assert (
        (target_ranks <= actual_ranks)
        & (actual_ranks <= target_ranks + 0.001 * batches.size)
    ).all()


def test_samples_are_bounded_uniform_and_deterministic(spark, busy_timer):
    def sample(rows: list[dict]) -> list[dict]:
        return collect_rows(
            sketches.sample_distributions(
                sketches.distribution_updates(create_df(spark, "observations", rows))
            )
        )

    sampled_rows = sample(busy_timer)
    assert len({row["seq"] for row in sampled_rows}) == len(sampled_rows) == 1_028
    assert {row["population"] for row in sampled_rows} == {len(busy_timer)}
    for column in ("long_value", "ts"):
        population = sorted(row[column] for row in busy_timer)
        for rank, value in enumerate(sorted(row[column] for row in sampled_rows)):
            assert (
                abs(
                    bisect.bisect_left(population, value) / len(population)
                    - rank / len(sampled_rows)
                )
                < 0.09
            )
    assert_same_rows(
        sample(busy_timer[::-1] + busy_timer[:5_000]), sampled_rows, ["seq"]
    )


def test_heap_phases_match_brute_force_when_series_exceeds_task_limit(spark):
    rng = random.Random(2)
    levels = [0.2] * 150 + [0.6] * 30 + [0.4] * 25 + [0.9] * 60 + [0.45] * 12
    values = [level + rng.uniform(-0.03, 0.03) for level in levels]
    rows = [
        update("gauge", "jvm.heap.usage", index // 2, value)
        for index, value in enumerate(values)
    ]
    rows += [
        update("gauge", "jvm.heap.usage", index, 0.5, executor="short")
        for index in range(3)
    ]
    phases_df = level_shifts.heap_phases(
        heap.heap_readings(create_df(spark, "observations", rows)),
        max_task_readings=100,
    )
    sizes = [
        row.readings for row in phases_df.orderBy("executor_id", "phase").collect()
    ]
    assert (
        sizes
        == [*map(len, brute_force.segment_phases(values)), 3]
        == [150, 30, 25, 60, 12, 3]
    )


def test_correlations_across_tiles(spark):
    rng = random.Random(3)
    series = {
        f"g{index:02}": {
            span: offset + slope * span + rng.gauss(0, index)
            for span in range(30)
            if rng.random() < 0.7
        }
        for index, (offset, slope) in enumerate(
            itertools.product([0, 1e6, -5], [1, -1, 0, 3])
        )
    }
    rows = [
        update("gauge", name, span * 10, value)
        for name in series
        for span, value in series[name].items()
    ]
    rows += [
        update("gauge", "flat_where_shared", span * 10, float(span >= 30))
        for span in range(40)
    ]
    expected = []
    for a, b in itertools.combinations(series, 2):
        shared_spans = sorted(series[a].keys() & series[b].keys())
        correlation = statistics.correlation(
            *([series[name][span] for span in shared_spans] for name in (a, b))
        )
        if len(shared_spans) >= 10 and abs(correlation) >= 0.7:
            names = {"name_a": f"a.1.{a}", "name_b": f"a.1.{b}"}
            expected.append(
                {**names, "spans": len(shared_spans), "correlation": correlation}
            )
    pairs_df = gauges.gauge_correlations(
        gauges.gauge_readings(create_df(spark, "observations", rows)), series_per_tile=3
    )
    assert len(expected) > 10
    assert_same_rows(pairs_df.drop("app_id", "executor_id"), expected)
