"""Multivariate anomaly detection on per-process metrics.

1. Each process's lifetime is split into tumbling windows. Every numeric series updated in a window is one of its
   *signals*.
2. A signal's baseline is the process's own median, shrunk towards the median across its application's processes. The
   shorter its history, the more weight the peers get. A steadily increasing gauge is compared with its linear trend.
3. Deviations from the baseline are standardised by their typical size across the fleet. Each of the most frequent
   signals is paired with the more frequent signal it correlates with most, and scored on its residual given that one.
   This detects broken correlations even when each signal looks normal alone. Rarer signals are scored independently.
4. A window's score measures how unlikely its sum of squared deviations is, normalised for the number of signals.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    cbrt,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    percentile_approx,
    posexplode,
    regr_slope,
    signum,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tickwire.functions.clock import floor_time, utc_day
from tickwire.functions.names import strip_name_prefix
from tickwire.functions.numbers import finite_or_null
from tickwire.scale.joins import skew_aware_join
from tickwire.scale.sliced import hash_slice, sliced_window, count_agg
from tickwire.schemas import EMITTER_KEY, KINDS
from tickwire.sources.observations import select_distinct_updates, is_update_of
from tickwire.storage.folders import materialize

WINDOW_KEY = [*EMITTER_KEY, "window_start"]

# Weight of the peer baseline, as an equivalent number of windows of a process's own history.
PEER_WINDOWS = 4

# Minimum window count and correlation with time for a gauge to be treated as trending.
TREND_WINDOWS, TREND_CORRELATION = 4, 0.95

# Correlations are learned for at most this many signals, which bounds the model size.
MAX_CORRELATED_SIGNALS = 32

# Standardised deviations are clipped to this magnitude when estimating correlations, so anomalies do not bias them.
CLIP_THRESHOLD = 3.0

# Correlations are shrunk by this fraction and by this pseudo-count of uncorrelated windows. This keeps nearly
# collinear or rarely co-occurring signals from amplifying noise.
RIDGE, UNRELATED_WINDOWS = 0.05, 20

# Converts a mean absolute deviation to the standard deviation of a normal distribution.
_MEAN_ABS_DEV_TO_STDDEV = math.sqrt(math.pi / 2)


def window_signals(observations: DataFrame, window_seconds: int = 20) -> DataFrame:
    """Compute each `signal`'s mean `level` per process and window. Signed log1p makes ratios additive above 1."""
    value = coalesce(col("long_value").cast("double"), finite_or_null("double_value"))
    signal = concat_ws(" ", "kind", strip_name_prefix()).alias("signal")
    level = (signum(value) * log1p(F.abs(value))).alias("level")
    updates = select_distinct_updates(
        observations, is_update_of(*KINDS) & value.isNotNull(), signal, level
    )
    windows = updates.groupBy(
        *EMITTER_KEY, floor_time("ts", window_seconds).alias("window_start"), "signal"
    )
    return windows.agg(avg("level").alias("level"))


def _compute_deviations(signals: DataFrame) -> DataFrame:
    """Compute each signal's standardised deviation from its baseline (`departure`), or 0 if it never deviates."""
    series_key = [*EMITTER_KEY, "signal"]
    epoch_secs = unix_seconds("window_start")
    is_increasing = covar_pop("level", epoch_secs) > TREND_CORRELATION * stddev_pop(
        "level"
    ) * stddev_pop(epoch_secs)
    has_trend = (
        col("signal").startswith("gauge ")
        & (count("*") >= TREND_WINDOWS)
        & is_increasing
    )
    series_stats = signals.groupBy(*series_key).agg(
        when(has_trend, 1.0)
        .otherwise(count("*") / (count("*") + PEER_WINDOWS))
        .alias("trust"),
        when(has_trend, avg("level"))
        .otherwise(percentile_approx("level", 0.5))
        .alias("own"),
        when(has_trend, regr_slope("level", epoch_secs)).otherwise(0.0).alias("slope"),
        avg(epoch_secs).alias("midlife"),
    )
    peer_stats = series_stats.groupBy("app_id", "signal").agg(
        percentile_approx("own", 0.5).alias("peer")
    )
    baseline = expr("peer + trust * (own - peer)") + col("slope") * (
        epoch_secs - col("midlife")
    )
    residuals = skew_aware_join(
        signals,
        skew_aware_join(series_stats, peer_stats, ["app_id", "signal"]),
        series_key,
    )
    residuals = materialize(
        residuals.select(
            *WINDOW_KEY, "signal", (col("level") - baseline).alias("offset")
        )
    )
    scales = residuals.groupBy("signal").agg(
        (avg(F.abs("offset")) * _MEAN_ABS_DEV_TO_STDDEV).alias("scale")
    )
    deviation = expr("IF(scale > 1e-12, offset / scale, 0)").alias("departure")
    return skew_aware_join(residuals, scales, ["signal"]).select(
        *WINDOW_KEY, "signal", deviation
    )


def _build_correlation_tree(deviations: DataFrame) -> DataFrame:
    """Build a tree of the most frequent signals, with a parent (`partner`) and `correlation` for all but the root."""
    counts = deviations.groupBy("signal").count()
    top_signals = broadcast(
        counts.orderBy(desc("count"), "signal").limit(MAX_CORRELATED_SIGNALS)
    )
    clipped = least(
        greatest("departure", lit(-CLIP_THRESHOLD)), lit(CLIP_THRESHOLD)
    ).alias("value")
    windows = (
        deviations.join(top_signals, "signal")
        .groupBy(*WINDOW_KEY)
        .agg(
            sort_array(
                collect_list(struct("count", "signal", clipped)), asc=False
            ).alias("present")
        )
    )
    pairs = windows.select(
        "present", posexplode("present").alias("place", "one")
    ).select("one", explode(F.slice("present", 1, col("place"))).alias("other"))
    cosine = expr(
        "try_divide(sum(one.value * other.value), sqrt(sum(pow(one.value, 2)) * sum(pow(other.value, 2))))"
    )
    shrunk = (
        zeroifnull(cosine) * (1 - RIDGE) * count("*") / (count("*") + UNRELATED_WINDOWS)
    )
    correlations = pairs.groupBy(
        "one.signal", col("other.signal").alias("partner")
    ).agg(shrunk.alias("correlation"))
    strongest = max_by(
        struct("partner", "correlation"),
        struct(F.round(F.abs("correlation"), 6), "partner"),
    )
    return (
        correlations.groupBy("signal")
        .agg(strongest.alias("closest"))
        .select("signal", "closest.*")
    )


def score_windows(signals: DataFrame) -> DataFrame:
    """Return each window's anomaly `score`, number of `signals`, and most anomalous `signal` with its `departure`.

    `departure` is the standardised deviation. The Wilson-Hilferty transformation puts scores on a standard normal scale.
    """
    deviations = materialize(_compute_deviations(materialize(signals)))
    paired = deviations.join(
        broadcast(_build_correlation_tree(deviations)), "signal", "left"
    )
    paired = skew_aware_join(
        paired,
        deviations.toDF(*WINDOW_KEY, "partner", "along"),
        [*WINDOW_KEY, "partner"],
        "left",
    )
    squared_residual = expr(
        "pow(departure - correlation * along, 2) / (1 - pow(correlation, 2))"
    )
    squared_z_score = coalesce(squared_residual, F.pow("departure", 2))
    windows = paired.groupBy(*WINDOW_KEY).agg(
        count("*").alias("signals"),
        avg(squared_z_score).alias("surprise"),
        F.max(struct(F.round(squared_z_score, 6), "signal", "departure")).alias(
            "leading"
        ),
    )
    variance = 2 / (9 * col("signals"))
    return windows.select(
        *WINDOW_KEY,
        F.round((cbrt("surprise") - 1 + variance) / sqrt(variance), 3).alias("score"),
        "signals",
        "leading.signal",
        F.round("leading.departure", 6).alias("departure"),
    )


def rank_anomalies(scores: DataFrame) -> DataFrame:
    """Add each window's rank (`place`) within its UTC `day`, by descending score. Ties are broken by hash.

    Each day is sliced by score and then by hash, so no single task processes a whole day or a heavily skewed score.
    """
    daily_scores = scores.withColumn("day", utc_day("window_start"))
    tiebreaker = xxhash64(*WINDOW_KEY)
    slice_by = struct(
        (0.0 - col("score")).alias("score"), hash_slice(tiebreaker).alias("lot")
    )
    ranked = sliced_window(
        materialize(daily_scores),
        ["day"],
        slice_by,
        [tiebreaker, *WINDOW_KEY],
        preceding={"ahead": count_agg()},
    )
    return ranked.select("day", (col("ahead") + 1).alias("place"), *scores.columns)
