"""Brute-force reference implementations for validating Spark job logic that SQL cannot express."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from tests.support.compare import collect_rows, run_sql
from tests.support.rows import from_micros, to_micros
from tickwire.definitions import expand_sql
from tickwire.schemas import (
    EMITTER_KEY,
    QUANTILES,
    REPORT_KEY_COLUMNS,
    SERIES_KEY,
    SNAPSHOT_COLUMNS,
    VALUE_COLUMNS,
)


def group_rows(
    rows: Iterable[dict], key: list[str] | Callable[[dict], tuple]
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else tuple(row[name] for name in key)].append(
            row
        )
    return groups


def deduplicate(rows: Iterable[dict], key: str = "seq") -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def _statistics(updates: list[dict]) -> dict:
    latest_sec = to_micros(updates[-1]["ts"]) // 10**6
    samples = sorted(
        (
            row["long_value"],
            math.exp(-0.015 * (latest_sec - to_micros(row["ts"]) // 10**6)),
        )
        for row in updates
    )
    total_weight = sum(Fraction(weight) for _, weight in samples)
    mean = sum(value * Fraction(weight) for value, weight in samples) / total_weight
    variance = (
        math.fsum(float(value - mean) ** 2 * weight for value, weight in samples)
        / total_weight
    )
    stats = {
        "min": samples[0][0],
        "max": samples[-1][0],
        "mean": mean,
        "stddev": math.sqrt(variance),
    }
    cum_weight = 0.0
    for value, weight in samples:
        stats |= {
            name: value
            for name, permille in QUANTILES.items()
            if cum_weight <= (permille / 1000 + 1e-9) * total_weight
        }
        cum_weight += weight
    return {name: float(value) for name, value in stats.items()}


def _rates(events: list[tuple[int, int]], tick: int) -> dict:
    start = events[0][0]
    buckets = defaultdict(int)
    for time, count in events:
        buckets[(time - start) // 5_000_000] += count
    rates = {"mean_rate": sum(buckets.values()) / ((tick - start) / 1e6)}
    for minutes in (1, 5, 15):
        decay, rate = math.exp(-5 / 60 / minutes), 0.0
        for bucket in range((tick - start) // 5_000_000):
            rate = (
                decay * rate + (1 - decay) * buckets.get(bucket, 0) / 5
                if bucket
                else buckets[0] / 5
            )
        rates[f"m{minutes}_rate"] = rate
    return rates


def series_state(updates: list[dict], tick: int) -> dict:
    """Compute a series snapshot from all of its updates before `tick` (epoch microseconds)."""
    updates = sorted(updates, key=lambda row: (row["ts"], row["seq"]))
    kind = updates[0]["kind"]
    key = {name: updates[0][name] for name in SERIES_KEY} | {
        "report_ts": from_micros(tick)
    }
    state = dict.fromkeys(SNAPSHOT_COLUMNS) | key
    if kind == "gauge":
        return state | {name: updates[-1][name] for name in VALUE_COLUMNS}
    events = [
        (to_micros(row["ts"]), row["long_value"] if kind in ("counter", "meter") else 1)
        for row in updates
    ]
    state["count"] = sum(count for _, count in events)
    if kind in ("histogram", "timer"):
        state |= _statistics(updates)
    if kind in ("meter", "timer"):
        state |= _rates(events, tick)
    return state


def periodic_states(updates: list[dict], period: int = 5) -> list[dict]:
    states, step = [], period * 10**6
    for rows in group_rows(deduplicate(updates), EMITTER_KEY).values():
        ticks = [to_micros(row["ts"]) // step + 1 for row in rows]
        for tick in range(min(ticks) * step, max(ticks) * step + 1, step):
            updates_by_series = group_rows(
                (row for row in rows if to_micros(row["ts"]) < tick), SERIES_KEY
            )
            states += [
                series_state(series, tick) for series in updates_by_series.values()
            ]
    return states


def documents(data_dir: str, snapshots: str | None = None) -> dict[tuple, dict]:
    """Build each report's parsed document from the snapshots table, or the SQL definition named by `snapshots`."""
    snapshots_cte = (
        ""
        if snapshots is None
        else (
            f"WITH snapshots AS (SELECT * REPLACE (report_ts AT TIME ZONE 'UTC' AS report_ts) FROM {{{{{snapshots}}}}}) "
        )
    )
    envelopes, leaves = (
        collect_rows(run_sql(expand_sql(snapshots_cte + statement), data_dir))
        for statement in (
            "FROM {{report_envelope}}",
            "FROM {{judged_leaves}} WHERE fate = 'kept'",
        )
    )
    reports = {
        key: json.loads(rows[0]["json"])
        for key, rows in group_rows(envelopes, REPORT_KEY_COLUMNS).items()
    }
    for leaf in leaves:
        *parents, key = leaf["path"].split(".")
        node = reports[tuple(leaf[name] for name in REPORT_KEY_COLUMNS)]["metrics"]
        for parent in parents:
            node = node.setdefault(parent, {})
        number = (
            leaf["double_value"] if leaf["long_value"] is None else leaf["long_value"]
        )
        node[key] = json.loads(leaf["json_value"]) if number is None else number
    return reports


def parse_strict_json(text: str | None):
    """Parse JSON text, returning None if it is invalid or has duplicate keys."""

    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except (AssertionError, TypeError, ValueError):
        return None


def parse_metrics(text: str | None) -> dict | None:
    parsed = parse_strict_json(text)
    return (
        parsed["metrics"]
        if isinstance(parsed, dict) and isinstance(parsed.get("metrics"), dict)
        else None
    )


def walk(
    tree: dict, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], object]]:
    """Yield the key path and value of every node in a tree, including nested objects."""
    for key, value in tree.items():
        keys = (*parents, key.replace(".", "_"))
        yield keys, value
        if isinstance(value, dict):
            yield from walk(value, keys)


def flatten_tree(tree: dict) -> dict[str, object]:
    return {
        ".".join(keys): value
        for keys, value in walk(tree)
        if not isinstance(value, dict)
    }


def json_type(value) -> str:
    names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return names.get(type(value), "number")


def as_number(value) -> float | None:
    return float(value) if json_type(value) == "number" else None


def _parse_timestamp(date, received_at: datetime) -> datetime | None:
    if not isinstance(date, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}[+-]\d{4}", date
    ):
        return None
    try:
        parsed_ts = datetime.strptime(date, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    if parsed_ts > received_at + timedelta(days=180):
        parsed_ts = parsed_ts.replace(
            year=parsed_ts.year - 1,
            day=min(parsed_ts.day, 28 if parsed_ts.month == 2 else 31),
        )
    return parsed_ts.astimezone(UTC)


def parse_received_line(line: dict) -> dict:
    """Parse the envelope of a received line, setting `status` to "valid" or the rejection reason."""

    def get_string(*keys: str) -> str | None:
        node = body
        for key in keys:
            node = node.get(key) if isinstance(node, dict) else None
        return node if isinstance(node, str) else None

    body = parse_strict_json(line["body"])
    envelope = {
        "app_id": get_string("application", "id"),
        "executor_id": get_string("executor", "id"),
        "report_ts": _parse_timestamp(get_string("date"), line["received_at"]),
        "app_name": get_string("application", "name"),
        "host": get_string("hostName"),
    }
    error_checks = {
        "not_json": not isinstance(body, dict),
        "no_identity": None in (envelope["app_id"], envelope["executor_id"]),
        "bad_date": envelope["report_ts"] is None,
        "no_metrics": parse_metrics(line["body"]) is None,
    }
    status = next((name for name, failed in error_checks.items() if failed), "valid")
    return {"line_id": line["line_id"], "status": status} | (
        envelope if status == "valid" else dict.fromkeys(envelope)
    )


def segment_phases(
    values: list[float], min_size: int = 10, min_shift: float = 0.1
) -> list[list[float]]:
    """Split values into phases by binary segmentation, evaluating every split point from scratch."""
    shifts = {
        split: math.fsum(values[:split]) / split
        - math.fsum(values[split:]) / (len(values) - split)
        for split in range(min_size, len(values) - min_size + 1)
    }
    gains = {
        split: split * (len(values) - split) / len(values) * shift**2
        for split, shift in shifts.items()
    }
    max_gain = max(gains.values(), default=0)
    best = next(
        (split for split, gain in gains.items() if gain >= max_gain * (1 - 1e-9)), None
    )
    if best is None or abs(shifts[best]) <= min_shift:
        return [values]
    return segment_phases(values[:best], min_size, min_shift) + segment_phases(
        values[best:], min_size, min_shift
    )
