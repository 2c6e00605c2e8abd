"""Small synthetic versions of all tables, covering the edge cases their data contracts allow.

The data includes duplicates, ties, nulls, boundary values for every threshold, huge and non-finite numbers, names
that collide or need escaping, and deliberately malformed JSON. Timestamps span a midnight that is also the start
of a decay era, and one process runs into a third day and a fourth era.
"""

import itertools
import json
import math
import random
from pathlib import Path

from tests.support.rows import at, document, snapshot, update, write_table
from tickwire.schemas import KINDS, RATES, STATISTICS

EMITTERS = [
    ("a", "driver"),
    ("a", "1"),
    ("a", "10"),
    ("a", "2"),
    ("b.c", "1"),
    ('q"é', "1"),
    ("e", "1"),
    ("f", "1"),
]
NAMES = [
    *[
        "x",
        "x.y",
        "x.y.z",
        "x.yz",
        "X.y",
        "x.count",
        "x.rate",
        "x.rate.1m.deep",
        "x.percentile",
        "x.min.low",
        "x.new",
    ],
    *[
        "",
        ".",
        ".lead",
        "in..ner.",
        "memUsed_MB",
        "mem-used mb",
        'say."it\\so"',
        "tab\t.line\n",
        "Größe.ДискIO",
        "x!",
    ],
    ".".join(["level"] * 20),
]
DOUBLES = [0.1, -2.5, 1e300, 1e-46, 16777217.0, math.nan, math.inf, -math.inf, None]
JSON_TEXTS = [
    '"ok"',
    '"42"',
    "true",
    "null",
    "[1,\n2]",
    '["cut',
    '"a" b',
    "",
    '"\\u00e9\\n"',
    '[{"a":1}]',
    None,
]
LONGS = [0, 1, -7, 40, 2**53 + 1, None]
URLS = [
    "http://web.test/in?x=1",
    "tcp://relay.test:9",
    "https://web.test:8443",
    "relay.test:9",
    None,
]


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for index, (app, executor) in enumerate(EMITTERS):
        max_task_time = 10 ** (index + 5)
        for _ in range(700 if index == 0 else 180):
            seconds = rng.choice(
                [
                    rng.randrange(-100, 60, 5),
                    round(rng.uniform(-100, 60), 6),
                    95,
                    125,
                    260,
                ]
            )
            kind, metric, value = rng.choice(
                [
                    (
                        "gauge",
                        "jvm.heap.usage",
                        rng.choice([0.2, 0.8, 0.85, 0.9, 0.95, 0.99, math.nan]),
                    ),
                    (
                        "gauge",
                        "jvm.heap.usage",
                        0.3 if seconds < -30 else 0.92 + rng.random() / 50,
                    ),
                    (
                        "gauge",
                        "jvm.heap.usedBytes",
                        rng.choice([100, 200, 2**55, None]),
                    ),
                    ("gauge", "jvm.GC-Pauses.totalMillis", int(seconds * 30) + 5_000),
                    ("gauge", "falling", 2**52 - int(seconds)),
                    ("counter", "executor.rowsScanned", rng.choice(LONGS)),
                    (
                        "meter",
                        "ShuffleIO.bytesFetched",
                        rng.choice([0, 3, 1_000, -2, None]),
                    ),
                    (
                        "timer",
                        "executor.taskRunTime",
                        rng.choice([0, -1, None, rng.randrange(max_task_time)]),
                    ),
                    ("histogram", "close", 2**62 + rng.randrange(9)),
                    ("histogram", "constant", -(2**63)),
                    (
                        rng.choice([*KINDS, "Gauge", ""]),
                        rng.choice(NAMES),
                        rng.choice(LONGS),
                    ),
                ]
            )
            delay = rng.choice(
                [
                    0,
                    0,
                    0,
                    0.5,
                    5,
                    -3,
                    60,
                    60.000001,
                    4_000,
                    -200 if seconds == 260 else 1,
                ]
            )
            row = update(
                kind, metric, seconds, value, app=app, executor=executor, delay=delay
            )
            if kind == "gauge" and metric in NAMES:
                row.update(
                    double_value=rng.choice(DOUBLES), json_value=rng.choice(JSON_TEXTS)
                )
            if rng.random() < 0.06:
                corruptions = [
                    {"app_id": None},
                    {"executor_id": None},
                    {"name": metric},
                    {"app_id": None, "name": "up"},
                ]
                row.update(rng.choice(corruptions))
            rows.append(row | {"seq": len(rows) * 7_919 % 10_007})
    for kind, (hours, value) in itertools.product(
        KINDS, [(-0.1, 10), (3, 30), (10.1, 5), (24.1, 70)]
    ):
        row = update(kind, f"old.{kind}", hours * 3_600, value, app="long-lived")
        rows.append(row | {"seq": len(rows) * 7_919 % 10_007})
    return _add_duplicates(rows, rng)


def _snapshots(rng: random.Random) -> list[dict]:
    rows = [
        snapshot("summary", "x", 1, seconds=500),
        snapshot("gauge", "x", math.nan, seconds=505),
    ]
    for app, executor in EMITTERS:
        for seconds in (-10.001, -5, 2.5, 10.001, 22.501, 3 * 86_400):
            series_keys = {
                (rng.choice([*KINDS, "TIMER"]), rng.choice(NAMES))
                for _ in range(rng.randrange(1, 16))
            }
            for kind, metric in sorted(series_keys | {("timer", "pooled")}):
                stats = {
                    name: rng.choice([rng.random() * 1e9] * 9 + [math.nan, None])
                    for name in STATISTICS + RATES
                }
                if rng.random() < 0.15:
                    stats = dict.fromkeys(stats)
                readings = {
                    "long_value": rng.choice([None, None, *LONGS[-2:]]),
                    "double_value": rng.choice([None] * 8 + DOUBLES),
                    "json_value": rng.choice(JSON_TEXTS),
                }
                row = snapshot(
                    kind, metric, seconds=seconds, app=app, executor=executor
                )
                row |= stats | readings | {"count": rng.choice(LONGS)}
                rows.append(row | {"name": metric} if rng.random() < 0.1 else row)
    return _add_duplicates(rows, rng)


def _generate_tree(rng: random.Random, depth: int = 0) -> dict:
    leaves = [
        1,
        1.0,
        2.5,
        0.0,
        -0.0,
        "1",
        "é\u2028🚀",
        True,
        None,
        [1, "a"],
        [1.0, "a"],
        [],
        {},
    ]
    keys = rng.sample(["a", "A", "", "ü", 'q"'], rng.randrange(4))
    return {
        key: (
            _generate_tree(rng, depth + 1)
            if depth < 3 and rng.random() < 0.4
            else rng.choice(leaves)
        )
        for key in keys
    }


def _generate_outbox(rng: random.Random) -> list[dict]:
    rows = []
    for report_id in range(90):
        app, executor = rng.choice(EMITTERS)
        seconds = rng.choice([-4_000, -5, 0, 5, 10, 20, 9_000])
        key = {"app_id": app, "executor_id": executor, "report_ts": at(seconds)}
        rows.append(
            {
                "report_id": report_id,
                **key,
                "json": document(_generate_tree(rng), app=app, executor=executor),
            }
        )
    return _add_duplicates(rows, rng)


def _generate_send_attempts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "attempt_id": attempt_id,
            "report_id": rng.randrange(60, 100),
            "url": rng.choice(URLS[:3]),
            "attempted_at": at(rng.choice([-1, 0, 3_599, 3_600])),
            "elapsed_ms": rng.choice([None, 0, 15, 2**31 - 1]),
            "status": rng.choice([None, 199, 200, 299, 300]),
            "error": rng.choice([None, None, "reset", ""]),
        }
        for attempt_id in range(80)
    ]
    return _add_duplicates(rows, rng)


def _generate_received_lines(rng: random.Random) -> list[dict]:
    valid_doc = document({"a": 1})
    histogram = {"count": 2, "mean": 0.5, "percentile": {"95th": 1}}
    meter = {"min": 3, "rate": {"1m": 0, "5m": "1"}}
    dates = [
        *[
            "2025-12-28T00:00:05.000+0000",
            "2024-12-28T05:30:05.000+0530",
            "2028-02-29T00:00:00.000-0800",
        ],
        *[
            "2024-02-30T00:00:00.000+0000",
            "2024-12-28T24:00:00.000+0000",
            "2024-12-28T00:00:60.000+0000",
        ],
        *[
            "2024-12-28T00:00:05.000Z",
            "2024-12-28T00:00:05.000+0000\n",
            "2024-12-28T00:00:05.000+0099",
            5,
            None,
        ],
    ]
    bodies = [
        *[None, "", " ", "ping", "[1]", '"text"', "null"],
        *[
            valid_doc[:-9],
            valid_doc + " x",
            valid_doc + valid_doc,
            valid_doc + ",1",
            f" {valid_doc}\r\n",
        ],
        *[
            valid_doc.replace('"a": 1', text)
            for text in (
                '"a": 1, "a": 2',
                '"a": NaN',
                '"a": 1e999',
                '"\\u0061.b": 1, "a_b": 2',
            )
        ],
        *[document(tree) for tree in ([], None, "{}", {"a": 10**40})],
        *[document({}, date=date) for date in dates],
        *[
            document({}, executor=1),
            document({}, app=None),
            document({}, hostName=7),
            document({}, application="a"),
        ],
        valid_doc.replace('"date"', '"Date"'),
        json.dumps(json.loads(document({}, app="ü"))),
        *[
            document(
                _generate_tree(rng),
                app=rng.choice("ab"),
                date=f"2024-12-28T00:00:0{rng.randrange(6)}.000+0000",
            )
            for _ in range(40)
        ],
        document(
            {
                "x": {"rate": histogram},
                "": meter | {"inner": histogram | meter},
                "max": {"count": 1},
                **meter,
            }
        ),
    ]
    return [
        {
            "line_id": line_id,
            "received_at": at(rng.randrange(100)),
            "transport": "tcp",
            "body": body,
        }
        for line_id, body in enumerate(bodies)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    registrations = [*EMITTERS[:-1], *EMITTERS[:3]]
    periods = [
        (" 20 ", "SECONDS"),
        ("1", " Minutes"),
        ("7", None),
        ("0", "hours"),
        ("2.5", "days"),
    ]
    outages = [(0, -5, 5), (0, 0, 2), (0, 20, 20), (1, 10, None)]
    tables = {
        "observations": _generate_observations(rng),
        "snapshots": _snapshots(rng),
        "outbox": _generate_outbox(rng),
        "send_attempts": _generate_send_attempts(rng),
        "received_lines": _generate_received_lines(rng),
        "emitters": [
            {
                "registration_id": index,
                "app_id": app,
                "executor_id": executor,
                "app_name": ['ночь "}', None, "job"][index % 3],
                "host": ["h1", "h2", "h1", "H1", None][index % 5],
                "registered_at": at(-index),
            }
            for index, (app, executor) in enumerate(registrations)
        ],
        "sink_settings": [
            {"app_id": app, "url": url, "poll_period": period, "poll_unit": unit}
            for app, url, (period, unit) in zip(
                ["a", "b.c", 'q"é', "e", "unused"], URLS, periods
            )
        ],
        "outages": [
            {
                "outage_id": index,
                "url": URLS[url],
                "starts_at": at(start),
                "ends_at": end and at(end),
            }
            for index, (url, start, end) in enumerate(outages)
        ],
        "executor_exits": [
            dict(
                exit_id=index,
                app_id=app,
                executor_id=executor,
                ended_at=at(index * 86_400),
                failed=failed,
            )
            for index, ((app, executor), failed) in enumerate(
                zip(EMITTERS, [True, False, None, True, False])
            )
        ],
    }
    for table, rows in tables.items():
        write_table(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)
