"""A small synthetic fleet dataset covering the edge cases that the jobs must handle.

Timestamps fall on and near hour, day and gap boundaries. IDs look alike or break naive quoting. Values are
missing, infinite, duplicated or constant. The lake files contain deliberately malformed lines.
"""

import datetime as dt
import json
import math
import random

from tests.tables import (
    at,
    feature_row,
    file_row,
    log_row,
    machine_row,
    order_row,
    vibration_row,
)

REGULAR_IDS = ["M1", "M2", "M3", "M4", "M5", "Ｍ6", "𝐌7"]
EDGE_CASE_IDS = ["m1", "M1 ", " m2", "", "ß", 'a,"b"\\', "two\nlines", "GHOST", None]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
EDGE_CASE_TIMESTAMPS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 500000, dt.UTC),
    dt.datetime(2000, 1, 1, tzinfo=dt.UTC),
    dt.datetime(2026, 2, 24, 21, 30, tzinfo=dt.UTC),
    dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.UTC),
    dt.datetime(2026, 3, 8, 5, 30, tzinfo=dt.UTC),
]
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "junk",
    "2026-03-01",
    "2026-02-30T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-03-01T10:00:60Z",
    "2026-03-01t10:00:00z",
    "2026-03-01 10:00:00Z",
    "2026-03-01T10:00:00",
    "2026-03-01T10:00:00.Z",
    "2026-03-01T10:00:00+0800",
    " 2026-03-01T10:00:00Z",
    "2026-03-01T10:00:00Z\n",
]

_HOURS = [*range(-48, -40), *range(-26, -20), *range(14, 34), *range(44, 52)]
_STEP_SECONDS = [
    0,
    1e-6,
    0.25,
    10,
    10,
    10,
    10,
    60,
    60,
    60,
    100,
    100.000001,
    300,
    600,
    600.000001,
    900,
]
_ZONES = [
    dt.UTC,
    dt.timezone(dt.timedelta(hours=5, minutes=30)),
    dt.timezone(dt.timedelta(hours=-3)),
]

_JSON_KEY_FIELDS = '"timestamp": "2026-03-02T01:30:00.5+01:00", "equipment_id": "M1"'
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "null",
    "17",
    "{}",
    "## no link ##",
    f"[{{{_JSON_KEY_FIELDS}}}]",
    f"{{{_JSON_KEY_FIELDS}}} trailing",
    f"{{{_JSON_KEY_FIELDS}}}{{{_JSON_KEY_FIELDS}}}",
    f"{{{_JSON_KEY_FIELDS}}},{{{_JSON_KEY_FIELDS}}}",
    f"{{{_JSON_KEY_FIELDS}}}]}}",
    f'{{{_JSON_KEY_FIELDS}}}],"x":[1',
    f'{{{_JSON_KEY_FIELDS}}}],"closed":true}} junk',
    f'{{{_JSON_KEY_FIELDS}}}],"objects":[{{{_JSON_KEY_FIELDS}}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": {{"rpm": 18',
    f"  {{{_JSON_KEY_FIELDS}}}  ",
    f'{{{_JSON_KEY_FIELDS}, "metrics": null, "metadata": null, "unparsed": "x"}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": 5}}',
    f'{{{_JSON_KEY_FIELDS}, "metadata": ["v1"]}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": {{"engine_temp_c": NaN, "rpm": 1800, "deep": {{"er": 1}}}}}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": {{"engine_temp_c": "NaN"}}}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": {{"rpm": "1800"}}}}',
    f'{{{_JSON_KEY_FIELDS}, "metrics": {{"rpm": true}}}}',
    f'{{{_JSON_KEY_FIELDS}, "say \\"hi\\"": "{{\\"a\\": 1}}", "x": 1, "x": [2], "metrics.rpm": 1, "metrics": {{"rpm": 2}}}}',
    '{"timestamp": "2026-03-02T00:00:00Z", "equipment_id": 42, "metadata": {"firmware": 2.5, "protocol": false}}',
    '{"timestamp": "2026-03-02T00:00:00Z", "equipment_id": null}',
    '{"timestamp": 1772409600, "equipment_id": "M1"}',
    "{'timestamp': '2026-03-02T00:00:00Z', 'equipment_id': 'M1'}",
]
EDGE_CASE_CSV_LINES = [
    "",
    "timestamp,equipment_id,vibration_hz",
    ",,",
    "junk,M1,50",
    "2026-03-02T00:00:00Z,M1",
    "2026-03-02T00:00:01Z,M1,",
    "2026-03-02T00:00:02Z,M1,50,5",
    "2026-03-02T00:00:03Z,M1,50,",
    "2026-03-02T00:00:04Z,M1,ERR",
    "2026-03-02T00:00:05Z,M1,NaN",
    "2026-03-02T00:00:06Z,M1,5f",
    "2026-03-02T00:00:07Z,,50",
    '2026-03-02T00:00:08Z,"",50',
    "2026-03-02T00:00:09.75-03:00, m1 ,-5e1",
    '2026-03-02T00:00:11Z,M1,"50',
    '2026-03-02T00:00:12Z,"M1"x,50',
    '"2026-03-02T00:00:10Z","a,""b""","50.5"',
]


def _generate_value(rng: random.Random, baseline: float, spread: float) -> float | None:
    sample = rng.random()
    if sample < 0.06:
        return rng.choice(EDGE_CASE_VALUES)
    return round(
        (
            baseline * rng.uniform(2, 4)
            if sample < 0.1
            else baseline + rng.uniform(-spread, spread)
        ),
        2,
    )


def _generate_timestamps(rng: random.Random, hour: int, step_seconds: list[float]):
    ts = at(hour, rng.choice([0, 0, 7]))
    while ts < at(hour + 1):
        yield ts
        ts += dt.timedelta(seconds=rng.choice(step_seconds))


def _generate_feeds(rng: random.Random) -> tuple[list[dict], list[dict]]:
    log, vibration = [], []
    for machine in [*REGULAR_IDS, "STEADY", *EDGE_CASE_IDS]:
        for hour in rng.sample(_HOURS, 3 if machine in EDGE_CASE_IDS else 36):
            arrival_times = [at(hour + 1, 60)] * 6 + [
                at(hour + 3),
                at(hour + 3, 1e-6),
                at(hour + 30),
                at(hour - 8),
            ]
            temp_offset = 60 if hour in (15, 16, 30) else 8 if hour in (23, 24) else 0
            for ts in (
                _generate_timestamps(rng, hour, _STEP_SECONDS)
                if rng.random() < 0.9
                else ()
            ):
                values = [
                    _generate_value(rng, 85 + temp_offset, 5),
                    _generate_value(rng, 3000, 200),
                    _generate_value(rng, 1800, 50),
                ]
                row = log_row(
                    machine,
                    ts,
                    *([83.1] * 3 if machine == "STEADY" else values),
                    rng.choice(arrival_times),
                )
                firmware = rng.choice(
                    [f"v{hour // 20}"] * 30 + [None, "ｖ", "𝐯", ' "v" ']
                )
                log.append(
                    row
                    | {
                        "timestamp": ts.astimezone(rng.choice(_ZONES)).isoformat(),
                        "firmware": firmware,
                    }
                )
            for ts in (
                _generate_timestamps(rng, hour, _STEP_SECONDS[: rng.choice([12, 16])])
                if rng.random() < 0.9
                else ()
            ):
                hz = (
                    47.3
                    if machine == "STEADY"
                    else _generate_value(
                        rng, 68 if machine == "M2" and hour > 24 else 50, 10
                    )
                )
                vibration.append(
                    vibration_row(machine, ts, hz, rng.choice(arrival_times))
                )
    log += [
        log_row("M1", ts, 91.5, 3000.0, 1800.0, at(2))
        for ts in [*EDGE_CASE_TIMESTAMPS, *INVALID_TIMESTAMP_STRINGS]
    ]
    vibration += [
        vibration_row("M1", ts, 51.5, at(2)) for ts in [*EDGE_CASE_TIMESTAMPS, None]
    ]
    log.append(log_row("NO-VALUES", at(20)))
    vibration.append(vibration_row("ONE-ZERO", at(20), 0.0))
    for rows in (log, vibration):
        rows += rng.sample(rows, 200)
        rng.shuffle(rows)
    return log, vibration


def _generate_files(rng: random.Random) -> list[dict]:
    files = []
    for machine in REGULAR_IDS[:2]:
        for hour in range(20, 30):
            timestamps = [
                ts.isoformat() for ts in _generate_timestamps(rng, hour, [600, 900])
            ]
            records = [
                {
                    "timestamp": ts,
                    "equipment_id": machine,
                    "metrics": {"engine_temp_c": _generate_value(rng, 85, 5)},
                }
                for ts in timestamps
            ]
            csv_lines = [
                f"{ts},{machine},{rng.uniform(40, 60):.2f}" for ts in timestamps
            ]
            files.append(
                (
                    f"{machine}_log_{hour % 24}.json",
                    "\n".join(map(json.dumps, records)),
                    hour // 24,
                )
            )
            files.append(
                (
                    f"{machine}_vibration_{hour % 24}.csv",
                    "\r\n".join([EDGE_CASE_CSV_LINES[1], *csv_lines]),
                    hour // 24,
                )
            )
    files += [
        ("odd.json", "\r\n".join(EDGE_CASE_JSON_LINES) + "\r\n", 1),
        ("../_odd [1].csv", "\n".join(EDGE_CASE_CSV_LINES), 2),
        (files[0][0], "", 0),
        (files[1][0], files[3][1], 0),
        (files[4][0], files[4][1], 1),
        ("stray.json.tmp", files[0][1], 0),
        ("STRAY.CSV", files[1][1], 0),
    ]
    return [
        file_row(file_id, name, content, day, arrived_at=at(rng.randrange(72)))
        for file_id, (name, content, day) in enumerate(files)
    ]


def _generate_feature_rows(
    rng: random.Random, hours: range, **extra_fields
) -> list[dict]:
    values = [None, math.nan, 80.0, 80.0, 81.5]
    return [
        feature_row(
            machine,
            hour,
            rng.choice(values),
            is_temp_anomaly=rng.choice([None, True, True]),
            **extra_fields,
        )
        for machine in ["M1", "m1", "M2"]
        for hour in rng.sample(hours, len(hours) // 2)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    run_dates = [dt.date(2026, 3, day) for day in range(2, 8)]
    rows = [
        row
        for run_date in run_dates
        for row in _generate_feature_rows(rng, range(16, 32), run_date=run_date)
    ]
    return [
        *rows,
        *[feature_row("M3", 0, math.nan, run_date=run_dates[1])] * 2,
        *[feature_row("M1", 40, temp, run_date=run_dates[2]) for temp in (None, 80.0)],
        feature_row("M1", 40, 70.0, run_date=run_dates[0]),
        feature_row("M1", 40, 71.0, run_date=run_dates[0]) | {"window_end": at(42)},
        feature_row(None, 20, 80.0, run_date=run_dates[4]),
    ]


def _generate_orders(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        start = at(
            rng.choice([*_HOURS, -100, 71, 80]),
            rng.choice([0, 0, 1e-6, 1800, rng.randrange(3600)]),
        )
        end = start + dt.timedelta(hours=rng.choice([-1, 0, 0.5, 1, 2, 2, 30]))
        order_type = rng.choice(["breakdown"] * 4 + ["service", "Breakdown", None])
        timestamps = [ts if rng.random() < 0.95 else None for ts in (start, end)]
        rows.append(
            (
                rng.choice([*REGULAR_IDS, "m1", None]),
                *timestamps,
                order_type,
                rng.choice(["cooling", "bearing", None]),
            )
        )
    return [order_row(order_id, *row) for order_id, row in enumerate(rows + rows[:10])]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    log, vibration = _generate_feeds(rng)
    extra_machines = [
        ("STEADY", "crusher", 2),
        ("SILENT", "Drill", 2),
        ("m2", None, None),
        ("", None, 1),
    ]
    extra_machines.append(("SS", "drill", None))
    return {
        "sensor_log": log,
        "vibration_feed": vibration,
        "lake_files": _generate_files(rng),
        "feature_target": _generate_feature_rows(rng, range(-50, 26)),
        "curated_snapshots": _generate_snapshots(rng),
        "equipment": [machine_row(machine) for machine in REGULAR_IDS]
        + [machine_row(*fields) for fields in extra_machines],
        "maintenance_orders": _generate_orders(rng),
    }
