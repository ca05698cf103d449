"""Fuzz tests comparing the line parsers with Python's standard library on randomly corrupted synthetic records."""

import csv
import datetime as dt
import json
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sensorframe.measures import LOG, LOG_MEASURES, VIBRATION
from sensorframe.plans.lake.audit import count_json_fields
from sensorframe.sources.lines import select_valid_readings, parse_lines
from tests.compare import collect_sorted_rows
from tests.tables import create_dataframe

JSON_LINE = (
    '{"timestamp": "2026-03-01T07:05:00Z", "equipment_id": "Ö-1", "metadata": {"firmware": "v1", "protocol": null}, '
    '"metrics": {"engine_temp_c": 85.5, "hydraulic_psi": NaN, "rpm": 1800}, "tags": [1, {"a": true}]}'
)
CSV_LINE = "2026-03-01T07:05:10.5+01:30,Ö-1,50.25"
QUOTED_CSV_LINE = '"2026-03-01T07:05:10Z","Ö,""1""","50.25"'


def generate_corrupted_lines(line: str, alphabet: str, count: int) -> list[str]:
    """Return copies of the line, each with up to two random deletions, replacements or insertions."""
    rng, lines = random.Random(0), []
    for _ in range(count):
        text = line
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *alphabet])
                + text[start + rng.choice([0, 0, 1, 1, 4, 30, 999]) :]
            )
        lines.append(text)
    return lines


def parse_timestamp(text: str) -> dt.datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
    ):
        raise ValueError(text)
    return dt.datetime.fromisoformat(text)


def measure(value) -> float | None:
    if isinstance(value, bool):
        raise TypeError(value)
    return value if value is not None and math.isfinite(value) else None


def read_json(line: str) -> tuple:
    record = json.loads(line)
    _, metrics = (
        {**({} if record.get(name) is None else record[name])}
        for name in ("metadata", "metrics")
    )
    values = [measure(metrics.get(log_measure.field)) for log_measure in LOG_MEASURES]
    return parse_timestamp(record["timestamp"]), str(record["equipment_id"]), *values


def read_csv(line: str) -> tuple:
    [[timestamp, machine, value]] = csv.reader([line], strict=True)
    if not machine:
        raise ValueError(line)
    return parse_timestamp(timestamp), machine, measure(float(value)) if value else None


def parse_with_reference(lines: list[str], parser) -> list[tuple]:
    rows = []
    for line_number, line in enumerate(lines):
        try:
            rows.append((line_number, *parser(line)))
        except (csv.Error, KeyError, TypeError, ValueError):
            continue
    assert 0 < len(rows) < len(lines)
    return rows


def parse_valid_readings(spark, lines: list[str], feed: str):
    return select_valid_readings(
        parse_lines(
            create_dataframe(spark, "number int, line string", enumerate(lines)), feed
        ),
        feed,
        "number",
    )


def test_corrupted_json_parsing_matches_reference(spark):
    lines = generate_corrupted_lines(JSON_LINE, "\"'\\{}[]:, \t.-e01x", 20_000)
    assert collect_sorted_rows(
        parse_valid_readings(spark, lines, LOG).drop("firmware", "protocol")
    ) == parse_with_reference(lines, read_json)


def test_corrupted_csv_parsing_matches_reference(spark):
    lines = generate_corrupted_lines(CSV_LINE, "\\#:, .-+efZ01", 20_000)
    assert collect_sorted_rows(
        parse_valid_readings(spark, lines, VIBRATION)
    ) == parse_with_reference(lines, read_csv)


def test_corrupted_quoted_csv_parsing_matches_reference(spark):
    lines = generate_corrupted_lines(QUOTED_CSV_LINE, '""",\\ .01', 20_000)
    assert collect_sorted_rows(
        parse_valid_readings(spark, lines, VIBRATION)
    ) == parse_with_reference(lines, read_csv)


def test_rejects_json_with_trailing_text_or_unsupported_infinity_literals(spark):
    lines = [
        JSON_LINE + suffix
        for suffix in (
            "",
            '],"x":[1',
            '],"closed":true} junk',
            f'],"objects":[{JSON_LINE}',
        )
    ]
    lines += [
        JSON_LINE.replace("1800", literal)
        for literal in ("+INF", "-INF", "+Infinity", "-Infinity")
    ]
    lines += [JSON_LINE.replace("true", "+INF"), JSON_LINE.replace("v1", r"\"+INF")]
    assert collect_sorted_rows(
        parse_valid_readings(spark, lines, LOG).drop("firmware", "protocol")
    ) == parse_with_reference(lines, read_json)


def test_corrupted_json_field_counts_match_reference(spark):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }

    def extract_field_types(line: str) -> set[tuple]:
        fields = list({**json.loads(line)}.items())
        fields += [
            (f"{key}.{name}", value[name])
            for key, value in fields
            if isinstance(value, dict)
            for name in value
        ]
        return {(path, json_types.get(type(value), "number")) for path, value in fields}

    lines = generate_corrupted_lines(JSON_LINE, "\"'\\{}[]:, \t.-e01x", 5_000)
    expected = Counter(
        field
        for _, *fields in parse_with_reference(lines, extract_field_types)
        for field in fields
    )
    counts_df = count_json_fields(
        create_dataframe(spark, "line string", zip(lines)).withColumn(
            "folder_date", F.lit(0)
        )
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            counts_df, "field_path", "json_type", "line_count"
        )
    } == expected
