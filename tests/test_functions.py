import csv
import io
import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linegauge.functions import calendar, timestamps
from linegauge.functions.csv_text import field_value, split_record
from linegauge.functions.measures import exact_ratio
from tests.support import create_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_time_requires_exact_format_and_valid_date(spark):
    cases = {
        "2024-02-29T06:07:08": datetime(2024, 2, 29, 6, 7, 8),
        "01/02/2024 23:59:59": datetime(2024, 2, 1, 23, 59, 59),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2023-02-29T06:07:08": None,
        "2024-02-29T24:00:00": None,
        "2024-02-29T06:07:08Z": None,
        "2024-02-29T06:07:08.1": None,
        "2024-02-29T06:07:08\n": None,
        " 2024-02-29T06:07:08": None,
        "2024-02-29 06:07:08": None,
        "1/2/2024 23:59:59": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, timestamps.parse_time, cases) == list(
        cases.values()
    )


def parse_timestamp_strict(text: str, pattern: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, pattern)
    except ValueError:
        return None
    return (
        parsed
        if parsed.strftime(pattern.replace("%Y", f"{parsed.year:04d}")) == text
        else None
    )


@pytest.mark.parametrize("pattern", ["%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M:%S"])
def test_parse_time_matches_strict_parser_on_two_character_mutations(spark, pattern):
    # Mutate one valid timestamp using characters that Spark's built-in cast tolerates.
    valid = datetime(2024, 11, 12, 13, 14, 15).strftime(pattern)
    replacements = [*"1-+:./ TZ\t\0é", ""]
    mutations = {
        valid[:i] + first_char + valid[i + 1 : j] + second_char + valid[j + 1 :]
        for i, j in itertools.combinations(range(len(valid)), 2)
        for first_char, second_char in itertools.product(
            [*replacements, valid[i]], [*replacements, valid[j]]
        )
    }
    parsed = apply_column_function(spark, timestamps.parse_time, mutations)
    assert [
        text
        for text, ts in zip(mutations, parsed, strict=True)
        if ts != parse_timestamp_strict(text, pattern)
    ] == []


def test_parse_time_falls_back_to_next_format_with_same_shape(spark):
    parsed = apply_column_function(
        spark,
        lambda text: timestamps.parse_time(text, ["dd/MM/yyyy", "MM/dd/yyyy"]),
        ["02/13/2024"],
    )
    assert parsed == [datetime(2024, 2, 13)]


@pytest.mark.parametrize("layout", ["d/M/yyyy", "dd MMM yyyy", "HH:mm:ss"])
def test_parse_time_rejects_unsupported_formats(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        timestamps.parse_time(F.col("value"), [layout])


def test_recover_time_strips_padding_then_timezone_then_fractional_seconds(spark):
    expected = datetime(2024, 1, 2, 3, 4, 5)
    cases = {
        " 2024-01-02T03:04:05.678Z ": expected,
        "02.01.2024 03:04:05": expected,
        "2024-01-02 03:04:05Z": expected,
        "2024-01-02T03:04:05Z.678": None,
        "2024-01-02T03:04:05ZZ": None,
        "2024-01-02T03:04:05.1.2": None,
        "\t2024-01-02T03:04:05": None,
    }
    assert apply_column_function(spark, timestamps.recover_time, cases) == list(
        cases.values()
    )


def test_shift_boundaries(spark):
    times = [datetime(2024, 1, 2, hour, 59) for hour in (5, 6, 13, 14, 21, 22)] + [None]
    assert apply_column_function(
        spark, calendar.shift_number, times, "timestamp_ntz"
    ) == [3, 1, 1, 2, 2, 3, 3]
    two_shifts = apply_column_function(
        spark, lambda ts: calendar.shift_number(ts, (6, 18)), times, "timestamp_ntz"
    )
    assert two_shifts == [2, 1, 1, 1, 2, 2, 2]


def test_night_shift_hours_map_to_previous_production_date(spark):
    times = [datetime(2024, 3, 10, 5, 59, 59), datetime(2024, 3, 10, 6)]
    assert apply_column_function(
        spark, calendar.production_date, times, "timestamp_ntz"
    ) == [date(2024, 3, 9), date(2024, 3, 10)]


def test_clock_seconds_ignore_daylight_saving(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
    ]
    seconds = [int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in times]
    assert (
        apply_column_function(spark, calendar.clock_seconds, times, "timestamp_ntz")
        == seconds
    )
    assert (
        apply_column_function(spark, calendar.from_clock_seconds, seconds, "long")
        == times
    )


def test_exact_ratio_orders_values_beyond_double_precision(spark):
    base = 10**11
    ratios = [(base + 1, base), (base + 2, base + 1), (2 * base + 2, 2 * base)]
    assert (base + 1) / base == (base + 2) / (base + 1)
    sort_keys_df = create_df(spark, ratios, "a long, b long").select(
        exact_ratio(F.col("a"), F.col("b"))
    )
    first, second, third = (tuple(row[0]) for row in sort_keys_df.collect())
    assert second < first == third


def values_in(line):
    return F.transform(split_record(line), field_value)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"\\ é\n', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert apply_column_function(spark, values_in, lines) == [
        [field or None for field in record] for record in records
    ]
