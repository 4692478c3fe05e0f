"""Tests for column expressions: casts, timestamp arithmetic, paths and CSV parsing."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelake.functions import clock, paths
from farelake.functions.casting import digits_as_integer, lenient_cast
from farelake.functions.numbers import floor_div
from farelake.functions.quoted_csv import csv_field, csv_records
from farelake.functions.sizes import DEFAULT_BAND, MIB, SizeBand
from farelake.runtime.session import session_settings
from tests.helpers import INF, NAN, collect_rows, make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


# The malformed values below are synthetic test data.
CAST_CASES = [
    (
        "string",
        "int",
        {
            "12.9": 12,
            "0012": 12,
            "-1.9": -1,
            " +7\t": 7,
            ".5": 0,
            "3.": 3,
            "1.25e2": 125,
        },
    ),
    (
        "string",
        "int",
        {
            "2147483647.9": 2**31 - 1,
            "2147483648": None,
            "-2147483648.5": -(2**31),
            "1e30": None,
        },
    ),
    (
        "string",
        "int",
        dict.fromkeys(
            [None, "", " ", "NaN", "inf", "12 B", "1d", "0x1F", "1e", ".", "+", "١٢"]
        ),
    ),
    (
        "string",
        "long",
        {
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "1e999999999": None,
        },
    ),
    (
        "string",
        "long",
        {"9.007199254740993e15": 2**53 + 1, "1e-999999999": 0, "0." + "9" * 40: 0},
    ),
    (
        "string",
        "int",
        {
            "12." + "9" * 20 + "e0": 12,
            "-" + "9" * 30 + "e-29": -9,
            "0.000129E+5": 12,
            "-9e-1": 0,
        },
    ),
    (
        "string",
        "timestamp_ntz",
        {" 20220105T055618": datetime(2022, 1, 5, 5, 56, 18), "20221305T055618": None},
    ),
    (
        "string",
        "double",
        {
            "+94.440": 94.44,
            "9.9e+01": 99.0,
            "-Infinity": -INF,
            "inf": INF,
            "1e999": INF,
        },
    ),
    (
        "string",
        "double",
        {
            " 1.5\n": 1.5,
            **dict.fromkeys(["nAn", "4,50", "$3.00", "1f", "1.2.3", "#" * 50_000]),
        },
    ),
    (
        "string",
        "timestamp_ntz",
        {" 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30)},
    ),
    (
        "string",
        "timestamp_ntz",
        {"2022-01-05T05:56:18.25": datetime(2022, 1, 5, 5, 56, 18, 250_000)},
    ),
    (
        "string",
        "timestamp_ntz",
        dict.fromkeys(["2022-02-30 10:15:00", "0000-00-00 00:00:00", "2022", "today"]),
    ),
    (
        "string",
        "timestamp_ntz",
        dict.fromkeys(["2022-06-11 25:61:00", "14/03/22 7.05", "2022-01-05 05:56:18Z"]),
    ),
    ("double", "int", {1.9: 1, -1.9: -1, NAN: None, INF: None, 3e9: None}),
    ("double", "long", {2.0**63: None, -(2.0**63): -(2**63), 1e30: None}),
    ("long", "int", {2**31 - 1: 2**31 - 1, 2**31: None, 2**32 + 5: None}),
    ("double", "double", {NAN: None, -INF: -INF, 0.0: 0.0}),
    (
        "timestamp",
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30, tzinfo=UTC): datetime(2024, 3, 10, 2, 30)},
    ),
    ("date", "double", {date(2024, 1, 1): None}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source", "target", "cases"), CAST_CASES)
def test_lenient_cast(spark, source, target, cases, ansi):
    def cast(value):
        return lenient_cast(value, DataType.fromDDL(source), DataType.fromDDL(target))

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, source, cases, cast) == list(cases.values())


def test_digits_as_integer_accepts_only_ascii_digits(spark):
    cases = {
        "7": 7,
        "0" * 30 + "7": 7,
        **dict.fromkeys(["", "-3", "+3", " 4", "4\n", "2.0", "٧", "9" * 19]),
    }
    assert evaluate(spark, "string", cases, digits_as_integer) == list(cases.values())


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-7, -6, -1, 0, 5, 2**62 + 1]
    assert evaluate(spark, "long", values, lambda value: floor_div(value, 3)) == [
        value // 3 for value in values
    ]


def test_timestamp_conversion_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.max,
        datetime.min,
    ]
    micros = [
        (timestamp - datetime(1970, 1, 1)) // datetime.resolution
        for timestamp in timestamps
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, clock.to_micros) == micros
    assert evaluate(spark, "long", micros, clock.from_micros) == timestamps


def test_extracts_parent_and_ancestor_folders(spark):
    file_paths = ["/a/b c/%20é.parquet", "/x", "//a//x"]
    assert evaluate(spark, "string", file_paths, paths.folder_of) == [
        "/a/b c",
        "",
        "//a/",
    ]
    ancestors = evaluate(
        spark,
        "string",
        file_paths,
        lambda path: paths.folder_with_ancestors(paths.folder_of(path)),
    )
    assert ancestors == [["/a", "/a/b c"], [], ["/", "//a", "//a/"]]


def test_parses_and_formats_file_names(spark):
    names = [
        "part_2024_09 (copy).parquet",
        "part_2024_13.parquet",
        "old_part_2024_01.parquet",
    ]
    assert evaluate(spark, "string", names, paths.month_in_name) == [
        date(2024, 9, 1),
        None,
        None,
    ]
    assert evaluate(spark, "date", [date(2024, 9, 1)], paths.monthly_file_name) == [
        "part_2024_09.parquet"
    ]
    numbered_names = evaluate(spark, "long", [7, 12345], paths.numbered_file_name)
    assert numbered_names == ["part_0007.parquet", "part_12345.parquet"]


def test_size_band_bounds_are_inclusive(spark):
    sizes = [0, 128 * MIB - 1, 128 * MIB, 256 * MIB, 256 * MIB + 1]
    assert evaluate(spark, "long", sizes, DEFAULT_BAND.classify) == [
        "small",
        "small",
        "ok",
        "ok",
        "large",
    ]
    with pytest.raises(ValueError):
        SizeBand(10, 5)


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(['"', '"', ",", ",", "\n", "\r\n", "a", " ", "\\", "é"], k=14)
        )
        for _ in range(1500)
    ]
    texts.append('1,"' + 'long ""name"" ' * 20_000 + '",end')

    def parse_fields(text):
        return F.transform(
            csv_records(text),
            lambda record: F.array(*[csv_field(record, n) for n in range(3)]),
        )

    csv.field_size_limit(10**6)
    expected = [
        [
            [*row, None, None][:3]
            for row in csv.reader(io.StringIO(text, newline=""))
            if row
        ]
        for text in texts
    ]
    assert evaluate(spark, "string", texts, parse_fields) == expected
