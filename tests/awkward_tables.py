"""A small set of input tables that is much dirtier and more skewed than the samples.

All data is synthetic, including the deliberately corrupted text. Values are sampled from
short lists to produce duplicates and rows that fall exactly on the reports' thresholds.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from farelake import schemas
from farelake.functions.sizes import GIB, MIB
from tests.helpers import NAN, make_trip, write_parquet_file

# The first two timestamps fall in New York's DST gap and DST overlap, respectively.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 11, 3, 1),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 31, 23, 55),
    datetime(2025, 3, 9, 2, 30),
    datetime(1969, 12, 31, 23, 58),
    datetime(2041, 6, 1),
]
OFFSETS_SECONDS = [
    0,
    0,
    0.000001,
    59,
    60,
    60.000001,
    120,
    299,
    300,
    301,
    600,
    1800,
    1801,
    3600,
    3660,
    5400,
]
DURATIONS_SECONDS = [
    -5,
    0,
    59,
    60,
    60,
    120,
    120.5,
    180,
    600,
    1800,
    10_800,
    10_801,
    86_400,
    86_401,
]
FILE_SIZES = [
    0,
    1,
    60 * MIB,
    128 * MIB - 1,
    128 * MIB,
    256 * MIB,
    256 * MIB + 1,
    512 * MIB + 1,
    9 * GIB + 3,
]
STORED_MONTHS = [
    date(2024, 2, 1),
    date(2024, 3, 1),
    date(2024, 11, 1),
    date(2025, 3, 1),
]
RAW_MONTHS = [
    date(2024, 2, 1),
    date(2024, 3, 1),
    date(2024, 4, 1),
    date(2024, 10, 1),
    date(2024, 12, 1),
]
LEGACY_MONTHS = [date(2022, 1, 1), date(2022, 2, 1), date(2024, 4, 1)]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "nan",
    "4,50",
    "$3.00",
    "1d",
    "0x1F",
    "1_0",
    "--",
    "1e",
    "١٢",
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "\t3\n",
    "+2",
    "0012",
    "12.9",
    "-1.9",
    ".5",
    "3.",
    "1.2e1",
    "3000000000",
    "1e30",
    "-0",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2022-02-30 10:00:00",
    "2022-01-01 25:61:00",
    "14/03/22 7.05",
    "2022",
    "now",
]
ZONE_RECORDS = [
    '"id","borough","zone"',
    "1,North,Old name,x",
    "",
    '2,n/a,"Dock, ""East"""',
    '3,"South ","Line\nbreak\\"',
    '1,"Östra","New name"',
    "9,North,Nine",
    "009,South,Padded nine",
    "07,South,Padded seven",
    "7,,",
    '4,"Short"',
    "-3,South,Signed",
    " 5,South,Spaced",
    "99999999999999999999,South,Too long",
    "12",
]


def write_edge_case_tables(folder: Path) -> None:
    """Write all ten edge-case tables as Parquet files."""
    rng = random.Random(7)
    legacy_schema = StructType().add("row_id", "long").add("source_month", "date")
    for name in schemas.TRIP_COLUMNS:
        legacy_schema.add(name, "string")
    stored_trips = _add_row_ids(rng, _generate_trips(rng, 900, STORED_MONTHS))
    tables = {
        "stored_trips": (stored_trips, schemas.STORED_TRIPS),
        "raw_trips": (
            _add_row_ids(rng, _generate_raw_trips(rng) + stored_trips[:150]),
            schemas.RAW_TRIPS,
        ),
        "legacy_trips": (_add_row_ids(rng, _generate_legacy_trips(rng)), legacy_schema),
        "landed_files": (_generate_landed_files(), schemas.LANDED_FILES),
        "store_files": (
            _generate_file_listing(rng, _generate_store_file_sizes()),
            schemas.FILE_LISTING,
        ),
        "lake_files": (
            _generate_file_listing(rng, _generate_lake_file_sizes(rng)),
            schemas.FILE_LISTING,
        ),
        "lookup_docs": (_documents(), schemas.LOOKUP_DOCUMENTS),
        "taxi_zones": (_generate_zones(), schemas.ZONES),
        "zone_csv_records": (
            [
                {"record_no": 3 * n, "record_text": text}
                for n, text in enumerate(ZONE_RECORDS)
            ][::-1],
            schemas.CSV_RECORDS,
        ),
        "run_log": (_generate_benchmark_runs(rng), schemas.RUN_LOG),
    }
    for name, (rows, schema) in tables.items():
        write_parquet_file(folder / f"{name}.parquet", rows, schema)


def _add_row_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-500, 10**6), len(rows)))
    ]


def _generate_trips(rng: random.Random, count: int, months: list[date]) -> list[dict]:
    """Generate random trips, about a third of which duplicate a single trip or its reversal."""
    rows = []
    for _ in range(count):
        month = rng.choice(months)
        source = {
            "source_month": month,
            "file_path": f"/store/trips/part_{month:%Y_%m}.parquet",
        }
        if rng.random() < 1 / 3:
            rows.append(
                make_trip(
                    pickup=EDGE_CASE_TIMESTAMPS[0],
                    total_amount=rng.choice([12.0, 12.0, -12.0]),
                    **source,
                )
            )
            continue
        pickup = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=rng.choice(OFFSETS_SECONDS)
        )
        trip = make_trip(
            pickup=pickup,
            dropoff=pickup + timedelta(seconds=rng.choice(DURATIONS_SECONDS)),
            passenger_count=rng.choice([0, 1, 2]),
            trip_distance=rng.choice(
                [-1.0, 0.0, 0.5, 1.0, 2.0, 5.0, 20.0, 100.0, 200.0, 200.5]
            ),
            ratecodeid=rng.choice([1.0, 1.0, 1.5, 99.0, 7.0, 1e30]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 8]),
            dolocationid=rng.choice([1, 2, 2, 2, 2, 3, 4, 5, 7, 9, -3, 999]),
            payment_type=rng.choice([1, 1, 2, 9]),
            tip_amount=rng.choice(
                [0.0, -0.0, -2.0, 1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 12.0, 250.0]
            ),
            total_amount=rng.choice([12.0, 12.0, 12.0, -12.0, 0.0, -0.0, 30.5]),
        )
        rows.append({**trip, **source})
    return rows


def _generate_raw_trips(rng: random.Random) -> list[dict]:
    bad_values = [(name, None) for name in schemas.TRIP_COLUMNS]
    bad_values += [
        ("tip_amount", NAN),
        ("ratecodeid", NAN),
        ("dolocationid", 2**31),
        ("pulocationid", -(2**31) - 1),
    ]
    rows = _generate_trips(rng, 500, RAW_MONTHS)
    for row in rows:
        row.update(
            vendorid=rng.choice([1, 2, None]), airport_fee=rng.choice([None, NAN, 1.0])
        )
        row.update(meter_note=rng.choice([None, "", " ", "nan", "two\nlines"]))
        row.update(rng.sample(bad_values, rng.choice([0, 0, 0, 0, 0, 0, 1, 2])))
        if row["source_month"] == date(2024, 10, 1):
            row["passenger_count"] = None
    return rows


def _generate_legacy_trips(rng: random.Random) -> list[dict]:
    rows = _generate_trips(rng, 300, LEGACY_MONTHS)
    for row in rows:
        for name in schemas.TRIP_COLUMNS:
            if isinstance(row[name], datetime):
                edge_cases = [
                    *INVALID_TIMESTAMPS,
                    row[name].isoformat(),
                    f"  {row[name]} ",
                ]
            else:
                edge_cases = INVALID_NUMBERS + [
                    text
                    for text in EDGE_CASE_NUMBERS
                    if name != "tip_amount" or text != "1e30"
                ]
            row[name] = (
                rng.choice(edge_cases) if rng.random() < 0.12 else str(row[name])
            )
    return rows


def _generate_landed_files() -> list[dict]:
    def make_columns(data_type: str | None, *extra_columns: tuple) -> list[dict]:
        pairs = [*((name, data_type) for name in schemas.TRIP_COLUMNS), *extra_columns]
        return [
            {"column_name": name, "column_type": column_type}
            for name, column_type in pairs
        ]

    columns_by_month = {
        date(2022, 1, 1): make_columns("string"),
        date(2022, 2, 1): make_columns("string")[1:],
        date(2023, 5, 1): None,
        date(2023, 6, 1): [],
        date(2024, 2, 1): make_columns("double", ("Fee", None), (None, "int")),
        date(2024, 3, 1): make_columns(
            "double", ("Fee", None), ("fee", "int"), ("fee", "string")
        ),
        date(2024, 4, 1): make_columns("double", ("Fee", "int"), ("fee", "int")),
        date(2024, 10, 1): make_columns("double"),
        date(2024, 12, 1): make_columns("double"),
        date(2025, 1, 1): make_columns(None),
    }
    return [
        {
            "source_month": month,
            "file_name": f"{month:%Y-%m}.parquet",
            "size_bytes": 8 * GIB,
            "file_columns": columns,
        }
        for month, columns in columns_by_month.items()
    ]


def _generate_store_file_sizes() -> dict[str, int]:
    sizes_by_name = {
        "part_2024_02.parquet": 5 * GIB,
        "part_2024_03.parquet": 128 * MIB - 1,
        "part_2024_11.parquet": 256 * MIB + 1,
        "part_2024_11 (copy).parquet": 0,
        "part_2020_01.parquet": 300 * MIB,
        "zz.parquet": 1,
        "part_2024_04.parquet._COPYING_": 1,
        "PART_2024_12.PARQUET": 1,
        "archive/part_2024_12.parquet": GIB,
    }
    return {f"/store/trips/{name}": size for name, size in sizes_by_name.items()}


def _generate_lake_file_sizes(rng: random.Random) -> dict[str, int]:
    folders = [
        "/lake/a",
        "/lake/a",
        "/lake/a",
        "/lake/A",
        "/lake/a/b c",
        "/lake/süd/%20",
        "/lake//x",
        "",
    ]
    prefixes = [
        "part_2023_01",
        "part_2024_12",
        "part_2024_13",
        "part_2022_00",
        "old_part_2021_01",
        "é",
        "～",
        "😀",
        "",
    ]
    suffixes = [
        ".parquet",
        ".parquet",
        ".parquet",
        ".snappy.parquet",
        ".PARQUET",
        ".parquet.crc",
    ]
    paths = (
        f"{rng.choice(folders)}/{rng.choice(prefixes)}_{n}{rng.choice(suffixes)}"
        for n in range(300)
    )
    return {path: rng.choice(FILE_SIZES) for path in paths} | {"/lake/a/.parquet": 5}


def _generate_file_listing(rng: random.Random, sizes: dict[str, int]) -> list[dict]:
    return [
        {
            "file_path": path,
            "size_bytes": size,
            "replicas": 3,
            "modified_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }
        for path, size in sizes.items()
    ]


def _documents() -> list[dict]:
    zones = {
        "id": {"borough": "borough", "zone": "zone"},
        "007": {"borough": "Loser", "zone": "Early seven"},
        "1": {"borough": "North", "zone": 'Quote " and 港'},
        "2": {"borough": "n/a", "zone": ""},
        "3": {"zone": "No borough"},
        "7": {"borough": "north", "zone": "Late seven"},
        "9": {"borough": "Loser", "zone": "Early nine"},
        "09": {"borough": "North", "zone": "Late nine"},
        **{
            key: {"borough": "Never", "zone": "Never"}
            for key in ["-3", " 4", "4\n", "5.0", "", "9" * 20]
        },
    }
    documents = {
        "zones.json": zones,
        "payment_types.json": {"1": "Card", "2": "", "x": "Never"},
        "rate_codes.json": {"01": "Early", "1": "Late", "1.5": "Never", "99": "Late"},
    }
    return [
        {"doc_name": name, "json_text": json.dumps(content, indent=4)}
        for name, content in documents.items()
    ]


def _generate_zones() -> list[dict]:
    zones = [
        (1, "North", "Same"),
        (2, "North", "Same"),
        (3, None, None),
        (4, "Östra", "Four"),
        (5, "north", None),
    ]
    zones += [
        (7, "", ""),
        (9, "North", "Nine"),
        (12, None, None),
        (2**31, "Beyond", "Beyond"),
    ]
    return [dict(zip(schemas.ZONES.names, zone)) for zone in zones]


def _generate_benchmark_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "log_name": rng.choice(
                ["hot.csv", "hot.csv", ' a, "b"\nc\\ ', "", "log_name", "#1", "\r\n"]
            ),
            "experiment": rng.choice(["horizontal", "vertical", "Horizontal"]),
            "workers": rng.choice([None, 0, 2, 3, 4]),
            "run": rng.choice([None, -1, 0, 1, 1, 2, 3]),
            "total_cores": rng.choice([None, 0, 1, 2, 8]),
            "executor_memory": rng.choice([None, "2g", "2G"]),
            "time_seconds": rng.choice(
                [None, NAN, 0.0, 7.0, rng.uniform(1, 300), rng.uniform(1, 300)]
            ),
        }
        for _ in range(900)
    ]
