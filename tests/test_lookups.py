"""Tests for converting the zone CSV to JSON and upserting it into the zone table."""

import json

import pytest

from farelake.errors import SPARK_ERRORS
from farelake.plans.lookups.zones import convert_zone_csv, update_zone_table
from farelake.sources.lookups import Lookups, read_csv_records, read_zones
from tests.helpers import assert_same_rows, collect_rows

ZONE_CSV = 'Id,Borough,Zone,extra\r\n1,North,Old,x\n\n2,N/A,"Dock, ""Öst""\nside",x\n1,North,New\n-3,,\n4'


@pytest.fixture
def records(spark, tmp_path):
    def make_records(text=ZONE_CSV):
        (tmp_path / "zones.csv").write_bytes(text.encode())
        return read_csv_records(spark, str(tmp_path / "zones.csv"))

    return make_records


def test_converts_zone_csv_to_readable_json_lookup(spark, records, tmp_path):
    json_path = tmp_path / "lookups/zones.json"
    convert_zone_csv(records("9,Replaced,Replaced"), str(json_path))
    convert_zone_csv(records(), str(json_path))

    assert json.loads(json_path.read_text(encoding="utf-8")) == {
        "Id": {"borough": "Borough", "zone": "Zone"},
        "1": {"borough": "North", "zone": "New"},
        "2": {"borough": "N/A", "zone": 'Dock, "Öst"\nside'},
        "-3": {"borough": "", "zone": ""},
        "4": {"borough": None, "zone": None},
    }
    expected_zones = [
        (1, "North", "New"),
        (2, "N/A", 'Dock, "Öst"\nside'),
        (4, None, None),
    ]
    assert_same_rows(read_zones(spark, str(json_path)), expected_zones)
    assert_same_rows(
        Lookups.in_folder(spark, str(json_path.parent)).zones, expected_zones
    )


def test_empty_csv_produces_empty_json_object(records, tmp_path):
    assert convert_zone_csv(records(""), str(tmp_path / "zones.json")).isEmpty()
    assert json.loads((tmp_path / "zones.json").read_text()) == {}


def test_json_keys_preserve_csv_record_order(records, tmp_path):
    keys = [str(number * 7919 % 3000) for number in range(3000)]
    convert_zone_csv(
        records("\n".join(f"{key},{{,}}" for key in keys)), str(tmp_path / "zones.json")
    )
    assert list(json.loads((tmp_path / "zones.json").read_text())) == keys


def test_read_zones_raises_on_malformed_json(spark, tmp_path):
    # Intentionally truncated JSON.
    (tmp_path / "zones.json").write_text('{"1": {"borough": ')
    with pytest.raises(SPARK_ERRORS):
        read_zones(spark, str(tmp_path / "zones.json")).collect()


def test_zone_table_upsert_is_idempotent(spark, records, tmp_path):
    table_path = str(tmp_path / "zones")
    update_zone_table(records("1,North,Old\n8,West,Eight"), table_path)
    actions = [
        dict(
            collect_rows(
                update_zone_table(records(), table_path), "location_id", "action"
            )
        )
        for _ in range(2)
    ]
    assert actions == [
        {1: "updated", 2: "inserted", 4: "inserted", 8: "retained"},
        {1: "unchanged", 2: "unchanged", 4: "unchanged", 8: "retained"},
    ]
    assert spark.read.parquet(table_path).count() == 4
