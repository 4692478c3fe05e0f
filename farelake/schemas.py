"""Schema definitions for all datasets the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TIMESTAMP_NTZ = TimestampNTZType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The ten columns retained during ingestion, in their stored order and types.
TRIP_TYPES: dict[str, DataType] = {
    "tpep_pickup_datetime": _TIMESTAMP_NTZ,
    "tpep_dropoff_datetime": _TIMESTAMP_NTZ,
    "passenger_count": _DOUBLE,
    "trip_distance": _DOUBLE,
    "ratecodeid": _DOUBLE,
    "pulocationid": _INT,
    "dolocationid": _INT,
    "payment_type": _LONG,
    "tip_amount": _DOUBLE,
    "total_amount": _DOUBLE,
}
TRIP_COLUMNS = list(TRIP_TYPES)
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ["pulocationid", "dolocationid"]

TRIPS = _struct(**TRIP_TYPES)
MONTHLY_TRIPS = _struct(**TRIP_TYPES, source_month=_DATE)
STORED_TRIPS = _struct(
    row_id=_LONG, source_month=_DATE, file_path=_STRING, **TRIP_TYPES
)

# Live feed schema: the trip columns in the types sent by the meters, plus six columns dropped during ingestion.
RAW_TRIPS = _struct(
    row_id=_LONG,
    source_month=_DATE,
    **TRIP_TYPES
    | {
        "passenger_count": _LONG,
        "pulocationid": _LONG,
        "dolocationid": _LONG,
        "payment_type": _INT,
    },
    vendorid=_INT,
    store_and_fwd_flag=_STRING,
    fare_amount=_DOUBLE,
    tolls_amount=_DOUBLE,
    airport_fee=_DOUBLE,
    meter_note=_STRING,
)

LEDGER = _struct(
    source_month=_DATE,
    status=_STRING,
    reason=_STRING,
    rows_read=_LONG,
    rows_kept=_LONG,
    rows_dropped=_LONG,
    tip_sum=_DOUBLE,
    bytes_before=_LONG,
    bytes_added=_LONG,
    recorded_at=_TIMESTAMP_NTZ,
)

LANDED_FILES = _struct(
    source_month=_DATE,
    file_name=_STRING,
    size_bytes=_LONG,
    file_columns=ArrayType(_struct(column_name=_STRING, column_type=_STRING)),
)
FILE_LISTING = _struct(
    file_path=_STRING, size_bytes=_LONG, replicas=_INT, modified_at=_TIMESTAMP_NTZ
)

LOOKUP_DOCUMENTS = _struct(doc_name=_STRING, json_text=_STRING)
ZONES = _struct(location_id=_LONG, borough=_STRING, zone_name=_STRING)
CSV_RECORDS = _struct(record_no=_LONG, record_text=_STRING)

RUN_LOG = _struct(
    log_name=_STRING,
    experiment=_STRING,
    workers=_INT,
    run=_INT,
    total_cores=_INT,
    executor_memory=_STRING,
    time_seconds=_DOUBLE,
)
