"""The two source CSV layouts and the declared schemas of all tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEGACY, MODERN, UNKNOWN = "A", "B", "unknown"

# Headers of the modern layout, which are also the leading columns of the uniform schema.
MODERN_HEADERS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

# Maps uniform column names to their source headers in the legacy layout.
LEGACY_HEADERS = {
    "started_at": "starttime",
    "ended_at": "stoptime",
    "start_station_name": "start station name",
    "start_station_id": "start station id",
    "end_station_name": "end station name",
    "end_station_id": "end station id",
    "start_lat": "start station latitude",
    "start_lng": "start station longitude",
    "end_lat": "end station latitude",
    "end_lng": "end station longitude",
    "member_casual": "usertype",
    "bikeid": "bikeid",
    "birth_year": "birth year",
    "gender": "gender",
    "tripduration": "tripduration",
}

TRIP_FIELDS = (*MODERN_HEADERS, "bikeid", "birth_year", "gender", "tripduration")
UNIFORM_COLUMNS = (*TRIP_FIELDS, "system", "source_file")
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
INTEGER_COLUMNS = ("birth_year", "gender", "tripduration")
NUMERIC_COLUMNS = (*COORDINATES, *INTEGER_COLUMNS)
SUMMARY_KEY = ("trip_date", "system", "member_casual")
RIDER_TYPES = ("member", "casual")

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(*base_fields: StructField, **field_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in field_types.items()),
        ]
    )


UNIFORM_TEXT = _build_schema(**dict.fromkeys(UNIFORM_COLUMNS, _TEXT))
RAW_TRIPS = _build_schema(
    **{name: _DOUBLE if name in NUMERIC_COLUMNS else _TEXT for name in UNIFORM_COLUMNS}
)
DELIVERIES = _build_schema(
    *_build_schema(delivery_id=_LONG, delivered_at=_TIMESTAMP_NTZ), *RAW_TRIPS
)
QUARANTINE = _build_schema(*RAW_TRIPS, reason=_TEXT)

TRIP_ARCHIVES = _build_schema(
    object_name=_TEXT,
    modified_at=_TIMESTAMP_NTZ,
    size_bytes=_LONG,
    file_bytes=BinaryType(),
)
UNIFORM_FILES = _build_schema(
    file_name=_TEXT,
    modified_at=_TIMESTAMP_NTZ,
    size_bytes=_LONG,
    file_bytes=BinaryType(),
)
ZIP_ENTRIES = _build_schema(
    entry_id=_LONG,
    archive_name=_TEXT,
    container=_TEXT,
    entry_name=_TEXT,
    header_cells=ArrayType(_TEXT),
)
CSV_RECORDS = _build_schema(record_id=_LONG, entry_id=_LONG, cells=ArrayType(_TEXT))
CONTROL_TRIPS = _build_schema(
    source_file=_TEXT,
    system=_TEXT,
    ride_id=_TEXT,
    started_at=_TIMESTAMP_NTZ,
    start_station_id=_TEXT,
    member_casual=_TEXT,
)
WEATHER_DAILY = _build_schema(
    date=_DATE, tavg=_DOUBLE, tmax=_DOUBLE, tmin=_DOUBLE, prcp=_DOUBLE, snow=_DOUBLE
)

DAILY_SUMMARY = _build_schema(
    trip_date=_DATE,
    system=_TEXT,
    member_casual=_TEXT,
    num_trips=_LONG,
    num_classic_trips=_LONG,
    num_electric_trips=_LONG,
    avg_trip_duration_minutes=_DOUBLE,
    median_trip_duration_minutes=_DOUBLE,
    avg_distance_km_straight_line=_DOUBLE,
)
SERVING = _build_schema(
    *DAILY_SUMMARY,
    tavg_f=_DOUBLE,
    tmax_f=_DOUBLE,
    tmin_f=_DOUBLE,
    prcp_in=_DOUBLE,
    snow_in=_DOUBLE,
    is_rainy=BooleanType(),
    is_snowy=BooleanType(),
)
LIVE_SERVING = _build_schema(
    *(field for field in SERVING if field.name != "median_trip_duration_minutes")
)
FILE_VERSIONS = _build_schema(
    source_file=_TEXT, delivered_at=_TIMESTAMP_NTZ, delivery_id=_LONG
)
FILE_DAYS = _build_schema(data_file=_TEXT, source_file=_TEXT, trip_date=_DATE)
SYSTEM_DAYS = _build_schema(
    system=_TEXT, trip_date=_DATE, num_trips=_LONG, casual_trips=_LONG
)
RIDERSHIP_TREND = _build_schema(
    system=_TEXT,
    last_date=_DATE,
    num_trips=_LONG,
    casual_trips=_LONG,
    avg_daily_trips=_DOUBLE,
)
DISTINCT_RIDES = _build_schema(trip_date=_DATE, system=_TEXT, num_rides=_LONG)
ARCHIVE_LEDGER = _build_schema(
    object_name=_TEXT,
    modified_at=_TIMESTAMP_NTZ,
    output_name=_TEXT,
    system=_TEXT,
    message=_TEXT,
    source_file=_TEXT,
    num_rows=_LONG,
)
