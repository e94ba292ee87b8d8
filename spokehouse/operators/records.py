"""Map raw CSV records to the uniform trip schema.

Column order varies between files, so fields are resolved by header name. Positions are computed
once per file, so each record needs only an array lookup per field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import build_source_file_tag, system_of
from spokehouse.functions.text import (
    NULL_MARKERS,
    missing_to_null,
    build_padded_pattern,
)
from spokehouse.operators.joins import join_lookup
from spokehouse.operators.members import with_archive_ok
from spokehouse.schemas import (
    LEGACY,
    LEGACY_HEADERS,
    MODERN_HEADERS,
    TRIP_FIELDS,
    UNIFORM_COLUMNS,
    UNKNOWN,
)

# Maps legacy user types to rider types.
USER_TYPE_TO_RIDER_TYPE = {"subscriber": "member", "customer": "casual"}

# The only bike type of the legacy era.
LEGACY_BIKE_TYPE = "classic_bike"

BINDING_COLUMNS = ("layout", "positions", "system", "source_file")


def find_field_positions(header_names: Column, field_names: Column) -> Column:
    """Return each field's 0-based header position: the last occurrence if duplicated, or null if missing."""
    return F.transform(
        field_names,
        lambda name: (
            F.size(header_names)
            - F.nullifzero(F.array_position(F.reverse(header_names), name))
        ).cast("int"),
    )


def recode_rider_type(user_type: Column) -> Column:
    """Map a legacy user type to member or casual, ignoring case and padding. Unknown values become null."""
    return F.coalesce(
        *(
            F.when(user_type.rlike("(?i)" + build_padded_pattern(name)), rider)
            for name, rider in USER_TYPE_TO_RIDER_TYPE.items()
        )
    )


def build_binding_columns() -> list[Column]:
    """Build the `BINDING_COLUMNS` required by `project_uniform_columns` from a member and its layout."""
    legacy_names = [LEGACY_HEADERS.get(field) for field in TRIP_FIELDS]
    modern_names = [field if field in MODERN_HEADERS else None for field in TRIP_FIELDS]
    field_names = F.when(F.col("layout") == LEGACY, F.lit(legacy_names)).otherwise(
        F.lit(modern_names)
    )
    return [
        F.col("layout"),
        find_field_positions(F.col("header_names"), field_names).alias("positions"),
        system_of(F.col("archive_name")).alias("system"),
        build_source_file_tag(F.col("archive_name"), F.col("full_name")).alias(
            "source_file"
        ),
    ]


def select_file_bindings(
    members: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select `passthrough_columns` and the `BINDING_COLUMNS` for each member with a known layout."""
    return members.where(F.col("layout") != UNKNOWN).select(
        *passthrough_columns, *build_binding_columns()
    )


def project_uniform_columns(
    df: DataFrame, *passthrough_columns: str, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Project rows with `cells` and the `BINDING_COLUMNS` to `passthrough_columns` and the uniform string columns."""
    extracted = df.selectExpr(
        *passthrough_columns,
        "layout",
        "system",
        "source_file",
        *(
            f"get(cells, get(positions, {i})) AS {field}"
            for i, field in enumerate(TRIP_FIELDS)
        ),
    )
    values = {field: missing_to_null(F.col(field), markers) for field in TRIP_FIELDS}
    legacy_values = {
        "rideable_type": F.lit(LEGACY_BIKE_TYPE),
        "member_casual": recode_rider_type(F.col("member_casual")),
    }
    for field, value in legacy_values.items():
        values[field] = F.when(F.col("layout") == LEGACY, value).otherwise(
            values[field]
        )
    return extracted.withColumns(values).selectExpr(
        *passthrough_columns, *UNIFORM_COLUMNS
    )


def join_records_to_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join non-blank records to their file metadata on `entry_id`."""
    return join_lookup(records.where("size(cells) > 0"), files, ["entry_id"])


def project_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """Project the given members' records to `record_id` and the uniform columns, using each file's header."""
    return project_uniform_columns(
        join_records_to_files(records, select_file_bindings(members, "entry_id")),
        "record_id",
    )


def uniform_trips(records: DataFrame, members: DataFrame) -> DataFrame:
    """`project_records` without the archives that an unknown header holds back."""
    return project_records(records, with_archive_ok(members).where("archive_ok"))


def extract_cells_by_header(
    records: DataFrame, members: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return one row per record and header name (`field_name`) with the raw `cell`, which is null if missing."""
    files = members.where(F.col("layout") != UNKNOWN).select(
        "entry_id",
        find_field_positions(F.col("header_names"), F.lit(list(field_names))).alias(
            "positions"
        ),
    )
    fields = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.get("cells", F.col("positions")[i]).alias("cell"),
        )
        for i, name in enumerate(field_names)
    )
    return join_records_to_files(records, files).select(
        "record_id", F.inline(F.array(*fields))
    )


def bind_by_header(
    records: DataFrame, members: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return one row per record and header name with its `field_value`. Empty cells and null markers become null."""
    return extract_cells_by_header(records, members, field_names).select(
        "record_id", "field_name", missing_to_null(F.col("cell")).alias("field_value")
    )
