"""Great-circle distance between trip start and end points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _build_coordinate_checks(
    lat1: str, lng1: str, lat2: str, lng2: str
) -> tuple[str, str, str]:
    """Return SQL predicates checking that coordinates are finite, neither point is (0, 0), and latitudes are in range."""
    is_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in (lat1, lng1, lat2, lng2)
    )
    has_location = f"({lat1} != 0 OR {lng1} != 0) AND ({lat2} != 0 OR {lng2} != 0)"
    lat_in_range = f"abs({lat1}) <= 90 AND abs({lat2}) <= 90"
    return is_finite, has_location, lat_in_range


def great_circle_km(
    lat1: str, lng1: str, lat2: str, lng2: str, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the haversine distance between the points in the named columns, or null if either is invalid.

    (0, 0) is treated as invalid because bikes report it when their position is unknown.
    """
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    is_valid = " AND ".join(_build_coordinate_checks(lat1, lng1, lat2, lng2))
    return F.expr(
        f"CASE WHEN {is_valid} THEN asin(sqrt(least({haversine}, 1))) END"
    ) * (2 * radius_km)


def distance_kind(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Classify a trip's coordinates as missing, zero_point, out_of_range, round_trip or measured."""
    is_finite, has_location, lat_in_range = _build_coordinate_checks(
        lat1, lng1, lat2, lng2
    )
    return F.expr(f"""CASE WHEN ({is_finite}) IS NOT TRUE THEN 'missing'
                 WHEN NOT ({has_location}) THEN 'zero_point'
                 WHEN NOT ({lat_in_range}) THEN 'out_of_range'
                 WHEN {lat1} = {lat2} AND {lng1} = {lng2} THEN 'round_trip'
                 ELSE 'measured' END""")
