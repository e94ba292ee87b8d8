"""Small input tables consisting mostly of edge cases. All data, including the corrupt files, is synthetic."""

import datetime
import random
import zipfile

from tests.support import (
    LEGACY_HEADER,
    MODERN_HEADER,
    csv_bytes,
    modern_csv,
    raw_trip,
    uniform_gzip,
    zip_bytes,
)

NAN, INF = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

DAYS = [
    datetime.date(year, month, day)
    for year in (2020, 2021, 2022)
    for month in (1, 3, 7)
    for day in (1, 2, 13, 14, 15)
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " \t",
    "2021-03-14",
    "2021-03-14 02:30",
    "2021-03-14T02:30:00",
    "2021-03-14 02:30:00Z",
    "2021-03-14 02:30:00+01",
    "2021-03-14 02:30:00.",
    "2021-03-14  02:30:00",
    "2021-02-30 02:30:00",
    "2021-03-14 24:00:00",
    "2021-03-14 23:59:60",
    "0000-01-01 00:00:00",
    "3/14/21 2:30",
    "14/3/2021 2:30",
    "3/14/2021 2:30 PM",
    "3/14/2021 2:30:00.5",
    "2021-3-14 2:3:4",
    "2021-03-14 02:30:00.9999999999",
    f"{NO_BREAK}3/14/2021 2:30{WIDE_SPACE}\n",
]
STATION_NAMES = [
    None,
    "",
    "  ",
    "Mill St",
    f"MILL ST{NO_BREAK}",
    'Pier "9", east',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#1 Caf\xe9",
    "#1 CAF\xc9",
    "null",
]
STATION_IDS = [None, "", "1", "1.0", "1.10", "1.1", "2", "JC2", " 2", "\xe9"]
SOURCE_FILES = [
    "y.zip::202001-t_1.csv",
    "y.zip::1_Jan/202001-t_2.CSV",
    "y.zip::m.zip/202001-t_10.csv",
    "_odd/+a 100%.csv.ZIP::JC-202103-t.csv",
    "202207.zip::notes_3",
    "loose-file",
]
NUMBERS = [
    None,
    None,
    None,
    NAN,
    INF,
    1e30,
    -1e30,
    2.0**63,
    0.0,
    0.49999999999999994,
    -2.5,
    1966.0,
    600.5,
    90000.0,
]
CELLS = [
    "",
    " ",
    "\\N",
    f"{NO_BREAK}null\t",
    "n/a",
    " Na",
    "nan",
    "-Infinity",
    "1966.0",
    f" 1.2e3{WIDE_SPACE}",
    ".5",
    "5.",
    "1,204",
    "15d",
    "0x1p3",
    "-",
    " SUBSCRIBER ",
    "Customer",
    "Casual",
    'say "hi"\r\nthere',
]
HEADERS = [
    LEGACY_HEADER,
    MODERN_HEADER,
    [f"{NO_BREAK}{name.upper()} " for name in reversed(LEGACY_HEADER)],
    [*LEGACY_HEADER[:-2], "Birth Year", "note", "", "note"],
    [*MODERN_HEADER[:6], "tripduration", "start_station_name"],
]
UNKNOWN_HEADER = ["Trip Duration", "Start Time"]
ENTRY_NAMES = [
    "202001-t.csv",
    "1_Jan/202001-t_1.csv",
    "x/01 January/2020019-t.CSV",
    "3_March/202003-t.csv",
    "123_Jan/202003-t.csv",
    "1_Jan/202001/extra.csv",
    "extra.csv",
    "__MACOSX/202001-t.csv",
    "x/__MACOSX2/a.csv",
    "x__MACOSX/a.csv",
    ".hidden/a.csv",
    "x/.a.csv",
    "x/",
    "",
    "a.csv ",
    "a.csv\n",
    "inner.ZIP",
]


def _random_trip(rng):
    start = datetime.datetime.combine(
        rng.choice(DAYS), datetime.time()
    ) + datetime.timedelta(days=rng.random())
    end = start + datetime.timedelta(
        seconds=rng.choice([0, -30, 61.7, 200_000, rng.uniform(60, 4000)])
    )

    def random_timestamp_string(ts):
        us_format = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
        return rng.choice(
            [
                str(ts),
                str(ts),
                f"{ts:%F %T}",
                us_format,
                f"{us_format}:{ts.second}",
                rng.choice(EDGE_CASE_TIMESTAMPS),
            ]
        )

    def random_point():
        edge_cases = [
            (None, -74.0),
            (40.0, NAN),
            (INF, 1.0),
            (0.0, -0.0),
            (0.0, -74.0),
            (90.0, 0.0),
            (-90.5, 1.0),
        ]
        return rng.choice(
            [
                (40.0, -74.0),
                (40 + rng.random(), -74.0),
                (-40.0, 106.0),
                rng.choice(edge_cases),
            ]
        )

    station_index = rng.randrange(len(STATION_IDS))
    return raw_trip(
        ride_id=rng.choice(
            [None, "", "hot", f"R{rng.randrange(150)}", f"r{rng.randrange(150)}"]
        ),
        rideable_type=rng.choice(
            [None, "classic_bike", "electric_bike", "Electric_Bike", "docked_bike"]
        ),
        started_at=random_timestamp_string(start),
        ended_at=random_timestamp_string(end),
        start_station_id=STATION_IDS[station_index],
        start_station_name=STATION_NAMES[station_index + rng.choice([0, 2])],
        end_station_id=rng.choice(STATION_IDS),
        end_station_name=rng.choice(STATION_NAMES[:3]),
        **dict(
            zip(
                ("start_lat", "start_lng", "end_lat", "end_lng"),
                random_point() + random_point(),
            )
        ),
        member_casual=rng.choice(
            [None, "", "Casual", "casual", "casual", "member", "member", "member"]
        ),
        bikeid=rng.choice([None, "", str(rng.randrange(40))]),
        birth_year=rng.choice(NUMBERS),
        gender=rng.choice(NUMBERS),
        tripduration=rng.choice(NUMBERS),
        system=rng.choice(["NYC"] * 8 + ["JC"]),
        source_file=rng.choice(SOURCE_FILES),
    )


def _record(rng, header, cells=CELLS):
    width = rng.choice([len(header)] * 4 + [0, 1, len(header) - 3, len(header) + 2])
    return [rng.choice(cells) for _ in range(width)]


def _random_unpacked_data(rng):
    entries = []
    records = [{"record_id": -1, "entry_id": -1, "cells": ["orphan"]}]
    for archive in (
        "a.zip",
        "JC-x/b.zip",
        "x/jc-c.zip",
        "bad.zip",
        "junk-only-bad.zip",
    ):
        for container in ("", "inner.ZIP/", "2_Feb/deep.zip/"):
            for name in rng.choices(ENTRY_NAMES, k=20):
                header = rng.choice([*HEADERS, [None, *MODERN_HEADER, None], None])
                if (archive, name[-4:]) == ("bad.zip", ".CSV") or (
                    "bad" in archive and name.startswith("__")
                ):
                    header = rng.choice([UNKNOWN_HEADER, [], [None]])
                entry_id = len(entries)
                location = {
                    "archive_name": archive,
                    "container": container,
                    "entry_name": name,
                }
                entries.append(
                    {"entry_id": entry_id, **location, "header_cells": header}
                )
                for _ in range(rng.choice([0, 2, 6])):
                    cells = _record(rng, header or ["x"], [*CELLS, None])
                    records.append(
                        {
                            "record_id": len(records),
                            "entry_id": entry_id,
                            "cells": cells,
                        }
                    )
    return entries, records


def _random_loadable_csv(rng, header):
    """Build a CSV with edge-case timestamps, names and row widths. Numeric columns hold numbers or null markers."""

    def make_cell(name, trip):
        name = name.strip().lower()
        if "time" in name or name.endswith("_at"):
            return trip["started_at" if name.startswith("start") else "ended_at"]
        return rng.choice(
            STATION_NAMES
            if "name" in name
            else CELLS if "user" in name else CELLS[2:12]
        )

    trips = [_random_trip(rng) for _ in range(25)]
    records = [
        [*(make_cell(name, trip) for name in header), "more"][
            : len(_record(rng, header))
        ]
        for trip in trips
    ]
    return rng.choice([b"", b"\xef\xbb\xbf"]) + csv_bytes(
        header, *records, line_end=rng.choice(["\n", "\r\n"])
    )


def _random_archives(rng):
    def random_csv():
        return _random_loadable_csv(rng, rng.choice(HEADERS))

    def random_zip(*extra_entries, method=zipfile.ZIP_DEFLATED):
        names = [name for name in ENTRY_NAMES if name and "ZIP" not in name]
        return zip_bytes(
            *((name, random_csv()) for name in rng.choices(names, k=12)),
            *extra_entries,
            method=method,
        )

    valid_zip = zip_bytes(("a.csv", modern_csv("A", "B")))
    unknown_header_csv = csv_bytes(UNKNOWN_HEADER, ["1", "2"])
    uncompressed_zip = zip_bytes(
        ("a.csv", modern_csv("GOOD")), method=zipfile.ZIP_STORED
    )
    return {
        "year.zip": random_zip(
            ("m.ZIP", random_zip(("2_Feb/d.zip", random_zip()))),
            ("m.ZIP", valid_zip),
            (".x.zip", b"junk"),
        ),
        "JC-mixed/plain v2.zip": random_zip(
            ("s.zip", valid_zip), method=zipfile.ZIP_STORED
        ),
        "x=1/jc-upper.CSV.ZIP": random_zip(),
        "_hidden/.dot.zip": valid_zip,
        "visible~/[a]*{b}+ 100%20 #?:\xe9.zip": valid_zip,
        "twin.csv.zip": zip_bytes(("a.csv", modern_csv("FIRST"))),
        "twin.zip": zip_bytes(("a.csv", modern_csv("SECOND", "THIRD"))),
        "heir.csv.zip": valid_zip[:-30],
        "heir.zip": valid_zip,
        "late.csv.zip": valid_zip,
        "late.zip": b"",
        "done.zip": b"no ZIP, but its output exists",
        "nothing.zip": zip_bytes(),
        "no-trips.zip": zip_bytes(
            ("a.csv", b""),
            ("b.csv", b"\xef\xbb\xbf"),
            ("c.csv", modern_csv() + b"\r\n\r\n"),
        ),
        "unknown.zip": random_zip(("u.csv", unknown_header_csv)),
        "unknown-copy.zip": zip_bytes(
            ("202001.csv", random_csv()),
            ("1_Jan/202001_1.csv", unknown_header_csv + b"\xff"),
        ),
        "latin1.zip": random_zip(("l.csv", modern_csv(*"ABCDEFGH" * 40) + b"caf\xe9")),
        "bad-inner.zip": random_zip(("i.zip", zip_bytes(("j.zip", valid_zip[:50])))),
        "bad-checksum.zip": uncompressed_zip.replace(b"GOOD", b"EVIL"),
        "uniform/inside.zip": valid_zip,
        "index.html": b"<html>",
    }


def _make_object_rows(rng, name_column, files):
    timestamps = [datetime.datetime(2021, 3, 14, 2, 30), datetime.datetime(2022, 1, 1)]
    return [
        {
            name_column: name,
            "modified_at": rng.choice(timestamps),
            "size_bytes": len(content),
            "file_bytes": content,
        }
        for name, content in files.items()
    ]


def tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    raw_trips = [_random_trip(rng) for _ in range(1500)]
    raw_trips += [*raw_trips[:100], raw_trip(start_station_name="long " * 40_000)]
    deliveries = [
        (delivery_id, datetime.datetime(2023, 1, day))
        for delivery_id, day in ((3, 2), (2, 2), (9, 1))
    ]
    late_files = [*SOURCE_FILES[:3], "new.zip::n.csv"]
    late_trips = [
        _random_trip(rng)
        | {
            "source_file": rng.choice(late_files),
            "delivery_id": delivery_id,
            "delivered_at": ts,
        }
        for delivery_id, ts in rng.choices(deliveries, k=150)
    ]
    control_trips = [
        {
            "source_file": rng.choice(
                [
                    None,
                    "in/202001-t_1",
                    "202001-t_9.csv",
                    "202001-t_10.CSV",
                    "a::b/c",
                    *SOURCE_FILES,
                ]
            ),
            "system": rng.choice([None, "NYC", "NYC", "JC"]),
            "ride_id": rng.choice([None, "", "R1"]),
            "started_at": rng.choice(
                [
                    None,
                    datetime.datetime(2021, 3, 14, 2, 3, 4),
                    datetime.datetime(2019, 1, 1),
                ]
            ),
            "start_station_id": rng.choice(STATION_IDS),
        }
        for _ in range(2500)
    ]
    weather = [
        {
            "date": day,
            "tavg": rng.choice(
                [
                    None,
                    NAN,
                    -100.0,
                    20.0,
                    32.0,
                    32.5,
                    50.0,
                    65.0,
                    80.0,
                    85.0,
                    200.0,
                    201.0,
                ]
            ),
            "tmax": rng.choice([None, NAN, 70.0]),
            "tmin": 10.0,
            "prcp": rng.choice([None, NAN, 0.0, 0.0, 0.009, 0.01, 1.0]),
            "snow": rng.choice([None, NAN, 0.0, 0.09, 0.1, 5.0]),
        }
        for day in rng.choices(
            [*DAYS, datetime.date(2019, 5, 5), datetime.date(2024, 1, 1)], k=80
        )
    ]
    entries, records = _random_unpacked_data(rng)
    uniform_files = {
        "uniform/done.csv.gz": uniform_gzip(),
        "uniform/Twin.csv.gz": uniform_gzip(*raw_trips[:200]),
        "uniform/_old/.a b.csv.gz": uniform_gzip(*raw_trips[-50:], line_end="\n"),
        "uniform/notes.txt": b"not an output",
        "elsewhere/x.csv.gz": uniform_gzip(raw_trip()),
    }
    return {
        "trip_archives": _make_object_rows(rng, "object_name", _random_archives(rng)),
        "uniform_files": _make_object_rows(rng, "file_name", uniform_files),
        "zip_entries": entries,
        "csv_records": records,
        "raw_trips": raw_trips,
        "late_trips": late_trips + late_trips[:20],
        "control_trips": control_trips,
        "weather_daily": weather + weather[:5],
    }
