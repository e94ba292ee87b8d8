"""Single-machine, in-memory reference implementation of ingestion, used to verify the Spark jobs."""

import csv
import gzip
import io
import re
import zipfile
from dataclasses import dataclass

from spokehouse.schemas import (
    LEGACY_HEADERS,
    MODERN_HEADERS,
    NUMERIC_COLUMNS,
    UNIFORM_COLUMNS,
)
from tests.support import read_table_rows

csv.field_size_limit(1 << 30)


@dataclass
class Member:
    container: str
    full_name: str
    size: int
    content: bytes | None
    kept: bool = True

    @property
    def month(self):
        return next(iter(re.findall("[0-9]{6}", self.full_name.split("/")[-1])), None)

    @property
    def is_filed(self):
        return any(
            re.fullmatch("[0-9][0-9]?[_ ][a-zA-Z]+", part)
            for part in self.full_name.split("/")[:-1]
        )


def _unpack(content):
    members, pending = [], [("", content)]
    while pending:
        container, archive_bytes = pending.pop()
        zip_file = zipfile.ZipFile(io.BytesIO(archive_bytes))
        for info in zip_file.infolist():
            parts = info.filename.split("/")
            extension = parts[-1][-4:].lower()
            if parts[-1][:1] == "." or any(part[:8] == "__MACOSX" for part in parts):
                continue
            if extension == ".zip":
                pending.append((f"{container}{info.filename}/", zip_file.read(info)))
            if extension == ".csv":
                is_intact = zip_file.testzip() != info.filename
                member_bytes = zip_file.read(info) if is_intact else None
                members.append(
                    Member(
                        container,
                        container + info.filename,
                        info.file_size,
                        member_bytes,
                    )
                )
    for member in members:
        preferred = [
            m
            for m in members
            if (m.container, m.month) == (member.container, member.month)
            and not m.is_filed
        ]
        member.kept = not (member.is_filed and member.month and preferred)
    return members


class Archive:
    """A parsed archive. `members`, `tables` and `trips` are None from the first failed stage onward."""

    def __init__(self, row):
        self.name = row["object_name"]
        self.modified_at = row["modified_at"]
        self.system = "JC" if self.name.split("/")[-1][:3].lower() == "jc-" else "NYC"
        self.output = f"uniform/{self.name[:-4]}{'' if self.name[-8:-4].lower() == '.csv' else '.csv'}.gz"
        self.members = self.tables = self.trips = None
        try:
            self.members = _unpack(row["file_bytes"])
            self.tables = [
                (member.full_name, self._records(member))
                for member in self.members
                if member.kept
            ]
            self.trips = [
                trip
                for name, records in self.tables
                if records
                for trip in self._trips(name, *records)
            ]
        except (zipfile.BadZipFile, ValueError):
            pass

    @staticmethod
    def _records(member):
        if member.content is None:
            raise ValueError("damaged member")
        return list(
            csv.reader(io.StringIO(member.content.decode("utf-8-sig"), newline=""))
        )

    def _trips(self, full_name, header, *records):
        columns = [cell.strip().lower() for cell in header]
        if not {"ride_id", "tripduration", "starttime"} & set(columns):
            raise ValueError("unknown header")
        for record in filter(None, records):
            cells = dict(zip(columns, record + [""] * len(columns)))
            cells = {
                k: v
                for k, v in cells.items()
                if v and v.strip().upper() not in ("\\N", "NULL", "N/A", "NA")
            }
            if "ride_id" in columns:
                trip = {name: cells.get(name) for name in MODERN_HEADERS}
            else:
                trip = {
                    name: cells.get(source) for name, source in LEGACY_HEADERS.items()
                }
                rider_type = {"subscriber": "member", "customer": "casual"}.get(
                    cells.get("usertype", "").strip().lower()
                )
                trip |= {"rideable_type": "classic_bike", "member_casual": rider_type}
            lineage = {
                "system": self.system,
                "source_file": f"{self.name}::{full_name}",
            }
            yield dict.fromkeys(UNIFORM_COLUMNS) | trip | lineage


def archives(data_dir):
    """Return the archives in the dataset's `trip_archives` table, sorted by name."""
    objects = sorted(
        read_table_rows(data_dir, "trip_archives"), key=lambda row: row["object_name"]
    )
    return [
        Archive(row)
        for row in objects
        if re.fullmatch(r"(?!uniform/).*\.(?i:zip)", row["object_name"])
    ]


def get_ingest_statuses(ordered_archives, existing_outputs=()):
    """Process archives sequentially, yielding each with its status: OK, SKIP or ERROR."""
    published_outputs = set(existing_outputs)
    for archive in ordered_archives:
        status = (
            "SKIP"
            if archive.output in published_outputs
            else "ERROR" if archive.trips is None else "OK"
        )
        if status == "OK":
            published_outputs.add(archive.output)
        yield archive, status


def get_published_archives(ordered_archives):
    return [
        archive
        for archive, status in get_ingest_statuses(ordered_archives)
        if status == "OK"
    ]


def cast_trip(trip):
    return {
        name: float(value) if value and name in NUMERIC_COLUMNS else value or None
        for name, value in trip.items()
    }


def load_trips(data_dir):
    """Load typed trip records from the dataset's `uniform_files` table."""
    trips = []
    for row in read_table_rows(data_dir, "uniform_files"):
        if re.fullmatch(r"uniform/.*\.csv\.gz", row["file_name"]):
            text = io.StringIO(gzip.decompress(row["file_bytes"]).decode(), newline="")
            trips += [
                cast_trip(dict(zip(UNIFORM_COLUMNS, record, strict=True)))
                for record in list(csv.reader(text))[1:]
            ]
    return trips
