"""Time partitioning of data lake paths.

Files are stored under ``raw/year=2024/month=12/day=31/hour=23/minute=05`` (Hive-style layout) or
``raw/2024/12/31/23/05`` (plain layout). The path encodes the partition start in local time.
"""

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.columns import ColumnOrName, to_column

DATA_FOLDER = "raw"
DATA_SUFFIX = ".json"
FOLDER_KEYS = ("year", "month", "day", "hour", "minute")

_PLAIN_FOLDER = r"\d{4}/\d\d/\d\d/\d\d/\d\d"
_KEYED_FOLDER = r"year=\d{4}/month=\d\d/day=\d\d/hour=\d\d/minute=\d\d"
_TIMED_PATH = rf"\A{DATA_FOLDER}/({_PLAIN_FOLDER}|{_KEYED_FOLDER})/[^/]*\z"


@dataclass(frozen=True)
class Layout:
    """The partition interval, and the time zone and path style used for new partition folders."""

    width: timedelta = times.FIVE_MINUTES
    zone: str = "America/Bogota"
    plain: bool = False

    def __post_init__(self):
        if self.width < times.MINUTE or self.width % times.MINUTE:
            raise ValueError(f"a lake folder spans whole minutes, not {self.width}")

    def folder_at(self, start: ColumnOrName) -> Column:
        """Return the partition folder starting at ``start``, e.g. ``year=2024/.../minute=05``."""
        return F.regexp_replace(
            times.format_local_time(start, self.zone),
            r"\A\+?(\d+)-(\d+)-(\d+) (\d+):(\d+).*",
            (
                "$1/$2/$3/$4/$5"
                if self.plain
                else "year=$1/month=$2/day=$3/hour=$4/minute=$5"
            ),
        )

    def folder_for(self, epoch_ms: ColumnOrName) -> Column:
        """Return the partition folder for an envelope received at ``epoch_ms``."""
        return self.folder_at(times.bucket_of_millis(epoch_ms, self.width))

    def folder_start(self, path: ColumnOrName) -> Column:
        """Parse the partition start time from a file path; null if it matches neither layout."""
        tokens = F.split(F.regexp_extract(path, _TIMED_PATH, 1), r"\D+")
        parts = [
            F.try_element_at(tokens, F.lit(i)).try_cast("int") for i in range(-5, 0)
        ]
        return F.try_make_timestamp_ltz(*parts, F.lit(0), F.lit(self.zone))


def folder_name_variants(folder: str) -> tuple[str, str]:
    """Return the plain and Hive-style names of a partition folder."""
    values = re.findall(r"\d+", folder)
    return "/".join(values), "/".join(map("=".join, zip(FOLDER_KEYS, values)))


def parent_path(path: ColumnOrName) -> Column:
    """Return the part of a path before its last slash."""
    return F.regexp_replace(path, r"(\A|/)[^/]*\z", "")


def extract_time_folder(path: ColumnOrName) -> Column:
    """Extract the partition folder from a file path, preserving its layout."""
    return F.regexp_extract(path, _TIMED_PATH, 1)


def is_data_file(path: ColumnOrName) -> Column:
    """Check whether a path is a data file that should be loaded."""
    return to_column(path).endswith(DATA_SUFFIX)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""
