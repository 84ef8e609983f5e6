"""A small set of raw CSV logs with a known star schema, in the layout the trip and case
files are published in: header names as published, no source_file column, one file per
month. The rows are made up for these tests, including the deliberately bad ones: they
cover both window bounds, a repeated trip, blank and bad times, a time in the
daylight-saving gap, a trip filed under a later month, a stray year, unlisted and
misspelled licence codes and a zero count."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from daymart.config import ActivitySource, EventSource, StarConfig, STUDY_WINDOW

FILES = {
    "yellow_tripdata_2020-03.csv": """VendorID,tpep_pickup_datetime
1,2020-02-29 23:59:59
1,2020-03-01 00:00:00
2,2020-03-01 08:15:00
2,2020-03-01 08:15:00
1,2020-03-08 02:30:00
1,
2,not-a-time
""",
    "yellow_tripdata_2020-06.csv": """VendorID,tpep_pickup_datetime
1,2020-06-29 23:59:59
2,2020-06-30 00:00:00
2,2020-03-08 12:00:00
1,2009-01-01 00:05:00
""",
    "green_tripdata_2020-03.csv": """VendorID,lpep_pickup_datetime
2,2020-03-01 10:00:00
2,2020-03-08 10:00:00
1,2020-06-29 10:00:00
2,2020-06-29 11:00:00
""",
    "fhvhv_tripdata_2020-03.csv": """hvfhs_license_num,pickup_datetime,SR_Flag
HV0003,2020-03-01 01:00:00,
HV0003,2020-03-01 02:00:00,1
HV0003,2020-03-08 03:00:00,
HV0003,2020-06-29 04:00:00,
HV0005,2020-03-01 05:00:00,
HV0005,2020-03-08 06:00:00,
HV0005,2020-03-08 07:00:00,1
HV0005,2020-06-29 08:00:00,
HV0004,2020-03-01 09:00:00,
hv0003,2020-03-01 09:30:00,
,2020-03-01 10:00:00,
""",
    "case-hosp-death.csv": """DATE_OF_INTEREST,CASE_COUNT
02/29/2020,1
03/01/2020,0
03/08/2020,20
06/29/2020,400
06/30/2020,500
""",
}

D1, D8, D29 = dt.date(2020, 3, 1), dt.date(2020, 3, 8), dt.date(2020, 6, 29)

EXPECTED_FACT = {
    ("Yellow taxi", D1, "COVID-19", 3, 0),
    ("Yellow taxi", D8, "COVID-19", 2, 20),
    ("Yellow taxi", D29, "COVID-19", 1, 400),
    ("Green taxi", D1, "COVID-19", 1, 0),
    ("Green taxi", D8, "COVID-19", 1, 20),
    ("Green taxi", D29, "COVID-19", 2, 400),
    ("Uber taxi", D1, "COVID-19", 2, 0),
    ("Uber taxi", D8, "COVID-19", 1, 20),
    ("Uber taxi", D29, "COVID-19", 1, 400),
    ("Lyft taxi", D1, "COVID-19", 1, 0),
    ("Lyft taxi", D8, "COVID-19", 2, 20),
    ("Lyft taxi", D29, "COVID-19", 1, 400),
}

RAW_CONFIG = StarConfig(
    activities=(
        ActivitySource("yellow", "tpep_pickup_datetime", label="Yellow taxi", file_column=None),
        ActivitySource("green", "lpep_pickup_datetime", label="Green taxi", file_column=None),
        ActivitySource(
            "fhvhv",
            "pickup_datetime",
            code_column="hvfhs_license_num",
            code_labels=(("HV0003", "Uber taxi"), ("HV0005", "Lyft taxi")),
            file_column=None,
        ),
    ),
    events=(EventSource("cases", "DATE_OF_INTEREST", counts=(("COVID-19", "CASE_COUNT"),)),),
    window=STUDY_WINDOW,
)

HEADERS = {
    "yellow": ("VendorID", "tpep_pickup_datetime"),
    "green": ("VendorID", "lpep_pickup_datetime"),
    "fhvhv": ("hvfhs_license_num", "pickup_datetime", "SR_Flag"),
    "cases": ("DATE_OF_INTEREST", "CASE_COUNT"),
}


def write_files(folder: Path, changes: dict[str, str] | None = None) -> Path:
    """Write the fixture (with ``changes`` replacing whole files) into ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in {**FILES, **(changes or {})}.items():
        (folder / name).write_text(text)
    return folder


def replace_line(name: str, old: str, new: str | None) -> dict[str, str]:
    """A change to one fixture file: one line replaced, or removed when ``new`` is None."""
    lines = FILES[name].splitlines(keepends=True)
    out = [(new + "\n" if new is not None else "") if line.rstrip("\n") == old else line for line in lines]
    assert out != lines, old
    return {name: "".join(out)}
