"""Job configuration: which logs count as which activity, which file holds the events,
and which days are studied.

The taxi and case-count job is one configuration of these dataclasses (``TAXI_COVID``);
other activities and events plug in the same way without code changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """Days strictly between two bounds; both bound days are excluded."""

    after: dt.date
    before: dt.date

    @property
    def span(self) -> int:
        """Days from ``after`` to ``before``; the window holds ``span - 1`` days."""
        return (self.before - self.after).days

    def contains(self, day: Column) -> Column:
        """True when ``day`` lies inside the window; NULL days are never inside.

        With d = days since ``after``, inside means 0 < d < span, written as
        |2d - span| < span so that ``day`` appears once. ``day`` is usually the parsed
        pickup text, and Spark copies it into every place a filter mentions it; one
        mention keeps the parse to a single evaluation per row in the filter.
        """
        offset = F.datediff(day, F.lit(self.after))
        return F.abs(offset * 2 - F.lit(self.span)) < F.lit(self.span)

    @property
    def first_day(self) -> dt.date:
        return self.after + dt.timedelta(days=1)

    @property
    def last_day(self) -> dt.date:
        return self.before - dt.timedelta(days=1)

    def contains_day_text(self, day_text: Column) -> Column:
        """True when ``yyyy-MM-dd`` day text lies inside the window, compared as text.

        For the day text of a usable pickup (four-digit year, zero-padded) text order is
        day order, so this needs no parse; other text may pass or fail, and is discounted
        later by the usable-pickup count.
        """
        return (day_text > F.lit(self.after.isoformat())) & (day_text < F.lit(self.before.isoformat()))

    def may_contain_raw_text(self, raw: Column) -> Column:
        """A test on the untrimmed pickup text that every usable pickup inside the window
        passes, simple enough to reach the Parquet scan as a pushed filter, so row groups
        and files whose statistics lie outside the window are skipped unread.

        Such a pickup's text either starts with its day, which lies between the window's
        first day and ``before`` as text, or with the spaces that trimming removes, which
        sort below '!'. Rows passing it still go through the exact test.
        """
        inside = (raw >= F.lit(self.first_day.isoformat())) & (raw < F.lit(self.before.isoformat()))
        return inside | (raw < F.lit("!"))

    def calendar(self) -> Column:
        """An array column of every day inside the window, in order."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))


@dataclass(frozen=True)
class ActivitySource:
    """A log of activity rows, one row per trip, with a text time column.

    Either ``label`` names the single activity the whole log holds, or ``code_column``
    and ``code_labels`` split a shared log into several labelled activities by an exact
    code match; rows whose code is not listed are dropped.
    """

    table: str
    time_column: str
    label: str | None = None
    code_column: str | None = None
    code_labels: tuple[tuple[str, str], ...] = ()
    file_column: str | None = "source_file"

    def __post_init__(self) -> None:
        if (self.label is None) == (not self.code_labels):
            raise ValueError(f"{self.table}: give either a label or code_labels, not both")
        if self.code_labels and not self.code_column:
            raise ValueError(f"{self.table}: code_labels need a code_column")

    @property
    def labels(self) -> tuple[str, ...]:
        if self.label is not None:
            return (self.label,)
        return tuple(label for _, label in self.code_labels)


@dataclass(frozen=True)
class EventSource:
    """A daily event file: one row per day, with month/day/year day text and one or more
    count columns, each of which is its own labelled event series."""

    table: str
    day_column: str
    counts: tuple[tuple[str, str], ...]  # (event label, count column)
    day_pattern: str = "M/d/yyyy"

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for label, _ in self.counts)


@dataclass(frozen=True)
class StarConfig:
    """Everything the star-schema job needs: activities, events and the study window."""

    activities: tuple[ActivitySource, ...]
    events: tuple[EventSource, ...]
    window: DateWindow

    def __post_init__(self) -> None:
        if not self.activities or not self.events:
            raise ValueError("a configuration needs at least one activity and one event")
        labels = self.activity_labels + self.event_labels
        repeated = sorted({label for label in labels if labels.count(label) > 1})
        if repeated:
            raise ValueError(f"labels must be distinct, repeated: {', '.join(repeated)}")
        if self.window.span < 2:
            raise ValueError("the window holds no day")

    @property
    def activity_labels(self) -> tuple[str, ...]:
        return tuple(label for source in self.activities for label in source.labels)

    @property
    def event_labels(self) -> tuple[str, ...]:
        return tuple(label for source in self.events for label in source.labels)

    @property
    def input_tables(self) -> tuple[str, ...]:
        names = [s.table for s in self.activities] + [e.table for e in self.events]
        return tuple(dict.fromkeys(names))

    @property
    def needed_columns(self) -> dict[str, tuple[str, ...]]:
        """By table, the columns of the logs and event files that the job can't do without."""
        needed: dict[str, tuple[str, ...]] = {}
        for a in self.activities:
            needed[a.table] = needed.get(a.table, ()) + tuple(c for c in (a.time_column, a.code_column) if c)
        for e in self.events:
            needed[e.table] = needed.get(e.table, ()) + (e.day_column, *(column for _, column in e.counts))
        return needed

    def with_window(self, after: dt.date, before: dt.date) -> StarConfig:
        return replace(self, window=DateWindow(after, before))


# The study as the taxi job defines it: the services, their licence codes, the event and
# the window (after 2020-02-29, before 2020-06-30).
YELLOW = ActivitySource("yellow_trips", "tpep_pickup_datetime", label="Yellow taxi")
GREEN = ActivitySource("green_trips", "lpep_pickup_datetime", label="Green taxi")
HAIL = ActivitySource(
    "hail_trips",
    "pickup_datetime",
    code_column="hvfhs_license_num",
    code_labels=(("HV0003", "Uber taxi"), ("HV0005", "Lyft taxi")),
)
CASES = EventSource("case_days", "date_of_interest", counts=(("COVID-19", "case_count"),))
STUDY_WINDOW = DateWindow(dt.date(2020, 2, 29), dt.date(2020, 6, 30))

TAXI_COVID = StarConfig(activities=(YELLOW, GREEN, HAIL), events=(CASES,), window=STUDY_WINDOW)

# The names of the CSV files as they are published, by table.
PUBLISHED_FILES = {
    "yellow_trips": "yellow_tripdata_*",
    "green_trips": "green_tripdata_*",
    "hail_trips": "fhvhv_tripdata_*",
    "case_days": "case-hosp-death.csv",
}
# Via, a licence code the feed carries but the study leaves out, as a fifth service.
HAIL_WITH_VIA = replace(HAIL, code_labels=HAIL.code_labels + (("HV0004", "Via taxi"),))
TAXI_COVID_WITH_VIA = replace(TAXI_COVID, activities=(YELLOW, GREEN, HAIL_WITH_VIA))

# Hospital admissions and deaths from the same daily file, as two more events.
CASES_HOSPITAL_DEATHS = replace(
    CASES,
    counts=CASES.counts
    + (("COVID-19 hospitalizations", "hospitalized_count"), ("COVID-19 deaths", "death_count")),
)
TAXI_COVID_THREE_EVENTS = replace(TAXI_COVID, events=(CASES_HOSPITAL_DEATHS,))

TRIP_TABLES = ("yellow_trips", "green_trips", "hail_trips")
