"""Daily counting against a brute-force count in plain Python, on pickup texts made up for
the test: valid times, junk sharing a valid time's day text, impossible dates, padding,
zone suffixes and both window bounds."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from daymart.config import HAIL, STUDY_WINDOW, YELLOW
from daymart.operators.series import activity_file_day_counts, daily_activity

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?")


def python_day(text):
    """Plain-Python statement of the usable-pickup rule."""
    if text is None:
        return None
    t = text.strip(" ")
    if not SHAPE.fullmatch(t):
        return None
    try:
        stamp = dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return stamp.date()


days = st.dates(min_value=dt.date(2020, 2, 25), max_value=dt.date(2020, 7, 3))
valid = st.builds(
    lambda d, h, m, s, frac: f"{d.isoformat()} {h:02d}:{m:02d}:{s:02d}{frac}",
    days,
    st.integers(0, 23),
    st.integers(0, 59),
    st.integers(0, 59),
    st.sampled_from(["", ".5", ".123456"]),
)
near = st.one_of(
    valid.map(lambda t: t + " EST"),
    valid.map(lambda t: t.replace(" ", "T")),
    valid.map(lambda t: "  " + t + " "),
    valid.map(lambda t: t[:-2] + "61"),
    days.map(lambda d: f"{d.isoformat()} 25:00:00"),
    st.sampled_from(["2020-04-31 12:00:00", "2020-02-30 01:00:00", "2020-3-1 1:02:03", "", "   ", "N/A"]),
    st.none(),
)
texts = st.lists(st.one_of(valid, near), min_size=1, max_size=60)
codes = st.sampled_from(["HV0003", "HV0005", "HV0004", "hv0003", None])


def expected(rows):
    counts = Counter()
    for label, text in rows:
        day = python_day(text)
        if label is not None and day is not None and STUDY_WINDOW.after < day < STUDY_WINDOW.before:
            counts[(label, day)] += 1
    return counts


@settings(max_examples=25, deadline=None)
@given(texts, st.lists(st.tuples(codes, st.one_of(valid, near)), max_size=40))
def test_daily_activity_matches_brute_force(spark, yellow_texts, hail_rows):
    yellow = spark.createDataFrame([(t, "f.csv") for t in yellow_texts], "tpep_pickup_datetime string, source_file string")
    hail = spark.createDataFrame(
        [(c, t, "g.csv") for c, t in hail_rows], "hvfhs_license_num string, pickup_datetime string, source_file string"
    )
    tables = {"yellow_trips": yellow, "hail_trips": hail}
    got = Counter(
        {(r["economic_item"], r["day"]): r["trips"] for r in daily_activity(tables, (YELLOW, HAIL), STUDY_WINDOW).collect()}
    )
    labels = dict(HAIL.code_labels)
    want = expected([("Yellow taxi", t) for t in yellow_texts]) + expected(
        [(labels.get(c), t) for c, t in hail_rows]
    )
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a.csv", "b.csv"]), st.one_of(valid, near)), min_size=1, max_size=60))
def test_file_counts_sum_to_all_usable_days(spark, rows):
    yellow = spark.createDataFrame([(t, f) for f, t in rows], "tpep_pickup_datetime string, source_file string")
    got = Counter()
    for r in activity_file_day_counts({"yellow_trips": yellow}, (YELLOW,)).collect():
        got[(r["source_file"], r["day"])] += r["trips"]
    want = Counter((f, python_day(t)) for f, t in rows if python_day(t) is not None)
    assert got == want
