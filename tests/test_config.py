"""Configurations that cannot describe a study are refused when they are built."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from daymart.config import GREEN, TAXI_COVID, YELLOW, ActivitySource, DateWindow


def test_repeated_label_is_refused():
    twin = replace(GREEN, label="Yellow taxi")
    with pytest.raises(ValueError, match="Yellow taxi"):
        replace(TAXI_COVID, activities=(YELLOW, twin))


def test_empty_window_is_refused():
    with pytest.raises(ValueError, match="no day"):
        replace(TAXI_COVID, window=DateWindow(dt.date(2020, 3, 1), dt.date(2020, 3, 2)))


def test_source_needs_one_way_to_label():
    with pytest.raises(ValueError):
        ActivitySource("t", "c")
    with pytest.raises(ValueError):
        ActivitySource("t", "c", label="x", code_column="k", code_labels=(("a", "b"),))


def test_window_days():
    window = TAXI_COVID.window
    assert (window.first_day, window.last_day, window.span) == (dt.date(2020, 3, 1), dt.date(2020, 6, 29), 122)
