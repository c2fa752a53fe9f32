"""Profiles of raw deliveries over a few rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from visitlens.config import MEASURES
from visitlens.operators import quality
from visitlens.sources.tables import VISIT_COUNTS


@pytest.fixture(scope="module")
def raw(spark):
    def row(name, unit, state, year, visits, file="a.csv", point="1"):
        known = dict(park_name=name, unit_code=unit, state=state, year=year, month=1, count_point=point, source_file=file, recreation_visits=visits)
        return tuple((known | {"loaded_at": datetime(2024, 1, 1)}).get(c) for c in VISIT_COUNTS.fieldNames())

    rows = [
        row("Alder", "A", "XX", 2000, "1,0"),
        row("Alder", "A", "XX", 2000, "1,0"),
        row("Alder ", "A", None, 2004, "1*x*"),
        row("Birch", "B", None, 2004, "N/A", point=None),
        row("Birch", "B", None, 2005, None, "b.csv"),
        row("Birch", "B", None, 2004, "7", "b.csv", point=None),
        row("Cedar", "C", "XX", 2006, "$ 5"),
    ]
    return spark.createDataFrame(rows, VISIT_COUNTS)


def rows(frame) -> set[tuple]:
    return {tuple(r) for r in frame.collect()}


def test_profile(raw):
    assert rows(quality.visitation_profile(raw)) == {(7, len(VISIT_COUNTS), 4, 3, 3, 2000, 2006, 2)}


def test_repeated_keys_tell_copies_from_conflicts(raw):
    """A missing count point is a key like any other."""
    assert rows(quality.visit_duplicate_keys(raw)) == {("A", 2000, 1, "1", 2, 1, False), ("B", 2004, 1, None, 2, 2, True)}


def test_missing_states(raw):
    assert rows(quality.missing_attribute_units(raw)) == {("A", 1, 2004, 2004, False), ("B", 3, 2004, 2005, True)}


def test_names_seen_on_one_side_of_the_cut(raw):
    assert rows(quality.presence_shift(raw)) == {("Alder", "only_before", 2000, 2004, 1), ("Cedar", "only_after", 2006, 2006, 1)}


def test_odd_characters(raw):
    found = rows(quality.odd_characters(raw))
    assert found == {("recreation_visits", c, n, 1) for c, n in (("*", 2), ("x", 1), ("N", 1), ("/", 1), ("A", 1))}


def test_null_counts(raw):
    found = {c: (n, total) for _, c, n, total in rows(quality.null_counts(raw, "raw"))}
    assert found["state"] == (4, 7) and found["recreation_visits"] == (1, 7) and found[MEASURES[1]] == (7, 7) and found["year"] == (0, 7)


def test_sample_does_not_depend_on_partitions(spark):
    numbers = spark.range(20_000)
    once = rows(quality.sample_rows(numbers, ["id"], 0.1, 1))
    assert once == rows(quality.sample_rows(numbers.repartition(7), ["id"], 0.1, 1)) != rows(quality.sample_rows(numbers, ["id"], 0.1, 2))
    assert 1_800 < len(once) < 2_200
