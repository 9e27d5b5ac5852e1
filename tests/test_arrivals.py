"""Daily loads, estimates and formats of the feed against plain loops. All rows are made up for the tests."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from geoledger.operators import arrivals
from geoledger.operators import validation as V
from geoledger.operators.trends import emerging_terms

RAW = "id string, occurrence_date string, category string, description string, city_name string, state_code string, " \
      "latitude string, longitude string, source_file string, received_at timestamp_ntz"


def feed(seed, n=120, days=12):
    rng, start = random.Random(seed), datetime(2024, 5, 1)
    return [(rng.choice([None, "0", "0", "x", *map(str, range(1, 60))]), rng.choice(["2024-05-01", "2024-05-01", "soon"]), "leak", f"report {i}",
             "Town", "SP", "-10.5", "-50.25", "f", start + timedelta(hours=rng.randint(0, 24 * days))) for i in range(n)]


def rows_of(df):
    return Counter(tuple(r[c] for c in ("id", "occurrence_date", "category", "description", "latitude")) for r in df.collect())


def test_past_tables_are_restored(spark, tmp_path):
    rows = feed(1)
    raw = spark.createDataFrame(rows, RAW)
    days, changes = arrivals.replay(spark, raw, "replayed_feed", str(tmp_path / "replay"))
    loads = {r.arrival_date: r for r in arrivals.daily_loads(days, changes).collect()}
    assert set(loads) == {r[9].date() for r in rows} and sum(r.withdrawn for r in loads.values()) > 0
    before = Counter()
    for day, load in sorted(loads.items()):
        clean = rows_of(V.validate(spark.createDataFrame([r for r in rows if r[9].date() <= day], RAW)))
        assert rows_of(arrivals.clean_as_of(changes, str(day))) == clean
        assert (load.received, load.added, load.withdrawn, load.clean_rows) == (
            sum(r[9].date() == day for r in rows), (clean - before).total(), (before - clean).total(), clean.total())
        before = clean


def test_stopped_replay_goes_on(spark, tmp_path):
    raw, root = spark.createDataFrame(feed(2), RAW), str(tmp_path / "replay")
    whole = arrivals.daily_loads(*arrivals.replay(spark, raw, "whole_replay", root)).collect()
    arrivals.TB.replace(spark, "stopped_replay_days", arrivals.arrival_days(raw), root)
    first = arrivals.TB.current_version(spark, "stopped_replay_days")
    for _ in range(2):
        assert sorted(arrivals.daily_loads(*arrivals.replay(spark, raw, "stopped_replay", root)).collect()) == sorted(whole)
    assert arrivals.TB.current_version(spark, "stopped_replay_days") == first


def test_replay_of_an_empty_feed(spark, tmp_path):
    tables = arrivals.replay(spark, spark.createDataFrame([], RAW), "empty_replay", str(tmp_path / "replay"))
    assert arrivals.daily_loads(*tables).collect() == []


def test_nowcast_by_hand(spark):
    def report(i, day, lag, city="Town"):
        return (str(i), str(day), "leak", None, city, "SP", "-10", "-50", "f", datetime.combine(day, datetime.min.time()) + timedelta(lag))
    end = date(2024, 6, 10)
    # Ten days ago two of three reports came at once and one a day later; on the last day two came at once.
    old = end - timedelta(10)
    rows = [report(1, old, 0), report(2, old, 0), report(3, old, 1), report(4, end, 0), report(5, end, 0), report(6, end, 2),
            report(7, end, -1), report(8, end, 1, "Later"), report(1, old, 0)]
    found = {r.occurrence_date: r for r in arrivals.nowcast_daily_counts(spark.createDataFrame(rows, RAW), str(end), days=3).collect()}
    assert sorted(found) == [end - timedelta(d) for d in (3, 2, 1, 0)]
    assert (found[end].reported, found[end].expected, found[end].final_reports) == (2, 3.0, 3)
    assert all((r.reported, r.expected, r.final_reports) == (0, 0.0, 0) for day, r in found.items() if day != end)


def test_formats(spark):
    texts = [" São José", "2024-1-5", " \t7a8", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(arrivals.written_format("t")).collect()
    assert [r[0] for r in found] == [" a a", "9999-9-9", "  9a9", "", None]


def test_drift_skips_months_without_rows(spark):
    def row(value, month):
        return (value, None, None, None, None, None, None, None, "f", datetime(2024, month, 2))
    raw = spark.createDataFrame([row("1", 1), row("12", 1), row("3", 4), row("x", 4), row("12", 5), row("4", 5)], RAW)
    found = arrivals.feed_format_drift(raw, ("id",)).orderBy("month").collect()
    assert [(r.month.month, r.rows, r.formats, r.new_formats, r.new_rows, r.drift) for r in found] == [
        (1, 2, 2, 2, 2, None), (4, 2, 2, 1, 1, 0.5), (5, 2, 2, 0, 0, 0.5)]


def test_new_word_is_found_once(spark):
    rows = [(date(2024, 1, 1) + timedelta(7 * week), f"lamp dark {'Sinkhole sinkhole' if week == 9 and i < 6 else 'street'}")
            for week in range(12) for i in range(20)] + [(None, "sinkhole"), (date(2024, 3, 4), None)]
    found = emerging_terms(spark.createDataFrame(rows, "occurrence_date date, description string")).collect()
    assert [(r.week, r.word, r.reports, r.earlier_reports) for r in found] == [(date(2024, 3, 4), "sinkhole", 6, 0)]
    assert found[0].score == pytest.approx(28.1775, abs=1e-4)
