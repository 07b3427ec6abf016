"""Station history on a hand-built listing (names and coordinates made up)."""

from datetime import date

import pytest

from aqlake.operators import history as H
from aqlake.plans import snapshots as SN
from tests.builders import LISTING_SCHEMA, utc


def listing_rows():
    rows = []

    def day(d, loc, name="Station A", lat=50.123456, lon=19.5, status="active",
            sensors=(11, 12), fetch_hour=3, city="Town"):
        for s in sensors:
            rows.append((loc, d, utc(d.year, d.month, d.day, fetch_hour), name, city, "R1",
                         lat, lon, status, s, "pm10", "ug/m3"))

    d1, d2, d3, d4, d5 = (date(2025, 1, i) for i in (1, 2, 3, 4, 5))
    # Location 1: jitter and padded / decomposed names only: one version.
    day(d1, 1)
    day(d2, 1, lat=50.123457, name="  Station A ")
    day(d3, 1, sensors=(12, 11))
    day(d4, 1, name="Station A")
    day(d5, 1)
    # Location 2: renamed on d3 (listed twice that day; the later fetch counts).
    for d in (d1, d2):
        day(d, 2, name="Old")
    day(d3, 2, name="Old", fetch_hour=3)
    day(d3, 2, name="New", fetch_hour=9)
    day(d4, 2, name="New")
    day(d5, 2, name="New")
    # Location 3: gone on d3, back on d4 unchanged, then a sensor removed on d5.
    for d in (d1, d2, d4):
        day(d, 3)
    day(d5, 3, sensors=(11,))
    # Location 4: decomposed Unicode spelling of the same name (e + combining acute).
    day(d1, 4, name="Café")
    day(d2, 4, name="Café")
    return rows


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame(listing_rows(), LISTING_SCHEMA)


def test_versions(listing):
    hist = {(r["location_id"], str(r["valid_from"])): r for r in
            H.station_history(listing).collect()}
    assert sorted(hist) == [(1, "2025-01-01"), (2, "2025-01-01"), (2, "2025-01-03"),
                            (3, "2025-01-01"), (3, "2025-01-04"), (3, "2025-01-05"),
                            (4, "2025-01-01")]
    assert str(hist[(3, "2025-01-01")]["valid_to"]) == "2025-01-03"
    assert str(hist[(2, "2025-01-01")]["valid_to"]) == "2025-01-03"
    assert hist[(1, "2025-01-01")]["is_current"] is True
    assert str(hist[(4, "2025-01-01")]["valid_to"]) == "2025-01-03"
    assert hist[(3, "2025-01-05")]["sensors"] == [11]


def test_versions_never_overlap(listing):
    rows = sorted(H.station_history(listing).collect(), key=lambda r: (r[0], r[1]))
    for a, b in zip(rows, rows[1:]):
        if a["location_id"] == b["location_id"]:
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]


def test_hashdiff_law(listing):
    states = H.daily_state(listing).collect()
    for a in states:
        for b in states:
            same = all(a[c] == b[c] for c in H.STATE_COLUMNS)
            assert (a["hashdiff"] == b["hashdiff"]) == same


def test_changes_and_sensor_diff(listing):
    ch = {(r[0], str(r[1])): r[2] for r in H.station_changes(listing).collect()}
    assert ch[(3, "2025-01-03")] == "disappeared"
    assert ch[(3, "2025-01-04")] == "reappeared"
    assert ch[(2, "2025-01-03")] == "changed"
    assert ch[(1, "2025-01-01")] == "appeared"
    assert (1, "2025-01-02") not in ch
    diff = {(r[0], str(r[1])): (r[2], r[3]) for r in H.sensor_set_diff(listing).collect()}
    assert diff == {(3, "2025-01-05"): ([], [12])}


def test_daily_runs_match_batch_and_take_the_latest_fetch(spark, listing, tmp_path):
    root, cols = str(tmp_path), H.HISTORY_COLUMNS

    def rows(df):
        return sorted(map(tuple, df.select(*cols).collect()))

    early = listing.where("snapshot_date < '2025-01-03' or hour(listed_at) < 9")
    SN.start_history(spark, listing, root, date(2025, 1, 2))
    SN.apply_day(spark, early, root, date(2025, 1, 3))
    assert rows(SN.read_history(spark, root)) == rows(H.station_history(early.where("snapshot_date <= '2025-01-03'")))
    for d in (3, 4, 5):  # the third was fetched again, with a new name
        SN.apply_day(spark, listing, root, date(2025, 1, d))
    want = rows(H.station_history(listing))
    assert rows(SN.read_history(spark, root)) == want
    for refused in (date(2025, 1, 4), date(2025, 1, 6)):  # older; without a listing
        with pytest.raises(ValueError):
            SN.apply_day(spark, listing, root, refused)
    assert rows(SN.read_history(spark, root)) == want


def test_incremental_apply_matches_batch_and_rejects(spark, listing):
    states = H.daily_state(listing)
    days = sorted({r["snapshot_date"] for r in states.select("snapshot_date").collect()})
    hist = H.station_history(listing.where("snapshot_date = '2025-01-01'"))
    last = days[0]
    for d in days[1:]:
        hist = H.apply_snapshot(
            hist, states.where(states.snapshot_date == d).drop("snapshot_date"), d, last)
        last = d
    cols = H.HISTORY_COLUMNS
    want = sorted(map(tuple, H.station_history(listing).select(*cols).collect()))
    got = sorted(map(tuple, hist.select(*cols).collect()))
    assert got == want
    replay = H.apply_snapshot(hist, states.where(states.snapshot_date == last).drop(
        "snapshot_date"), last, last)
    assert sorted(map(tuple, replay.select(*cols).collect())) == want
    with pytest.raises(ValueError):
        H.apply_snapshot(hist, states.limit(0).drop("snapshot_date"), date(2025, 1, 9), last)
    with pytest.raises(ValueError):
        H.apply_snapshot(hist, states.drop("snapshot_date"), date(2024, 12, 1), last)


def test_every_day_has_an_outcome_and_a_stopped_run_goes_on(spark, listing, tmp_path, monkeypatch):
    root, cols = str(tmp_path), H.HISTORY_COLUMNS
    gap = listing.where("snapshot_date <> '2025-01-04'")  # no listing that day
    want = {date(2025, 1, 1): "applied", date(2025, 1, 2): "applied", date(2025, 1, 3): "applied",
            date(2025, 1, 4): "empty", date(2025, 1, 5): "applied"}
    assert SN.run_open_days(spark, gap.where("snapshot_date <= '2025-01-02'"), root) == 2
    log = SN._log_runs
    monkeypatch.setattr(SN, "_log_runs", lambda *args: 1 / 0)  # stops after the history, before the outcome
    with pytest.raises(ZeroDivisionError):
        SN.run_open_days(spark, gap, root)
    monkeypatch.setattr(SN, "_log_runs", log)
    assert SN.run_open_days(spark, gap, root) == 3
    assert SN.run_open_days(spark, gap, root) == 0
    runs = sorted(SN.read_runs(spark, root).collect())
    assert {r["snapshot_date"]: r["status"] for r in runs} == want
    history = H.station_history(gap)
    assert sorted(map(tuple, SN.read_history(spark, root).select(*cols).collect())) == sorted(
        map(tuple, history.select(*cols).collect()))
    still_open = 0
    for r in runs:
        opened, closed = [history.where(f"{c} = '{r['snapshot_date']}'").count() for c in ("valid_from", "valid_to")]
        still_open += opened - closed
        assert tuple(r)[2:] == (opened, closed, still_open)
    one_step = str(tmp_path / "at-once")
    SN.run_open_days(spark, gap, one_step, at_once=date(2025, 1, 4))
    assert sorted(SN.read_runs(spark, one_step).collect()) == runs
