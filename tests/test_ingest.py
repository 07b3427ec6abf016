"""Paged fetch on executors with a made-up in-memory API."""

import json
import sys

from pyspark import cloudpickle

from aqlake.sources.ingest import ingest_pages
from tests.builders import utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT = 2


def fake_fetch(request, row):
    """Made up for the test: location 1 has 3 records (two pages), location 2
    answers 429 once per page, location 3 always fails with 500."""
    loc, page = int(request["locations_id"]), int(request["page"])
    seen = row.setdefault("_calls", {})
    seen[page] = seen.get(page, 0) + 1
    if loc == 3:
        return 500, "<html>upstream error</html>"
    if loc == 2 and seen[page] == 1:
        return 429, '{"error": "Too Many Requests"}'
    n = {1: [2, 1], 2: [1]}[loc]
    count = n[page - 1] if page <= len(n) else 0
    results = [{"reading_id": page * 10 + i, "value": 1.0} for i in range(count)]
    return 200, json.dumps({"page": page, "limit": LIMIT, "results": results})


def test_paging_retries_and_error_rows(spark):
    w = utc(2025, 12, 31, 5)
    work = spark.createDataFrame([(1, w, utc(2025, 12, 31, 6)), (2, w, utc(2025, 12, 31, 6)),
                                  (3, w, utc(2025, 12, 31, 6))],
                                 "location_id bigint, window_start timestamp, window_end timestamp")
    out = ingest_pages(work, fake_fetch, utc(2026, 1, 1), limit=LIMIT, retries=3,
                       rate_per_s=1e6, backoff_s=0.0, sleep=lambda s: None).collect()
    by_loc = {}
    for r in out:
        by_loc.setdefault(r["location_id"], []).append((r["page"], r["attempt"], r["http_status"]))
    assert sorted(by_loc[1]) == [(1, 1, 200), (2, 1, 200)]
    assert sorted(by_loc[2]) == [(1, 1, 429), (1, 2, 200)]
    assert sorted(by_loc[3]) == [(1, 1, 500), (1, 2, 500), (1, 3, 500)]
    assert all(r["request"]["limit"] == str(LIMIT) for r in out)


def test_backfill_windows_cover_span_exactly(spark):
    from datetime import date

    from aqlake.sources.ingest import backfill_windows
    from tests.builders import LISTING_SCHEMA
    rows = [(loc, d, utc(d.year, d.month, d.day, 3), "made-up", "c", "r", 50.0, 19.0,
             "active", 1, "pm10", "ug/m3")
            for loc, d in [(1, date(2025, 1, 30)), (1, date(2025, 3, 2)), (2, date(2025, 6, 5))]]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    for chunk in ("month", "day"):
        got = backfill_windows(listing, utc(2025, 1, 1), utc(2026, 1, 1), chunk).collect()
        for loc, (a, b) in {1: (utc(2025, 1, 30), utc(2025, 3, 3)),
                            2: (utc(2025, 6, 5), utc(2025, 6, 6))}.items():
            spans = sorted((r["window_start"], r["window_end"]) for r in got
                           if r["location_id"] == loc)
            assert spans[0][0] == a.replace(tzinfo=None)
            assert spans[-1][1] == b.replace(tzinfo=None)
            assert all(x[1] == y[0] for x, y in zip(spans, spans[1:]))
    months = [r for r in backfill_windows(listing, utc(2025, 1, 1), utc(2026, 1, 1)).collect()
              if r["location_id"] == 1]
    assert len(months) == 3
