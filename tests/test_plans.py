"""Publish gate, resumable backfill, bronze landing and live merge laws."""

from datetime import datetime, timezone
from aqlake.operators import silver as S
from aqlake.plans import backfill as BF
from aqlake.plans import layers
from aqlake.session import new_run_dir
from aqlake.sources.tables import read_table
from tests.builders import factors_df, reading, readings_df, utc

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_backfill_resumes_and_equals_one_shot(spark, small):
    r, f = read_table(spark, small, "readings"), read_table(spark, small, "unit_factors")
    root = new_run_dir(spark, "test-backfill")
    assert BF.archive_backfill(spark, r, f, root, 2025, stop_after=5) == 5
    assert BF.archive_backfill(spark, r, f, root, 2025) == 7
    assert BF.archive_backfill(spark, r, f, root, 2025) == 0
    want = rows(S.clean_readings(r, f))
    assert rows(layers.read_silver(spark, root)) == want


def test_backfill_reads_the_archive_once(spark):
    root, reads = new_run_dir(spark, "test-one-read"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    given = readings_df(spark, [reading(m, 1, 5.0, utc(2025, m, 1), utc(2025, m, 1)) for m in (1, 5, 12)])
    counted = given.mapInArrow(count, given.schema)
    assert BF.archive_backfill(spark, counted, factors_df(spark), root, 2025) == 12
    assert reads.value == 3 and layers.read_silver(spark, root).count() == 3


def test_only_the_given_dates_are_replaced(spark):
    root, f = new_run_dir(spark, "test-only"), factors_df(spark)
    days = [utc(2025, 1, d) for d in (1, 2, 3)]
    before = [reading(i, 1, 5.0, at, at) for i, at in enumerate(days)] + [reading(9, 1, 5.0, None, days[0], local="none")]
    assert layers.write_silver(readings_df(spark, before), f, root) == 4
    after = [reading(10 + i, 1, 6.0, at, at) for i, at in enumerate(days[:2])]
    assert layers.write_silver(readings_df(spark, after), f, root, only=[days[1].date(), days[2].date()]) == 1
    assert {r["reading_id"] for r in layers.read_silver(spark, root).collect()} == {0, 11}
    assert layers.read_quarantine(spark, root).count() == 1
    layers.write_silver(readings_df(spark, after), f, root, only=[None])
    assert layers.read_silver(spark, root).count() == 2 and layers.read_quarantine(spark, root).count() == 0


def test_rerun_keeps_rejected_rows_without_a_time(spark):
    root, at = new_run_dir(spark, "test-no-time"), utc(2025, 1, 1)
    given = [reading(1, 1, 5.0, at, at), reading(2, 1, 5.0, None, at, local="none")]
    for _ in range(2):
        layers.write_silver(readings_df(spark, given), factors_df(spark), root)
        assert layers.read_quarantine(spark, root).count() == 1
    layers.write_silver(readings_df(spark, given[:1]), factors_df(spark), root, start=at.date())
    assert layers.read_quarantine(spark, root).count() == 1
    layers.write_silver(readings_df(spark, given[:1]), factors_df(spark), root)
    assert layers.read_quarantine(spark, root).count() == 0


def test_rerun_leaves_no_stale_rows(spark):
    f = factors_df(spark)
    day = [utc(2025, 1, d, 5) for d in (1, 2, 3)]
    good = [reading(i, i, 10.0, t, utc(2025, 1, 4)) for i, t in enumerate(day, 1)]
    bad = [reading(i, i, -1.0, t, utc(2025, 1, 4)) for i, t in enumerate(day, 1)]
    root = new_run_dir(spark, "test-rerun")
    for rows_in, n_silver in (([good[0], bad[1], good[2]], 2), ([bad[0], good[1]], 1)):
        layers.write_silver(readings_df(spark, rows_in), f, root)
        assert layers.read_silver(spark, root).count() == n_silver
        assert layers.read_quarantine(spark, root).count() == len(rows_in) - n_silver


def test_classification_does_not_depend_on_the_join(spark, small, monkeypatch):
    r, f = read_table(spark, small, "readings"), read_table(spark, small, "unit_factors")
    want = S.clean_readings(r, f).count()
    monkeypatch.setattr(S, "bounded_broadcast", lambda df, *a, **k: df.hint("merge"))
    kept = S.classify_readings(r, f).where("reason is null")
    assert kept.count() == want == kept.select(*S.READING_KEY).distinct().count()


def check(name, kind, column, severity, low=None, high=None):
    return {"check_name": name, "kind": kind, "column_list": column, "severity": severity, "min_value": low,
            "max_value": high, "parameter": None}
