"""Each query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from aqlake import jobs
from aqlake.oracles import ORACLE_SQL
from tests.frames import diff, duck_rows, spark_rows

# Copies tied on the whole delivery order may differ in the spelling of their
# pollutant; which copy is quarantined is then arbitrary, so that column is
# compared normalized.
NORMALIZE_PARAMETER = {"quarantine_split"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    cols = df.columns
    a = spark_rows(df, cols)
    b = duck_rows(small, ORACLE_SQL[name], cols)
    if name in NORMALIZE_PARAMETER:
        i = cols.index("parameter")

        def fix(rows):
            return [r[:i] + (r[i].strip().lower() if r[i] else r[i],) + r[i + 1:] for r in rows]
        a, b = fix(a), fix(b)
    only_spark, only_sql = diff(a, b)
    assert not only_spark and not only_sql, (only_spark, only_sql)
