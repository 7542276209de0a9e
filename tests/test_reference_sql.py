"""Jobs compared with their DuckDB reference SQL over the sf0.001 tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from spcflow.plans import history

CASES = [
    ("latest_per_reading", history.latest_per_reading, history.LATEST_PER_READING_SQL),
    ("stored_flag_audit", history.stored_flag_audit, history.STORED_FLAG_AUDIT_SQL),
    ("daily_metric_drift", history.daily_metric_drift, history.DAILY_METRIC_DRIFT_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value + 1e-9, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sensor_metrics AS SELECT * FROM "
                f"read_parquet('{tables_dir}/sensor_metrics.parquet')")
    got = job(spark, tables_dir)
    cols = ", ".join(f'"{c}"' for c in got.columns)
    expected = [tuple(_norm(v) for v in row)
                for row in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()]
    actual = [tuple(_norm(v) for v in row) for row in got.collect()]

    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    assert sorted(actual, key=key) == sorted(expected, key=key)
