"""Jobs whose results are also stated as SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from tickweave.operators import checkpoints as C
from tickweave.operators import launch as L
from tickweave.operators import quality as Q

CASES = [
    (L.published_job_params, L.PUBLISHED_JOB_PARAMS_SQL),
    (L.launch_effective_params, L.EFFECTIVE_PARAMS_SQL),
    (L.launch_param_conflicts, L.PARAM_CONFLICTS_SQL),
    (L.launch_mode, L.LAUNCH_MODE_SQL),
    (Q.redelivered_records, Q.REDELIVERED_RECORDS_SQL),
    (Q.producer_retry_duplicates, Q.PRODUCER_RETRY_DUPLICATES_SQL),
    (C.restart_positions, C.RESTART_POSITIONS_SQL),
    (C.replay_after_restart, C.REPLAY_AFTER_RESTART_SQL),
    (C.checkpoint_progress, C.CHECKPOINT_PROGRESS_SQL),
]
TABLES = ("launch_params", "price_feed", "tx_feed", "feed_checkpoints")


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, path).collect())
    assert got == want
