"""Streaming jobs on made-up arrivals: restarts lose and double nothing, and
running results end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tillroll.operators import cleaning, funnel, sales
from tillroll.sources.tables import ORDER_LINES_SCHEMA, SITE_EVENTS_SCHEMA
from tillroll.streaming import jobs as S

T = dt.datetime


def made_up_lines(seed: int = 3, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T(2023, rng.randint(1, 4), rng.randint(1, 28), rng.randint(0, 23))
        rows.append((
            rng.choice([f"{1000 + i // 3}", f"C{1000 + i}", None]) if i % 17 == 0 else f"{1000 + i // 3}",
            rng.choice(["A", "B", "C"]), "ITEM", rng.choice([1, 2, 3, -1, 0, None]) if i % 11 == 0 else rng.randint(1, 9),
            ts, rng.choice([1.5, 2.0, float("nan"), 0.0]) if i % 13 == 0 else 1.25,
            None if i % 19 == 0 else str(rng.randint(1, 30)), "UK",
            ts + dt.timedelta(hours=rng.choice([1, 2, 60, 500])),
        ))
    return rows


def run_twice(spark, tmp_path, rows, schema, arrival_index, start):
    landing = str(tmp_path / "landing")
    ordered = sorted(rows, key=lambda r: r[arrival_index])
    half = len(ordered) // 2
    for part in (ordered[:half], ordered[half:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        queries = start(landing)
        for q in queries if isinstance(queries, tuple) else (queries,):
            q.awaitTermination()


@pytest.fixture(scope="module")
def lines():
    return made_up_lines()


def test_clean_stream_is_exactly_once(spark, tmp_path, lines):
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, lines, ORDER_LINES_SCHEMA, 8, lambda src: S.start_clean_lines(spark, src, table, ckpt))
    batch = S.kept_lines(spark.createDataFrame(lines, ORDER_LINES_SCHEMA))
    assert sorted(map(str, spark.read.parquet(table).collect())) == sorted(map(str, batch.collect()))


def test_quarantine_counts_match_audit(spark, tmp_path, lines):
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, lines, ORDER_LINES_SCHEMA, 8, lambda src: S.start_quarantine(spark, src, table, ckpt))
    got = {r["reason"]: r["count"] for r in spark.read.parquet(table).groupBy("reason").count().collect()}
    audit = cleaning.cleaning_audit(spark.createDataFrame(lines, ORDER_LINES_SCHEMA)).collect()
    assert got == {r["rule"]: r["removed"] for r in audit if r["step"] <= 4 and r["removed"]}


def test_monthly_stream_equals_batch(spark, tmp_path, lines):
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, lines, ORDER_LINES_SCHEMA, 8,
              lambda src: S.start_monthly_sales(spark, src, state, ckpt))
    batch = sales.monthly_sales(S.kept_lines(spark.createDataFrame(lines, ORDER_LINES_SCHEMA)))
    assert [tuple(r) for r in S.read_monthly_sales(spark, state).collect()] == [tuple(r) for r in batch.collect()]


def made_up_events(seed: int = 9):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        ts = T(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 600))
        received = ts + dt.timedelta(minutes=rng.choice([0, 1, 2, 600, 3000]))
        rows.append((i, ts, f"s{rng.randint(0, 40)}", None, rng.choice(funnel.STAGES), None, "web", "UK", received))
    repeats = [r[:8] + (r[8] + dt.timedelta(days=3),) for r in rows[:30]]
    return rows + repeats


def test_dedupe_keeps_first_delivery(spark, tmp_path):
    events = made_up_events()
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, events, SITE_EVENTS_SCHEMA, 8,
              lambda src: S.start_dedupe_events(spark, src, table, ckpt))
    got = [(r["event_id"], r["received_at"]) for r in S.read_unique_events(spark, table).collect()]
    expected = {}
    for r in events:
        expected[r[0]] = min(expected.get(r[0], r[8]), r[8])
    assert sorted(got) == sorted(expected.items())


def test_event_funnel_stream_equals_batch(spark, tmp_path):
    events = made_up_events()
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_twice(spark, tmp_path, events, SITE_EVENTS_SCHEMA, 8,
              lambda src: S.start_event_funnel(spark, src, state, ckpt))
    batch = funnel.funnel_from_events(spark.createDataFrame(events, SITE_EVENTS_SCHEMA))
    assert [tuple(r) for r in S.read_event_funnel(spark, state).collect()] == \
        [tuple(r) for r in batch.orderBy("stage_no").collect()]


def test_session_times_use_built_in_aggregates(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(8)]
    events = [("s", "visit", at[2]), ("s", "browse", at[1]), ("s", "browse", at[4]), ("s", "browse", at[3]), ("s", "browse", at[3]),
              ("s", "cart", at[3]), ("s", "checkout", at[5]), ("u", "browse", at[1])]
    times = S.session_times(spark.createDataFrame(events, "session_id string, event_type string, event_ts timestamp_ntz"))
    assert sorted(tuple(r) for r in times.collect()) == [("s", at[2], at[3], None, None, None), ("u", None, None, None, None, None)]
