"""Estimated and measured funnels."""

from __future__ import annotations

import datetime as dt
import random

from tillroll.operators import funnel


def clean_with_payers(spark, n: int):
    return spark.createDataFrame([(str(i), "2011-01") for i in range(n)], "customer_id string, year_month string")


def test_estimate_truncates_each_stage(spark):
    got = [r["users"] for r in funnel.funnel_estimate(clean_with_payers(spark, 100)).orderBy("stage_no").collect()]
    assert got == [1288, 876, 438, 263, 100]


def test_estimate_truncates_once(spark):
    est = funnel.funnel_estimate(clean_with_payers(spark, 100), truncate="final")
    assert [r["users"] for r in est.orderBy("stage_no").collect()] == [1289, 877, 438, 263, 100]


def test_rates_and_summary(spark):
    est = funnel.funnel_estimate(clean_with_payers(spark, 100))
    rates = funnel.funnel_rates(est).collect()
    assert [r["overall_pct"] for r in rates] == [100.0, 68.0, 34.0, 20.4, 7.8]
    assert [r["step_pct"] for r in rates] == [100.0, 68.0, 50.0, 60.0, 38.0]
    assert [r["flagged"] for r in rates] == [False, False, False, False, True]
    summary = funnel.funnel_summary(est).first()
    assert tuple(summary) == (100, 40.0, 7.8)


def test_no_payers_gives_zeros(spark):
    got = funnel.funnel_estimate(clean_with_payers(spark, 0)).collect()
    assert [r["users"] for r in got] == [0, 0, 0, 0, 0]


def brute_force(events, by):
    groups = {}
    for e in events:
        groups.setdefault((e[by] if by else None, e["session_id"]), []).append(e)
    counts = {}
    for (g, _), evs in groups.items():
        prev = None
        for i, stage in enumerate(funnel.STAGES):
            ts = [e["event_ts"] for e in evs if e["event_type"] == stage and (i == 0 or e["event_ts"] > prev)]
            if not ts:
                break
            prev = min(ts)
            counts[(g, i + 1)] = counts.get((g, i + 1), 0) + 1
    return counts


def made_up_events(seed: int = 7):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    types = funnel.STAGES + ["search", "error"]
    rows = []
    for i in range(400):
        session = f"s{rng.randint(0, 60)}"
        rows.append({
            "event_id": i, "session_id": session, "event_type": rng.choice(types),
            "event_ts": start + dt.timedelta(minutes=rng.randint(0, 300)),
            "device": rng.choice(["web", "ios", None]),
        })
    return rows + rows[:25]  # repeated deliveries


def test_events_funnel_matches_brute_force(spark):
    events = made_up_events()
    df = spark.createDataFrame(events, "event_id long, session_id string, event_type string, "
                                       "event_ts timestamp_ntz, device string")
    got = {(r["stage_no"]): r["users"] for r in funnel.funnel_from_events(df).collect()}
    expected = brute_force(events, None)
    assert got == {s: expected.get((None, s), 0) for s in range(1, 6)}
    by_device = {(r["device"], r["stage_no"]): r["users"] for r in funnel.funnel_from_events(df, by=["device"]).collect()}
    expected = brute_force(events, "device")
    assert {k: v for k, v in by_device.items() if v} == expected
    assert any(k[0] is None for k in by_device)
