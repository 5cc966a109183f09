"""Conversion funnels: estimated from paying customers with fixed stage rates,
or measured on the clickstream with ordered stage times.

Both return ``(by..., stage_no, stage, users)`` so the rates and summary
operators serve either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio, rnd
from tillroll.session import checkpointed

STAGES = ["visit", "browse", "cart", "checkout", "pay"]

# Conversion rates into each stage from the one above, used to estimate the
# upper stages from paying customers: checkout->pay, cart->checkout,
# browse->cart, visit->browse.
STAGE_RATES = {"checkout": 0.38, "cart": 0.60, "browse": 0.50, "visit": 0.68}


def _stage_rows(cols: dict[str, Column]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).cast("int").alias("stage_no"),
                    F.lit(stage).alias("stage"),
                    cols[stage].cast("long").alias("users"),
                )
                for i, stage in enumerate(STAGES)
            ]
        )
    )


def funnel_estimate(clean: DataFrame, by: Sequence[str] = (), truncate: str = "step",
                    rates: dict[str, float] | None = None) -> DataFrame:
    """Five stages estimated upward from distinct paying customers.

    ``truncate='step'`` rounds down after each division; ``'final'`` divides
    the paying count by the chain of rates and rounds down once per stage.
    Division is in binary double arithmetic.
    """
    r = {**STAGE_RATES, **(rates or {})}
    src = clean.filter(F.col("year_month").isNotNull()) if "year_month" in by else clean
    pay = src.groupBy(*by).agg(F.count_distinct("customer_id").alias("pay"))
    p = F.col("pay").cast("double")
    if truncate == "step":
        checkout = F.floor(p / F.lit(r["checkout"]))
        cart = F.floor(checkout.cast("double") / F.lit(r["cart"]))
        browse = F.floor(cart.cast("double") / F.lit(r["browse"]))
        visit = F.floor(browse.cast("double") / F.lit(r["visit"]))
    elif truncate == "final":
        q1 = p / F.lit(r["checkout"])
        q2 = q1 / F.lit(r["cart"])
        q3 = q2 / F.lit(r["browse"])
        q4 = q3 / F.lit(r["visit"])
        checkout, cart, browse, visit = F.floor(q1), F.floor(q2), F.floor(q3), F.floor(q4)
    else:
        raise ValueError(f"truncate must be 'step' or 'final', not {truncate!r}")
    stages = {"visit": visit, "browse": browse, "cart": cart, "checkout": checkout, "pay": F.col("pay")}
    return pay.select(*by, _stage_rows(stages))


def funnel_rates(funnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per stage: share of the first stage, conversion from the previous stage
    and loss (1 dp, half to even); flags losses above 50."""
    w = Window.partitionBy(*by).orderBy("stage_no")
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("users").over(w)
    is_first = F.col("stage_no") == 1
    out = funnel.select(
        *by,
        "stage_no",
        "stage",
        "users",
        rnd(ratio(F.col("users") * 100, first), 1).alias("overall_pct"),
        F.when(is_first, rnd(ratio(F.col("users") * 100, F.col("users")), 1))
        .otherwise(rnd(ratio(F.col("users") * 100, prev), 1))
        .alias("step_pct"),
    )
    out = out.withColumn("drop_pct", rnd(F.lit(100.0) - F.col("step_pct"), 1))
    return out.withColumn("flagged", F.coalesce(F.col("drop_pct") > 50, F.lit(False))).orderBy(*by, "stage_no")


def funnel_summary(funnel: DataFrame, by: Sequence[str] = (),
                   loss_from: str = "cart", loss_to: str = "checkout") -> DataFrame:
    """Paying users, the loss between two stages (default cart to checkout) and
    overall conversion from visit to pay, 1 dp."""

    def users(stage: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col("users")))

    per = funnel.groupBy(*by).agg(
        users("pay").alias("_pay"), users("visit").alias("_visit"),
        users(loss_from).alias("_from"), users(loss_to).alias("_to"),
    )
    return per.select(
        *by,
        F.col("_pay").cast("long").alias("paying_users"),
        rnd(F.lit(100.0) * (F.lit(1.0) - ratio(F.col("_to"), F.col("_from"))), 1).alias(
            f"{loss_from}_to_{loss_to}_loss_pct"
        ),
        rnd(ratio(F.col("_pay") * 100, F.col("_visit")), 1).alias("overall_conversion_pct"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's keys are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def stage_times(events: DataFrame, entity: Sequence[str], ts_col: str = "event_ts",
                type_col: str = "event_type") -> list[DataFrame]:
    """Per stage i, the entities reaching it with their time ``t``.

    Stage 1 time is an entity's earliest visit; stage i time is its earliest
    stage-i event strictly after its stage i-1 time. Each stage is one join of
    that stage's events to the entities of the stage before, then a min per
    entity. The shuffle carries each event once, and a very large entity is
    split by adaptive skew-join handling instead of being buffered whole. Each
    stage is checkpointed (one row per entity), so no stage runs twice.
    """
    keys = list(entity)
    ev = events.filter(F.col(type_col).isin(STAGES)).select(*keys, type_col, ts_col)
    reached = checkpointed(ev.filter(F.col(type_col) == "visit").groupBy(*keys).agg(F.min(ts_col).alias("t")))
    out = [reached]
    for stage in STAGES[1:]:
        cand = _null_safe_join(ev.filter(F.col(type_col) == stage), reached.withColumnRenamed("t", "_prev"),
                               keys, "inner")
        reached = checkpointed(
            cand.filter(F.col(ts_col) > F.col("_prev"))
            .groupBy(*keys)
            .agg(F.min(ts_col).alias("t"))
        )
        out.append(reached)
    return out


def funnel_from_stage_tables(stages: list[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Count entities per stage; every group with a stage-1 entity gets all five rows."""
    by = list(by)
    counts = None
    for i, (stage, table) in enumerate(zip(STAGES, stages), start=1):
        c = table.groupBy(*by).agg(F.count(F.lit(1)).alias("users")).select(
            *by, F.lit(i).cast("int").alias("stage_no"), F.lit(stage).alias("stage"), "users"
        )
        counts = c if counts is None else counts.unionByName(c)
    if not by:
        return counts.select("stage_no", "stage", F.col("users").cast("long").alias("users"))
    grid = stages[0].select(*by).distinct().crossJoin(
        counts.sparkSession.createDataFrame(
            [(i, s) for i, s in enumerate(STAGES, start=1)], "stage_no int, stage string"
        )
    )
    joined = _null_safe_join(grid, counts.drop("stage"), [*by, "stage_no"], "left")
    return joined.select(*by, "stage_no", "stage", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"))


def funnel_from_events(events: DataFrame, by: Sequence[str] = (), entity: str = "session_id") -> DataFrame:
    """Entities reaching each stage in order; ``by`` columns join the entity key,
    so each event counts under its own ``by`` values. Null is a group of its own."""
    keys = [*by, entity]
    return funnel_from_stage_tables(stage_times(events, keys), by)
