"""Approximate aggregates: distinct members, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tatami.functions.dates import month_key, year_key
from tatami.operators.activity import with_location
from tatami.session import checkpoint_dir

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside
# a 5% relative error bound.
DISTINCT_RSD = 0.01
# Sketches of 2**14 registers: a standard error of 0.8%, also once merged.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members(joined: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Estimated distinct members per (gym, month), plus one row per month with ``all_gyms`` true.

    One aggregation with two grouping sets: HyperLogLog sketches are merged
    map-side, so each task ships one small sketch per group.
    """
    located = with_location(joined, class_catalog)
    grouped = (located.groupingSets([["location", "month"], ["month"]], "location", "month")
               .agg(F.approx_count_distinct("member_id", DISTINCT_RSD).alias("members"),
                    (F.grouping("location") == 1).alias("all_gyms")))
    return grouped.select("location", "month", "all_gyms", F.col("members").cast("double"))


def member_sketches(attendance: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """A sketch of the distinct members of each gym and month; the gym is null for unknown classes."""
    located = with_location(attendance.select("member_id", "class_id", month_key("date").alias("month")), class_catalog)
    return located.groupBy("location", "month").agg(F.hll_sketch_agg("member_id", SKETCH_BITS).alias("members"))


def members_in_any_span(sketches: DataFrame, location: str | None = None) -> DataFrame:
    """Estimated distinct members of every span of months, from ``member_sketches`` alone.

    Without ``location`` all gyms count. The months of each first month's spans
    are merged one after the other, so a span costs one merge. Months number a
    few hundred at most, however long the history is in rows.
    """
    chosen = sketches if location is None else sketches.where(F.col("location") == location)
    months = chosen.groupBy("month").agg(F.hll_union_agg("members").alias("members"))
    every = months.agg(F.collect_list("month").alias("_every"))
    started = months.crossJoin(F.broadcast(every)).select(
        F.explode(F.filter("_every", lambda m: m <= F.col("month"))).alias("from_month"), F.col("month").alias("to_month"), "members")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return started.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("members").over(so_far)).cast("double").alias("members"))


def approx_class_quantiles(attendance: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of classes per active member, per year."""
    per_member = (attendance.groupBy(year_key("date").alias("year"), "member_id")
                  .agg(F.count(F.lit(1)).alias("c")))
    quantiles = F.percentile_approx("c", [0.5, 0.9], QUANTILE_ACCURACY)
    return (per_member.groupBy("year")
            .agg(F.count(F.lit(1)).alias("members"), quantiles.alias("_q"))
            .select("year", "members", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def approx_top_moves(moves_practiced: DataFrame, share: float = 0.01) -> DataFrame:
    """Moves making up at least ``share`` of all practice rows.

    One aggregation pass gives per-move counts (partial counts map-side);
    the total is the sum of those counts, taken as one number, and the
    moves at or above the share are kept. The counts are exact, which is
    within any error bound for heavy hitters.
    """
    checkpoint_dir(moves_practiced.sparkSession)
    # One pass over the fact; the per-move counts are saved to the shared
    # checkpoint folder so the total and the filter both read them back.
    counts = moves_practiced.groupBy("move_id").agg(F.count(F.lit(1)).alias("times")).checkpoint(eager=True)
    total = counts.agg(F.sum("times")).first()[0] or 0
    return (counts.where(F.col("times") >= F.lit(share * total))
            .select(F.col("move_id").cast("int"), F.col("times").cast("double")))
