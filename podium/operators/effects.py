"""Splits a measured value into the effects of two groupings by regularised least squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def two_way_effects(
    rows: DataFrame, value: str, first: Sequence[str], second: Sequence[str], tolerance: float = 1e-11,
) -> tuple[float, DataFrame, DataFrame]:
    """Mean, (first..., effect, n) and (second..., effect, n) for value = mean + effect + effect + error.

    The effects minimise the squared errors plus the squares of all effects. With those of the second
    grouping worked out of the equations, conjugate gradients find those of the first. Every step
    sends the current direction once from the first groups to the second and back, over one row for
    each pair of groups that meet; only sums of all groups reach the driver. Steps end when what is
    left of the equations is below ``tolerance`` of their start. Empty input gives mean 0.0.
    """
    mean = rows.agg(F.avg(value)).first()[0] or 0.0
    cells = materialize(rows.groupBy(
        F.struct(*first).alias("a"), F.struct(*second).alias("b")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value) - mean).alias("y")), "cells")
    second_sums = materialize(cells.groupBy("b").agg(F.sum("n").alias("m"), F.sum("y").alias("s")), "second-groups")

    def through_second(of_first: DataFrame, name: str) -> DataFrame:
        """For each first group, what its second groups answer to ``name`` of all their members."""
        asked = cells.join(of_first, "a").groupBy("b").agg(F.sum(F.col("n") * F.col(name)).alias("asked"))
        share = asked.join(second_sums, "b").select("b", (F.col("asked") / (F.col("m") + 1)).alias("share"))
        return cells.join(share, "b").groupBy("a").agg(F.sum(F.col("n") * F.col("share")).alias("answer"))

    explained = materialize(cells.join(second_sums, "b").groupBy("a").agg(
        F.sum("n").alias("n"), F.sum(F.col("y") - F.col("n") * F.col("s") / (F.col("m") + 1)).alias("r")), "first-groups")
    # x solves the equations, r is what they still lack, p the direction to go; n + 1 evens their scales.
    state = explained.select("a", "n", F.lit(0.0).alias("x"), "r", (F.col("r") / (F.col("n") + 1)).alias("p"))
    start = None
    while True:
        answered = materialize(state.join(through_second(state.select("a", "p"), "p"), "a").withColumn(
            "q", (F.col("n") + 1) * F.col("p") - F.col("answer")).drop("answer"), "effects")
        scaled = F.col("n") + 1
        rr, rq, qq, pq = answered.agg(
            F.sum(F.col("r") ** 2 / scaled), F.sum(F.col("r") * F.col("q") / scaled),
            F.sum(F.col("q") ** 2 / scaled), F.sum(F.col("p") * F.col("q"))).first()
        start = start or rr
        if not rr or rr <= tolerance**2 * start:
            break
        step = rr / pq
        turn = max(rr - 2 * step * rq + step**2 * qq, 0.0) / rr
        left = F.col("r") - step * F.col("q")
        state = answered.select(
            "a", "n", (F.col("x") + step * F.col("p")).alias("x"), left.alias("r"), (left / scaled + turn * F.col("p")).alias("p"))
    explained = cells.join(state.select("a", "x"), "a").groupBy("b").agg(F.sum(F.col("n") * F.col("x")).alias("x"))
    others = second_sums.join(explained, "b").select("b.*", ((F.col("s") - F.col("x")) / (F.col("m") + 1)).alias("effect"), F.col("m").alias("n"))
    return mean, state.select("a.*", F.col("x").alias("effect"), "n"), others
