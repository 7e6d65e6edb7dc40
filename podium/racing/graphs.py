"""Graph analyses of drivers: teammate components and PageRank of finishing order.

Neither materializes all pairs of a group. Teammates are linked through their group's least
driver id (a star per season and team), which keeps the same components with one edge per
member. PageRank sums, per race, the contributions of drivers who finished behind with a running
window over the race's finishing order instead of expanding who-beat-whom pairs. Iterations
cut their lineage with checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.components import connected_components
from podium.racing.archive import LATEST_RACES_SQL, SEASON_RESULTS_SQL, STORED_RESULTS_SQL
from podium.session import ensure_checkpoint_dir, materialize


def teammate_components(season_results: DataFrame) -> DataFrame:
    """Connected components of the teammate graph (same team in the same season).

    Every driver gets the least driver id of its component and the component's size.
    """
    members = season_results.select("race_year", "constructor_id", "driver_id").distinct()
    hub = members.groupBy("race_year", "constructor_id").agg(F.min("driver_id").alias("hub"))
    star = members.join(hub, ["race_year", "constructor_id"]).select("driver_id", "hub")
    linked = connected_components(star, "driver_id", "hub").withColumnRenamed("node", "driver_id")
    labels = materialize(
        members.select("driver_id").distinct().join(linked, "driver_id", "left").select(
            "driver_id", F.coalesce("component", "driver_id").alias("component_id")),
        "teammates",
    )
    return labels.join(labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")), "component_id").select(
        "driver_id", "component_id", "component_size")


TEAMMATE_COMPONENTS_SQL = f"""WITH RECURSIVE {STORED_RESULTS_SQL}, {LATEST_RACES_SQL}, {SEASON_RESULTS_SQL},
m AS (SELECT DISTINCT race_year, constructor_id, driver_id FROM season_results),
e AS (SELECT a.driver_id AS s, b.driver_id AS d FROM m a JOIN m b
      ON a.race_year = b.race_year AND a.constructor_id = b.constructor_id),
reach(s, d) AS (SELECT DISTINCT driver_id, driver_id FROM m
                UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s),
c AS (SELECT s AS driver_id, min(d) AS component_id FROM reach GROUP BY s)
SELECT driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c"""


def race_finishes(season_results: DataFrame) -> DataFrame:
    """Each classified driver's finish per race: least position_order among classified rows."""
    return (
        season_results.where(F.col("position").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("position_order").alias("finish"))
    )


def driver_pagerank(
    season_results: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
) -> DataFrame:
    """PageRank on the graph where each race adds weight 1 from every driver to each who beat them.

    Rounds go on until the scores move by less than ``tolerance`` in all; damping shrinks the
    movement every round.
    """
    spark = season_results.sparkSession
    ensure_checkpoint_dir(spark)
    finishes = race_finishes(season_results)
    in_race = Window.partitionBy("race_id")
    # Out-weight of a driver: over its races, the number of drivers with a better finish.
    beaten_by = F.count(F.lit(1)).over(in_race.orderBy("finish").rangeBetween(Window.unboundedPreceding, -1))
    per_race = finishes.withColumn("_better", F.coalesce(beaten_by, F.lit(0)))
    out = per_race.groupBy("driver_id").agg(F.sum("_better").alias("out"))
    rows = per_race.join(out, "driver_id").select("race_id", "driver_id", "finish", "out").checkpoint()
    nodes = out.select("driver_id", "out").checkpoint()
    n = nodes.count()
    scores = nodes.select("driver_id", "out", F.lit(1.0 / n).alias("score"))
    # Contribution to a driver in a race: sum of score/out over drivers who finished behind.
    behind = in_race.orderBy(F.col("finish").desc()).rangeBetween(Window.unboundedPreceding, -1)
    while True:
        share = scores.where(F.col("out") > 0).select("driver_id", (F.col("score") / F.col("out")).alias("_c"))
        contrib = (
            rows.join(share, "driver_id", "left")
            .withColumn("_in", F.sum("_c").over(behind))
            .groupBy("driver_id").agg(F.sum("_in").alias("_in"))
        )
        dangling = scores.where(F.col("out") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        updated = (
            scores.join(contrib, "driver_id", "left")
            .select(
                "driver_id", "out", F.col("score").alias("_old"),
                (F.lit((1 - damping) / n)
                 + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / n)).alias("score"),
            )
        )
        # Each round refers to the scores twice, so its plan would double every round: cut the
        # lineage every round (scores are one small row per driver).
        updated = updated.checkpoint()
        delta = updated.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        scores = updated.drop("_old")
        if delta < tolerance:
            break
    return scores.select("driver_id", "score")
