"""Archive analyses compared row for row with their SQL, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from podium.racing import graphs, jobs, laps, quality, results

CASES = {
    "fastest_lap_per_race": (jobs.fastest_lap_per_race, laps.FASTEST_LAP_PER_RACE_SQL),
    "driver_race_lap_stats": (jobs.driver_race_lap_stats, laps.DRIVER_RACE_LAP_STATS_SQL),
    "laps_led": (jobs.laps_led, laps.LAPS_LED_SQL),
    "lap_position_gains": (jobs.lap_position_gains, laps.LAP_POSITION_GAINS_SQL),
    "gap_to_leader": (jobs.gap_to_leader, laps.GAP_TO_LEADER_SQL),
    "stint_analysis": (jobs.stint_analysis, laps.STINT_ANALYSIS_SQL),
    "lap_time_outliers": (jobs.lap_time_outliers, laps.LAP_TIME_OUTLIERS_SQL),
    "heavy_lap_drivers": (jobs.approx_heavy_lap_drivers, laps.HEAVY_LAP_DRIVERS_SQL),
    "pit_stop_summary": (jobs.pit_stop_summary, laps.PIT_STOP_SUMMARY_SQL),
    "fastest_pit_stops": (jobs.fastest_pit_stops_per_season, laps.FASTEST_PIT_STOPS_PER_SEASON_SQL),
    "pit_duration_mismatch": (jobs.pit_duration_mismatch, laps.PIT_DURATION_MISMATCH_SQL),
    "qualifying_gap_to_pole": (jobs.qualifying_gap_to_pole, laps.QUALIFYING_GAP_TO_POLE_SQL),
    "places_gained": (jobs.places_gained, results.PLACES_GAINED_SQL),
    "grid_position_outcomes": (jobs.grid_position_outcomes, results.GRID_POSITION_OUTCOMES_SQL),
    "constructor_points_share": (jobs.constructor_points_share, results.CONSTRUCTOR_POINTS_SHARE_SQL),
    "driver_career_summary": (jobs.driver_career_summary, results.DRIVER_CAREER_SUMMARY_SQL),
    "constructor_season_summary": (jobs.constructor_season_summary, results.CONSTRUCTOR_SEASON_SUMMARY_SQL),
    "circuit_most_wins": (jobs.circuit_most_wins, results.CIRCUIT_MOST_WINS_SQL),
    "championship_progression": (jobs.championship_progression, results.CHAMPIONSHIP_PROGRESSION_SQL),
    "teammate_head_to_head": (jobs.teammate_head_to_head, results.TEAMMATE_HEAD_TO_HEAD_SQL),
    "qualifying_vs_finish": (jobs.qualifying_vs_finish, results.QUALIFYING_VS_FINISH_SQL),
    "race_weekend_summary": (jobs.race_weekend_summary, results.RACE_WEEKEND_SUMMARY_SQL),
    "results_vs_lap_counts": (jobs.results_vs_lap_counts, results.RESULTS_VS_LAP_COUNTS_SQL),
    "orphan_results": (jobs.orphan_results, results.ORPHAN_RESULTS_SQL),
    "longest_winning_streaks": (jobs.longest_winning_streaks, results.LONGEST_WINNING_STREAKS_SQL),
    "namesake_seasons": (jobs.namesake_seasons, results.NAMESAKE_SEASONS_SQL),
    "undercut_outcomes": (jobs.undercut_outcomes, laps.UNDERCUT_OUTCOMES_SQL),
    "late_results": (jobs.late_results, quality.LATE_RESULTS_SQL),
    "driver_history": (jobs.driver_history, quality.DRIVER_HISTORY_SQL),
    "drop_row_counts": (jobs.drop_row_counts, quality.DROP_ROW_COUNTS_SQL),
    "teammate_components": (jobs.teammate_components, graphs.TEAMMATE_COMPONENTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, archive, name):
    folder, con = archive
    job, sql = CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(con.execute(sql).fetchall())
    assert got == want


def test_distinct_drivers_estimate_is_close_and_exact_when_small(spark, archive):
    folder, con = archive
    got = {r.race_year: (r.drivers, r.results) for r in jobs.approx_distinct_drivers_per_season(spark, folder).collect()}
    sql = results.WITH_SEASONS + " SELECT race_year, count(DISTINCT driver_id), count(*) FROM season_results GROUP BY 1"
    for year, exact, rows in con.execute(sql).fetchall():
        estimate, counted = got[year]
        assert counted == rows
        if exact < 100:
            assert estimate == exact
        else:
            assert abs(estimate - exact) <= 0.05 * exact


def test_lap_time_quantiles_within_rank_tolerance(spark, archive):
    folder, con = archive
    got = {r.circuit_id: r for r in jobs.approx_lap_time_quantiles(spark, folder).collect()}
    sql = f"""WITH {laps.KEPT_LAPS_SQL}, {laps.LATEST_RACES_SQL}
        SELECT lr.circuit_id, list(k.milliseconds ORDER BY k.milliseconds)
        FROM kept_laps k JOIN latest_races lr ON k.race_id = lr.race_id GROUP BY 1"""
    for circuit, values in con.execute(sql).fetchall():
        row, n = got[circuit], len(values)
        assert row.laps == n
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_pagerank_matches_power_iteration(spark, archive):
    folder, con = archive
    sql = results.WITH_SEASONS + """
        SELECT race_id, driver_id, min(position_order) FROM season_results
        WHERE position IS NOT NULL GROUP BY 1, 2"""
    finishes = con.execute(sql).fetchall()
    nodes = sorted({d for _, d, _ in finishes})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    weight = {}
    by_race = {}
    for race, driver, finish in finishes:
        by_race.setdefault(race, []).append((driver, finish))
    for entries in by_race.values():
        for u, fu in entries:
            for v, fv in entries:
                if fu > fv:
                    weight[(index[u], index[v])] = weight.get((index[u], index[v]), 0) + 1
    out = [0.0] * n
    for (u, _), w in weight.items():
        out[u] += w
    score = [1.0 / n] * n
    for _ in range(500):
        dangling = sum(s for s, o in zip(score, out) if o == 0)
        new = [0.15 / n + 0.85 * dangling / n] * n
        for (u, v), w in weight.items():
            new[v] += 0.85 * score[u] * w / out[u]
        score = new
    got = {r.driver_id: r.score for r in jobs.driver_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    for d in nodes:
        assert abs(got[d] - score[index[d]]) < 1e-9


def test_dimension_changes_are_consistent(spark, archive):
    folder, _ = archive
    changes = jobs.dimension_changes(spark, folder)
    assert changes.select("change").distinct().count() <= 3
    assert changes.groupBy("table_name", "id", "file_date").count().where("count > 1").count() == 0


def test_history_merged_per_drop_equals_one_pass(spark, archive):
    folder, _ = archive
    from podium.racing.archive import read_raw
    from podium.racing.quality import driver_history as one_pass
    merged = jobs.driver_history(spark, folder)
    assert _sorted(merged.collect()) == _sorted(one_pass(read_raw(spark, folder, "raw_drivers")).collect())
