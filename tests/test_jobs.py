"""Jobs without an SQL statement, against what their results must satisfy."""

from __future__ import annotations

import json
import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pulpline.operators.correlate import two_sided_tail
from pulpline.plans import benchmark, control_system, exports, forecasting, historian, workbooks
from pulpline.sources.messages import parse_notifications
from pulpline.sources.sinks import path_exists, stored_measurement
from pulpline.sources.tables import read_table
from pulpline.sources.workbooks import read_workbooks, typed_cells
from pulpline.streaming.meter_ingest import stored_points


def table(folder: str, query: str) -> list[tuple]:
    return duckdb.sql(query.replace("$", folder + "/")).fetchall()


def test_tail_probabilities():
    # Closed forms: 1 and 2 degrees of freedom, and the normal limit.
    t = np.array([0.0, 0.3, 1.0, 5.0, 60.0])
    assert np.allclose(two_sided_tail(t, np.ones(5)), 1 - 2 / np.pi * np.arctan(t), atol=1e-12)
    assert np.allclose(two_sided_tail(t, np.full(5, 2.0)), 1 - t / np.sqrt(2 + t * t), atol=1e-12)
    assert np.allclose(two_sided_tail(t[:4], np.full(4, 1e9)), [math.erfc(x / math.sqrt(2)) for x in t[:4]], rtol=1e-5)
    assert two_sided_tail(np.array([2.228138852]), np.array([10.0]))[0] == pytest.approx(0.05, abs=1e-9)


def test_significant_drivers(spark, sf001):
    rows = {(r.site, r.target, r.driver): r for r in control_system.significant_drivers(spark, sf001).collect()}
    for r in control_system.driver_correlation_minute(spark, sf001).where("n >= 3").collect():
        t = r.pearson * math.sqrt((r.n - 2) / (1 - r.pearson ** 2)) if abs(r.pearson) < 1 else math.inf
        p = two_sided_tail(np.array([t]), np.array([r.n - 2.0]))[0] if math.isfinite(t) else 0.0
        held = rows.pop((r.site, r.target, r.driver), None)
        assert (held is not None) == (p < 0.05) and (held is None or held.p_value == pytest.approx(p))
    assert not rows


def test_damaged_workbooks_never_stop_the_others(spark, sf001, tmp_path):
    files = read_table(spark, sf001, "workbook_files")
    whole = typed_cells(files).where("damage is null").select("file_name").first()[0]
    content = bytes(files.where(F.col("file_name") == whole).first()["content"])
    rng, broken = random.Random(1), []
    for i in range(300):  # made-up damage: single flipped bits, mostly in the archive's headers
        copy = bytearray(content)
        place = rng.choice([rng.randrange(40), len(copy) - 1 - rng.randrange(700), rng.randrange(len(copy))])
        copy[place] ^= 1 << rng.randrange(8)
        broken.append((f"broken{i}.xlsx", bytes(copy)))
    rows = spark.createDataFrame([("whole.xlsx", content), *broken], "file_name string, content binary")
    cells = typed_cells(rows).groupBy("file_name").agg(F.count("sheet").alias("cells"), F.max("damage").alias("damage")).collect()
    held = {r.file_name: r for r in cells}
    assert held["whole.xlsx"].cells > 0 and held["whole.xlsx"].damage is None and any(r.damage for r in cells)
    assert all((r.damage is None) == (r.cells > 0) for r in cells)
    for name, data in [("whole.xlsx", content), ("cut.xlsx", content[:300]), *broken[:40]]:
        (tmp_path / name).write_bytes(data)
    grid = read_workbooks(spark, str(tmp_path), sheet=0)
    assert grid.where("damage is null and file_name like '%whole.xlsx'").count() > 0
    assert grid.where("damage is not null and file_name like '%cut.xlsx'").count() == 1


def test_workbook_cells_of_the_stored_files(spark, sf001):
    cells = workbooks.workbook_cell_read(spark, sf001)
    files = [r[0] for r in table(sf001, "select distinct file_name from '$workbook_files.parquet'")]
    kept = cells.select("file_name").distinct().count()
    assert cells.where("(text is null) = (number is null) or text = ''").count() == 0 and 0.8 * len(files) < kept <= len(files)


def test_text_partition_values_stay_text(spark, sf001, tmp_path):
    points = exports.three_phase_meter_points(spark, sf001, equip="01", factory="007")
    assert points.select("equip", "factory").distinct().collect() == [("01", "007")]
    assert points.count() == exports.meter_points(read_table(spark, sf001, "export_lines")).count()
    rows = spark.createDataFrame([("01", "1e3", 1.0)], "asset string, field string, value double")
    assert stored_measurement(rows, str(tmp_path), "m", time_col=None, partition_cols=["asset", "field"]).collect() == [("01", "1e3", 1.0)]


def test_chunks_hold_exactly_the_series(spark, sf001):
    want = {(r.file_name, r.series, r.epoch_s): r.value for r in benchmark.series_points(read_table(spark, sf001, "epoch_matrix")).collect()}
    got = {}
    for r in benchmark.epoch_matrix_chunks(spark, sf001, size=500).collect():
        held = json.loads(r.payload)
        assert len(held) == r.points and r.last_time.timestamp() - r.first_time.timestamp() < 500
        got |= {(r.file_name, r.series, int(k)): v for k, v in held.items()}
    assert got == want


def test_analysis_draws_an_exact_seeded_sample(spark, sf001):
    rows = benchmark.analysis_load_job(spark, sf001, limit=700, sample=50, seed=3).collect()
    kept = {(f, n): (a or 0) + (b or 0) for f, n, a, b in table(sf001, """select file_name, row_no, d0, d1 from '$epoch_matrix.parquet'
        qualify row_number() over (partition by file_name order by epoch_s, row_no) <= 700""")}
    files = {f for f, _ in kept}
    assert len(rows) == len({(r.file_name, r.row_no) for r in rows}) == 50 * len(files)
    assert all(kept[r.file_name, r.row_no] == pytest.approx(r.total) for r in rows)
    again = benchmark.analysis_load_job(spark, sf001, limit=700, sample=50, seed=3).collect()
    assert {r.row_no for r in again} == {r.row_no for r in rows} != {r.row_no for r in benchmark.analysis_load_job(spark, sf001, 700, 50, 4).collect()}


def test_scratch_measurement_is_dropped(spark, tmp_path):
    rows = spark.range(3).withColumn("time", F.current_timestamp())
    stored_measurement(rows, str(tmp_path), "scratch")
    benchmark.drop_measurement(spark, str(tmp_path), "scratch")
    assert not path_exists(spark, str(tmp_path / "scratch"))


def test_blocks_take_power_and_its_three_best_drivers(spark, sf001):
    dcs = read_table(spark, sf001, "dcs_wide")
    best = {}
    for r in control_system.driver_correlation_minute(spark, sf001).where("target = 'disp_pwr_m' and rank <= 3").orderBy("rank").collect():
        best.setdefault(r.site, ["mean_disp_pwr_m"]).append(f"mean_{r.driver}")
    series = {}
    for r in forecasting.scaled_minutes(dcs, eps=1e-7).collect():
        series.setdefault(r.site, {}).setdefault(r.minute, {})[r.column] = r.scaled
    want = {}
    for site, minutes in series.items():
        times = sorted(minutes)
        x = [[minutes[t][c] for c in best[site]] for t in times]
        want |= {(site, s // 10): (times[s], x[s:s + 10], [v[0] for v in x[s + 1:s + 11]]) for s in range(0, len(x) - 10, 10)}
    got = {(r.site, r.block): r for r in forecasting.block_sequences(spark, sf001).collect()}
    assert set(got) == set(want) != set()
    for key, (start, x, y) in want.items():
        assert got[key].start_time == start and np.allclose(got[key].x, x) and np.allclose(got[key].y, y)


def test_next_step_stays_near_the_range_seen(spark, sf001):
    ranges = {r.site: (r.lo, r.hi) for r in forecasting.minmax_scaling(spark, sf001).where("column = 'mean_hs_stm'").select("site", "lo", "hi").distinct().collect()}
    rows = forecasting.forecast_next_step(spark, sf001, look_back=20).collect()
    assert rows and all(2 * ranges[r.site][0] - ranges[r.site][1] <= r.predicted <= 2 * ranges[r.site][1] - ranges[r.site][0] for r in rows)


def test_numbers_too_large_for_a_double_are_rejected(spark, sf001):
    messages = parse_notifications(read_table(spark, sf001, "meter_messages")).where("outcome = 'accepted'")
    changed = messages.select("topic", F.regexp_replace("payload", '"C_I_3PM_AVG": ?"[^"]+"', '"C_I_3PM_AVG":"1e999"').alias("payload"), "received_at")
    reasons = parse_notifications(changed).select("outcome", "reason").distinct().collect()
    assert reasons == [("rejected", "C_I_3PM_AVG is not a finite number")]


def test_no_points_stored_yet(spark, tmp_path):
    assert stored_points(spark, str(tmp_path)).count() == 0


def test_unknown_tags_stop_drop_or_keep(spark, sf001, tmp_path):
    readings, tags = read_table(spark, sf001, "tag_readings"), read_table(spark, sf001, "tag_map")
    with pytest.raises(ValueError) as stopped:
        historian.store_signals(readings, tags, str(tmp_path / "none"))
    kept = historian.store_signals(readings, tags, str(tmp_path / "keep"), "keep")
    unknown = {r["name"] for r in kept.where("not mapped").select("name").distinct().collect()}
    assert unknown and all(tag in str(stopped.value) for tag in unknown) and not path_exists(spark, str(tmp_path / "none"))
    dropped = historian.store_signals(readings, tags, str(tmp_path / "drop"), "drop")
    assert dropped.exceptAll(kept.where("mapped")).isEmpty() and dropped.count() == kept.where("mapped").count()
    known = readings.join(tags.select("line", F.col("raw_tag").alias("tag_id")), ["line", "tag_id"], "left_semi")
    assert historian.named_points(known, tags).count() == dropped.count()
