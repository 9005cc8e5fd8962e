"""End-to-end jobs: resumable merges, restartable streams, lossless CSV, saved models."""

import glob
import math
import os
import shutil
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gavel.operators import models
from gavel.plans import auctions, experiments, streams
from gavel.plans import auctions_sql, experiments_sql
from gavel.sources.csv_io import csv_roundtrip, write_csv
from gavel.sources.extracts import conform_extract
from gavel.sources.versioned import VersionedTable
from tests.conftest import assert_same_rows, duck_for
from tests.rows import auctions as make_auctions


def same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restarts_as_files_arrive(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    sink = tempfile.mkdtemp(prefix="sink-")
    shutil.copy(f"{odd_dir}/early_extract.parquet", f"{landing}/early_extract.parquet")
    first = streams.extract_stream_ingest(spark, landing, sink)
    assert first.count() > 0
    shutil.copy(f"{odd_dir}/auction_runs.parquet", f"{landing}/auction_runs.parquet")
    final = streams.extract_stream_ingest(spark, landing, sink)
    same_rows(final, auctions.consolidate_extracts(spark, odd_dir))
    again = streams.extract_stream_ingest(spark, landing, sink)
    same_rows(again, final)


def test_rollup_stream_matches_sql(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    sink = tempfile.mkdtemp(prefix="sink-")
    shutil.copy(f"{odd_dir}/auction_runs.parquet", f"{landing}/auction_runs.parquet")
    streams.hourly_rollup_stream(spark, landing, sink)
    shutil.copy(f"{odd_dir}/early_extract.parquet", f"{landing}/early_extract.parquet")
    out = streams.hourly_rollup_stream(spark, landing, sink)
    assert_same_rows(out, duck_for(odd_dir), auctions_sql.HOURLY_ROLLUP_STREAM_SQL)


def test_csv_roundtrip_keeps_every_value(spark, odd_dir):
    # Awkward text made up for the test: quotes, commas, newlines, spaces, empty vs null, non-ASCII.
    odd = make_auctions(spark, [
        {"lister_dealer_territory": ' "Quoted", north '},
        {"lister_dealer_territory": "line one\nline two"},
        {"lister_dealer_territory": ""},
        {"lister_dealer_territory": None, "auction_private_lane": "Zürich – Süd"},
        {"auction_high_bid": float("nan"), "auction_floor_price": 1234.5678901234567},
        {"auction_end_time": datetime(2021, 3, 1, 11, 0, 0, 123456), "vehicle_vin": "\\backslash\\"},
    ])
    back = csv_roundtrip(odd, tempfile.mkdtemp(prefix="csv-") + "/out")
    same_rows(back, odd)
    table = auctions.consolidate_extracts(spark, odd_dir)
    same_rows(csv_roundtrip(table, tempfile.mkdtemp(prefix="csv-") + "/out"), table)


@pytest.mark.parametrize("name", ["linreg_fit", "ridge_fit"])
def test_coefficients_match_closed_form(spark, small_dir, name):
    job = getattr(experiments, name)
    sql = experiments_sql.LINREG_FIT_SQL if name == "linreg_fit" else experiments_sql.RIDGE_FIT_SQL
    got = {r.term: r.coef for r in job(spark, small_dir).collect()}
    want = dict(duck_for(small_dir).execute(sql).fetchall())
    for term in want:
        assert got[term] == pytest.approx(want[term], rel=1e-6, abs=1e-9)


def test_saved_models_score_every_auction_in_another_process(spark, mid_dir):
    folder = experiments.save_models(spark, mid_dir, "ridge_a1", list(experiments.SCORED_TARGETS))
    out = tempfile.mkdtemp(prefix="scored-") + "/all"
    subprocess.run([sys.executable, "-c", f"""
from gavel.plans import experiments
from gavel.session import build_session
spark = build_session("local[2]", conf={{"spark.sql.shuffle.partitions": "4"}})
experiments.score_all_targets(spark, {mid_dir!r}, {folder!r}).write.parquet({out!r})"""], check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    scored = spark.read.parquet(out).cache()
    assert scored.where("sale_amount_observed is null").count() > 0
    assert scored.where("floor_price_prediction is null or sale_amount_prediction is null or bid_count_prediction is null").count() == 0
    table = experiments.design_table(spark, mid_dir)
    for dv, prefix in experiments.SCORED_TARGETS.items():
        _, before, _ = models.fit_experiment(table, experiments._grid_experiment(spark, mid_dir, dv, "ridge_a1"))
        difference = before.join(scored, "auction_id").select(F.max(F.abs(F.col("prediction") - F.col(f"{prefix}prediction"))), F.count("*")).first()
        assert difference[0] < 1e-6 and difference[1] == before.count()


def test_csv_extracts_of_different_layouts(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="extracts-")
    # Awkward values made up for the test.
    current = make_auctions(spark, [{"vehicle_vin": ""}, {"vehicle_vin": None, "lister_dealer_territory": 'a "b",\nc é'}, {}, {}])
    write_csv(current.select(*reversed(current.columns)), f"{folder}/new.csv")
    write_csv(current.drop("auction_view_count"), f"{folder}/narrow.csv")
    older = spark.read.parquet(f"{odd_dir}/early_extract.parquet")
    write_csv(older, f"{folder}/old.csv")
    with open(f"{folder}/unlisted.csv", "w") as f:
        f.write("auction_id,auction_end_time\n1,not a time\n")
    got = auctions.load_csv_extracts(spark, folder, ["old.csv", "narrow.csv", "new.csv"])
    want = conform_extract(older).unionByName(current).unionByName(current.withColumn("auction_view_count", F.lit(None).cast("long")))
    same_rows(got, want)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        auctions.load_csv_extracts(spark, folder, ["new.csv", "missing.csv"])


def test_boosted_models_learn(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(models, "BOOSTED_PRESETS", {k: {**p, "maxIter": 8, "stepSize": 0.5} for k, p in models.BOOSTED_PRESETS.items()})
    grid = experiments.experiment_grid(spark, mid_dir, ["ridge_a1", "gbt_reg_a"], ["gbt_clf_a"]).collect()
    assert len(grid) == 2 * (2 * len(experiments.REGRESSION_TARGETS) + 1)
    trained = {(r["dv"], r["model"]): r for r in grid if r["train_test"] == "train"}
    for dv in experiments.REGRESSION_TARGETS:
        assert trained[dv, "gbt_reg_a"]["r2"] > 0.2
    assert trained[models.SOLD, "gbt_clf_a"]["roc_auc_score"] > 0.7


def _finite(rows):
    return all(v is None or not isinstance(v, float) or math.isfinite(v) for r in rows for v in r)


def test_regression_experiment_invariants(spark, mid_dir):
    rows = experiments.experiment_regression(spark, mid_dir, model="ridge_a1").collect()
    assert {r.train_test for r in rows} == {"train", "test"} and _finite(rows)
    for r in rows:
        assert r.rmse == pytest.approx(math.sqrt(r.mse))


def test_classification_experiment_invariants(spark, mid_dir):
    rows = experiments.experiment_classification(spark, mid_dir).collect()
    for r in rows:
        assert sum(sum(x) for x in r.confusion_matrix) == r.sample_size
        assert r.roc_auc_score is None or 0 <= r.roc_auc_score <= 1


def test_training_and_scoring_share_one_design_table(spark, mid_dir, monkeypatch):
    written = []
    monkeypatch.setattr(experiments, "design_table", lambda *a, made=experiments.design_table: written.append(made(*a)) or written[-1])
    scored = experiments.model_roundtrip_score(spark, mid_dir)
    assert len(written) == 1 and scored.count() > 0


def test_a_design_table_holds_what_its_job_needs(spark, mid_dir):
    table = experiments.design_table(spark, mid_dir, columns=["auction_odometer", "percentage"])
    assert table.columns == ["auction_id", "week_num", "auction_is_gross_sold", "auction_odometer", "percentage"]
    assert table.count() == auctions.filter_records(spark, mid_dir).count()
