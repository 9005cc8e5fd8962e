"""Written tables: folders of part files, other time zones, appended deliveries, steps that leave a table behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gavel.operators import encoding, models
from gavel.plans import auctions, experiments, streams
from gavel.sources import versioned


def same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_read_tables_of_many_files(spark, odd_dir, tmp_path):
    for name in ("auction_runs", "early_extract"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/in/{name}.parquet")
    same_rows(streams.extract_stream_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/sink"), auctions.consolidate_extracts(spark, odd_dir))


def test_commits_write_changes_and_compact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 3)
    table, want = versioned.VersionedTable(spark, str(tmp_path)), {}
    for n in range(1, 8):
        rows = [(k, n if k != 2 else -n, f"{n}") for k in (n, n + 1, 2)]
        want |= {k: (k, v, t) for k, v, t in rows if k not in want or v >= want[k][1]}
        frame = spark.createDataFrame(rows, "k int, v int, t string")
        table.commit({"data": table.change(frame, ["k"], "v")}, str(n))
        assert sorted(map(tuple, table.latest(["k"], "v").collect())) == sorted(want.values())
        assert table.read().count() == (len(want) if n % 3 == 0 else len({k for k, _, _ in rows}))


def test_versions_are_sorted_after_the_shuffle_only(spark, odd_dir):
    plan = auctions.consolidate_extracts(spark, odd_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan  # that one sorts, and spills, what each task reads


def test_jobs_leave_their_tables(spark, mid_dir, tmp_path):
    rows = auctions.filter_records(spark, mid_dir, folder=f"{tmp_path}/filtered")
    assert rows.count() == spark.read.parquet(f"{tmp_path}/filtered/auctions").count() > 0
    assert spark.read.parquet(f"{tmp_path}/filtered/missing_summary").count() > 0
    bad = auctions.write_quarantine(spark, mid_dir, f"{tmp_path}/checked")
    clean = spark.read.parquet(f"{tmp_path}/checked/clean")
    assert bad.count() + clean.count() == auctions.multi_file_union(spark, mid_dir).count()


def test_legacy_training_takes_all_usable_auctions(spark, small_dir):
    got = {r.train_test: r for r in experiments.legacy_training_metrics(spark, small_dir, model="ridge_a1").collect()}
    usable = auctions.create_features_legacy(spark, small_dir).filter("auction_floor_price is not null and week_num is not null")
    # At this size no vehicle code is frequent; rows drop out only for missing inputs.
    assert 0.3 * usable.count() < sum(r.sample_size for r in got.values()) <= usable.count()
    assert got["train"].r2 > 0


def test_sparse_matrix_leaves_out_first_levels(spark):
    rows = spark.createDataFrame([("b", 10, 1.5), ("a", 9, 2.0), (None, 9, 3.0), ("", 10, 4.0)], "c string, n int, x double")
    got = [r.features.toArray().tolist() for r in encoding.sparse_matrix(rows.coalesce(1), ["c", "n"], ["x"]).collect()]
    assert got == [[1, 0, 1, 1.5], [0, 1, 0, 2], [0, 0, 0, 3], [0, 0, 1, 4]]


def test_unseen_levels_have_no_column(spark):
    from pyspark.ml import Pipeline

    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 4.0)], "c string, x double")
    fitted = Pipeline(stages=models.preprocessing_stages(train, ["c"], ["x"], None)).fit(train)
    unseen = fitted.transform(spark.createDataFrame([("z", 1.0)], "c string, x double")).first().features.toArray()
    assert len(unseen) == 4 and not unseen[:3].any()
