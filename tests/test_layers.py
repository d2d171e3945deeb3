import pytest
from citydesk.operators import profiling
from citydesk.operators.staging import stage_requests
from citydesk.plans import layers
from citydesk.schema import RAW_SCHEMA
from citydesk.sources.tables import read_raw_requests
from helpers import spark_rows
from rows import EDGE_ROWS, frame
from test_loads import FILES, lines_frame


def test_nightly_run_twice_gives_same_tables(spark, tmp_path):
    root = str(tmp_path / "nightly")
    lines = lines_frame(spark, FILES)
    first = spark_rows(layers.nightly_run(spark, lines, root))
    marts_first = spark_rows(spark.table("marts.daily_borough_summary"))
    second = spark_rows(layers.nightly_run(spark, lines, root))
    marts_second = spark_rows(spark.table("marts.daily_borough_summary"))
    assert first == second and marts_first == marts_second
    assert len(first) == 27
    assert spark.catalog.tableExists("marts.daily_borough_summary")


def test_other_sessions_read_staging(spark, data_root, tmp_path):
    layers.ensure_layers(spark, str(tmp_path / "layers"))
    for name in ("edges", "more"):
        made = frame(spark, EDGE_ROWS if name == "edges" else EDGE_ROWS[:2])
        made.write.parquet(str(tmp_path / name))
        layers.point_table(spark, layers.RAW_TABLE, str(tmp_path / name), RAW_SCHEMA)
        layers.publish_staging(spark)
        view = spark.newSession().table("staging.stage_requests")
        assert view.schema.simpleString() == stage_requests(made).schema.simpleString()
        assert spark_rows(view) == spark_rows(stage_requests(made))
    layers.build_all_marts(spark, f"{data_root}/sf0.001")
    assert spark_rows(spark.table("staging.stage_requests")) == spark_rows(stage_requests(read_raw_requests(spark, f"{data_root}/sf0.001")))


def test_failed_run_leaves_all_marts(spark, data_root, tmp_path, monkeypatch):
    raw = read_raw_requests(spark, f"{data_root}/sf0.001")
    layers.publish_marts(spark, raw, str(tmp_path / "first"))
    before = {name: spark_rows(spark.table(f"marts.{name}")) for name in layers.MART_NAMES}

    def fail(inputs):
        raise RuntimeError("made up for the test")

    monkeypatch.setitem(layers.MART_BUILDERS, layers.MART_NAMES[-1], fail)
    with pytest.raises(RuntimeError):
        layers.publish_marts(spark, raw.limit(5), str(tmp_path / "second"))
    assert {name: spark_rows(spark.newSession().table(f"marts.{name}")) for name in layers.MART_NAMES} == before


def test_quality_report_matches_each_profile(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = {(r.profile, r.measure): r.value for r in layers.raw_quality_report(spark, folder).collect()}
    raw = read_raw_requests(spark, folder)
    for name, profile in layers.REPORT_PROFILES.items():
        row = profile(raw).first().asDict()
        for measure, value in row.items():
            got = report[(name, measure)]
            if value is None:
                assert got is None
            elif isinstance(value, float):
                assert float(got) == value
            elif hasattr(value, "strftime"):
                assert got == value.strftime("%Y-%m-%d %H:%M:%S") or got.startswith(value.strftime("%Y-%m-%d %H:%M:%S."))
            else:
                assert got == str(value)
    assert len(report) == 49
    assert profiling.MISSINGNESS_COLUMNS[0] == "unique_key"


def test_published_date_marts_prune_partitions(spark, data_root, tmp_path):
    import contextlib
    import io

    from pyspark.sql import functions as F

    root = str(tmp_path / "layers")
    raw = read_raw_requests(spark, f"{data_root}/sf0.001")
    stored = layers.publish_marts(spark, raw, root)
    table = spark.table("marts.daily_geography_complaint_summary")
    assert table.columns[0] == "created_date" or "created_date" in table.columns
    sliced = table.where(F.col("created_date").between("2026-02-01", "2026-02-14"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        sliced.explain("formatted")
    assert "PartitionFilters: [isnotnull(created_date" in buffer.getvalue()
    assert sliced.count() == stored["daily_geography_complaint_summary"].where(
        F.col("created_date").between("2026-02-01", "2026-02-14")).count()
    assert stored["daily_borough_summary"].columns[:2] == ["created_date", "borough"]
