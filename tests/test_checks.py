from pyspark.sql import functions as F

from citydesk.operators import checks
from citydesk.operators.marts import build_marts
from citydesk.operators.staging import stage_requests
from rows import EDGE_ROWS, frame, request


def test_not_null_violations_lists_each_failed_rule(spark):
    rows = EDGE_ROWS + [request(unique_key=None, created_date=None), request(unique_key=None, created_date="")]
    out = checks.not_null_violations(frame(spark, rows)).collect()
    assert sorted(r.column_name for r in out) == ["created_date", "unique_key", "unique_key"]
    assert len(out[0]) == 23


def test_reconcile_reports_undated_rows_and_ignores_empty_marts(spark):
    stg = stage_requests(frame(spark, EDGE_ROWS))
    marts = build_marts(stg)
    out = checks.reconcile_mart_totals(stg, marts).collect()
    assert sorted(r.mart_name for r in out) == sorted(checks.RECONCILED_MARTS)
    assert {(r.staging_request_count, r.mart_request_count, r.difference) for r in out} == {(10, 9, 1)}
    empty = {name: df.limit(0) for name, df in marts.items()}
    assert checks.reconcile_mart_totals(stg, empty).count() == 0


def test_negative_check_and_invariants_find_corrupted_rows(spark):
    stg = stage_requests(frame(spark, EDGE_ROWS))
    marts = build_marts(stg)
    assert checks.negative_metric_check(marts).count() == 0
    assert {r.violations for r in checks.mart_invariants(marts).collect()} == {0}
    daily = marts["daily_borough_summary"]
    # Deliberately corrupted mart: a negative count, a repeated key, median above p90, share above 1.
    bad_row = daily.limit(1).withColumn("request_count", F.lit(-1).cast("long")).withColumn(
        "median_days_to_close", F.lit(9.0)).withColumn("p90_days_to_close", F.lit(1.0)).withColumn(
        "closed_request_share", F.lit(1.5))
    corrupted = dict(marts, daily_borough_summary=daily.unionByName(bad_row))
    negatives = checks.negative_metric_check(corrupted).collect()
    assert [(r.model_name, r.request_count) for r in negatives] == [("daily_borough_summary", -1)]
    assert negatives[0].grain_value == "2026-01-01" or negatives[0].grain_value.startswith("2026-")
    found = {(r.mart_name, r.invariant): r.violations for r in checks.mart_invariants(corrupted).collect()}
    assert len(found) == 25
    for inv in ["closed_plus_open", "median_within_p90", "unique_grain", "shares_in_range"]:
        assert found[("daily_borough_summary", inv)] == 1, inv


def test_run_data_tests_reports_27_tests(spark):
    rows = EDGE_ROWS + [request(unique_key="1", created_date="2026-01-01T10:00:00"), request(unique_key=None)]
    raw = frame(spark, rows)
    stg = stage_requests(raw)
    report = {(r.test, r.table_name, r.column_name): (r.violations, r.passed)
              for r in checks.run_data_tests(raw, stg, build_marts(stg)).collect()}
    assert len(report) == 27
    assert report[("not_null", "raw", "unique_key")] == (1, False)
    assert report[("not_null", "raw", "created_date")] == (1, False)
    assert report[("unique", "raw", "unique_key")] == (1, False)
    assert report[("unique", "staging", "unique_key")] == (1, False)
    assert report[("not_null", "staging", "created_datetime")] == (2, False)
    assert report[("reconciles", "daily_borough_summary", None)] == (1, False)
    assert report[("no_negative_metrics", "marts", None)] == (0, True)
    assert report[("not_null", "daily_geography_complaint_summary", "borough")] == (0, True)
