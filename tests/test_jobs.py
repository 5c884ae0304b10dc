"""Layer builds, the daily run and pull-request namespaces over the sample tables."""

from turnstile import runs
from turnstile.plans.models import ALL_MODELS, INPUTS, MART_MODELS


def test_daily_refresh_gates_on_failed_checks(spark, sf0001):
    rows = {r["model"]: r for r in runs.daily_warehouse_refresh(spark, sf0001).collect()}
    assert set(rows) == set(ALL_MODELS)
    passed = set()
    for model in ALL_MODELS:
        r = rows[model]
        if any(d not in passed for d in INPUTS[model]):
            assert (r["status"], r["rows"], r["failed_checks"]) == ("skipped", None, None)
            continue
        assert r["rows"] is not None
        assert r["status"] == ("pass" if r["failed_checks"] == 0 else "fail")
        if r["status"] == "pass":
            passed.add(model)
    assert all(rows[m]["status"] != "skipped" for m in ALL_MODELS if not INPUTS[m])


def test_pr_build_namespaces(spark, sf0001):
    got = {r["model"]: r["namespace"] for r in runs.pr_isolated_build(spark, sf0001).collect()}
    assert got["stg_sales"] == "ci_pr_9_staging"
    assert got["int_user_stats"] == "ci_pr_9_intermediate"
    assert got["mart_top_events"] == "ci_pr_9_marts"
    assert got["users_snapshot"] == "snapshots"


def test_layer_builds_report_their_checks(spark, sf0001):
    staging = runs.staging_layer_build(spark, sf0001).collect()
    assert len(staging) == 7 + 21 + 1
    inter = runs.intermediate_layer_build(spark, sf0001).collect()
    assert len(inter) == 16
    assert {r["model"] for r in inter} == {"int_sales_enriched", "int_user_stats"}


def test_marts_layer_row_counts(spark, sf0001):
    got = {r["model"]: r["rows"] for r in runs.marts_layer_build(spark, sf0001).collect()}
    assert set(got) == set(MART_MODELS)
    assert got["fct_sales"] == runs.fct_sales(spark, sf0001).count()
    assert got["mart_top_events"] == runs.mart_top_events(spark, sf0001).count()


def test_full_refresh_equals_fact(spark, sf0001):
    a = sorted(tuple(r) for r in runs.sales_fact_full_refresh(spark, sf0001).collect())
    b = sorted(tuple(r) for r in runs.fct_sales(spark, sf0001).collect())
    assert a == b


def test_incremental_refresh_keeps_the_fact(spark, sf0001):
    from turnstile.plans.jobs import WarehouseJob
    from turnstile.session import new_work_dir
    from turnstile.sources.tables import SourceSet
    from turnstile.sources.warehouse import Warehouse

    sources = SourceSet.from_folder(spark, sf0001)
    job = WarehouseJob(spark, sources, Warehouse(spark, new_work_dir(spark, "test-refresh")))
    models = ["stg_sales", "stg_events", "stg_categories", "stg_venues", "stg_dates",
              "int_sales_enriched", "fct_sales"]
    first = {r["model"]: r["rows"] for r in job.refresh(models, gate=False).collect()}
    again = WarehouseJob(spark, sources, job.warehouse)
    second = {r["model"]: r["rows"] for r in
              again.refresh(models, gate=False, full_refresh=False).collect()}
    assert second["fct_sales"] == first["fct_sales"]
