"""Test the physical plan properties that determine how the jobs perform at scale."""

import re
from pathlib import Path

import pytest

from demandcast.operators import ranking, reports
from demandcast.plans import hospital, providers, traces
from demandcast.plans.settings import AUTUMN_2024
from demandcast.session import materialise
from demandcast.sources.returns import filter_returns_by_months
from demandcast.sources.warehouse import Warehouse
from tests.made_up import write_warehouse


def own_growth_forecast(spark, data):
    return (
        providers.ProviderDatasets(spark, data, AUTUMN_2024)
        .own_growth_forecast()
        .monthly()
    )


def pooled_forecast(spark, data):
    return (
        providers.ProviderDatasets(spark, data, AUTUMN_2024).pooled_forecast().monthly()
    )


def build_admissions_forecast(spark, data):
    dataset = hospital.HospitalDatasets(spark, data, AUTUMN_2024).admissions()
    return dataset.forecast(AUTUMN_2024.config).monthly()


def build_main_site_forecast(spark, data):
    dataset = hospital.HospitalDatasets(spark, data, AUTUMN_2024).main_site()
    return dataset.forecast(AUTUMN_2024.config).monthly()


def get_executed_plan_nodes(df) -> list[str]:
    """Execute ``df`` and return a one-line description of each physical operator that ran.

    Traverses subqueries but does not descend into reused exchanges.
    """
    df.toArrow()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            nodes.append(node.simpleString(1000))
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(i) for i in range(subplans.size())]
    return nodes


def test_forecast_has_two_shuffles_and_no_joins(spark, small_data):
    nodes = get_executed_plan_nodes(own_growth_forecast(spark, small_data))
    assert (
        len([node for node in nodes if node.startswith("Exchange hashpartitioning")])
        == 2
    )
    assert not [node for node in nodes if "Join" in node]


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [
        (hospital.clean_histories, 0),
        (hospital.year_month_matrix, 2),
        (hospital.publish_demand_plan, 2),
    ],
)
def test_job_writes_expected_number_of_scratch_tables(spark, small_data, job, n_tables):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    markers_before = set(scratch_dir.glob("*/_SUCCESS"))
    job(spark, small_data).collect()
    assert len(set(scratch_dir.glob("*/_SUCCESS")) - markers_before) == n_tables


@pytest.fixture
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_restatement_month_filter_is_pushed_down(verbose, small_data):
    returns_df = Warehouse(verbose, small_data).table("monthly_returns")
    scan = get_executed_plan_nodes(
        filter_returns_by_months(returns_df, AUTUMN_2024.config.recent_year)
    )[-1]
    assert "GreaterThanOrEqual(month_text,2023-10-01)" in scan
    assert "LessThanOrEqual(month_text,2024-09-01)" in scan


@pytest.mark.parametrize("n_files", [1, 2])
def test_admissions_scan_uses_predicate_pushdown_and_column_pruning(
    verbose, odd_rows, tmp_path, n_files
):
    tables = {
        name: odd_rows[name] for name in ("episodes", "specialties", "calendar_days")
    }
    for _ in range(n_files):
        data = write_warehouse(tmp_path, tables)
    nodes = get_executed_plan_nodes(hospital.extract_admissions(verbose, data))
    [scan] = [node for node in nodes if "FileScan" in node and "first_episode" in node]
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(first_episode,Y)" in pushed_filters
        and "In(site_code" in pushed_filters
    )
    assert "GreaterThan(admit_ts,2013-03-31T23:59:59)" in pushed_filters
    assert "Or(EqualTo(patient_class,1),IsNull(discharge_ts))" in pushed_filters
    assert "note" not in scan and "patient_id" not in scan
    assert len([node for node in nodes if node.startswith("Exchange")]) == 1


def test_report_row_numbering_avoids_window_and_single_partition(
    spark, small_data, monkeypatch
):
    plan, nodes = (
        hospital.HospitalDatasets(spark, small_data, AUTUMN_2024).plan().materialised(),
        [],
    )

    def materialise_spy(df, purpose):
        nodes.extend(get_executed_plan_nodes(df))
        return materialise(df, purpose)

    monkeypatch.setattr(ranking, "materialise", materialise_spy)
    nodes += get_executed_plan_nodes(
        reports.order_report(plan.matrix(), plan.report_keys)
    )
    assert [node for node in nodes if node.startswith("Exchange rangepartitioning")]
    assert not [
        node for node in nodes if re.search("Window|SinglePartition|Join", node)
    ]


def test_wide_forecast_adds_no_shuffles_beyond_model_fit(spark, small_data):
    nodes = get_executed_plan_nodes(traces.wide_provider_forecast(spark, small_data))
    assert (
        len([node for node in nodes if node.startswith("Exchange hashpartitioning")])
        == 2
    )
