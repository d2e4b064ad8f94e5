"""Test that sketch estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import desc

from demandcast.analysis import sketches
from demandcast.plans import assessment, assessment_sql, audits, hospital_sql
from demandcast.sources.store import TableStore
from demandcast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql: str, data: str) -> dict[tuple, list]:
    """Return the sorted values of a query's last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in zip(*run_sql(sql, data).to_pydict().values()):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_quantiles(
    estimates,
    groups: dict[tuple, list],
    probabilities: list[float],
    relative_error: float,
):
    assert {row[:2] for row in estimates} == set(groups)
    for row in estimates:
        values = groups[row[:2]]
        assert row[2:4] == (len(values), values[-1])
        rank_tolerance = relative_error * len(values) + 1
        for probability, estimate in zip(probabilities, row[4:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )


def test_stay_quantiles(spark, data):
    stays_sql = f"""
        SELECT specialty, year(month_start),
               (epoch_us(discharge_ts) - epoch_us(admit_ts)) // 60000000
        FROM ({hospital_sql.ADMISSION_EVENTS})
        WHERE specialty IS NOT NULL AND month_start IS NOT NULL AND discharge_ts >= admit_ts
    """
    estimates = audits.approx_stay_quantiles(spark, data).collect()
    assert_quantiles(
        estimates, query_grouped_values(stays_sql, data), [0.5, 0.9, 0.99], 0.005
    )


def test_error_quantiles(spark, data):
    errors_sql = f"""
        SELECT specialty, method, abs(forecast - actual) / actual
        FROM ({assessment_sql.SCORED_FORECASTS})
    """
    estimates = assessment.approx_error_quantiles(spark, data).collect()
    assert_quantiles(
        estimates, query_grouped_values(errors_sql, data), [0.5, 0.8, 0.95], 0.01
    )


def test_distinct_patients(spark, data):
    visits_sql = f"""
        SELECT site, month_start, patient_id FROM ({hospital_sql.ATTENDANCE_EVENTS})
        WHERE site IS NOT NULL AND month_start IS NOT NULL AND patient_id IS NOT NULL
    """
    patients = defaultdict(list)
    for (site, month), patient_ids in query_grouped_values(visits_sql, data).items():
        fin_year_start = date(month.year - (month.month < 4), 4, 1)
        for site_key in (site, "All"):
            patients[site_key, "month", month] += patient_ids
            patients[site_key, "year", fin_year_start] += patient_ids

    estimates = audits.approx_distinct_patients(spark, data).collect()
    assert {row[:3]: row.attendances for row in estimates} == {
        k: len(v) for k, v in patients.items()
    }
    for row in estimates:
        assert row.patients == pytest.approx(
            len(set(patients[row[:3]])), rel=0.03, abs=1
        )


def test_busiest_practices(spark, data):
    visits_sql = f"""
        SELECT site, practice_id FROM ({hospital_sql.ATTENDANCE_EVENTS})
        WHERE site IS NOT NULL AND practice_id IS NOT NULL
    """
    estimates = {
        row[:2]: row for row in audits.approx_busiest_practices(spark, data).collect()
    }
    for (site,), practices in query_grouped_values(visits_sql, data).items():
        for practice, exact_count in Counter(practices).items():
            row, share = estimates.pop((site, practice), None), exact_count / len(
                practices
            )
            assert share >= 0.008 if row else share < 0.01
            if row:
                assert row.site_total == len(practices)
                assert abs(row.attendances - exact_count) <= 0.002 * len(practices)
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    practice_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 7 THEN -2 ELSE id END"
    visits_df = spark.range(400_000).selectExpr(
        "'Main Site' AS site", f"{practice_expr} AS practice_id"
    )
    [row] = sketches.find_busiest_practices(visits_df).collect()
    assert (row.practice_id, row.attendances) == (-1, pytest.approx(4000, abs=800))


def test_sample_contains_complete_spells_and_approximates_counts(
    spark, sample_data, tmp_path
):
    preview_df = audits.sampled_admissions_preview(
        spark, sample_data, output=str(tmp_path)
    )
    estimates = {row[:2]: row.estimate for row in preview_df.collect()}
    admissions_sql = f"""
        SELECT stay_class, year(month_start), episode_id
        FROM ({hospital_sql.ADMISSION_EVENTS}) WHERE month_start IS NOT NULL
    """
    for key, episodes in query_grouped_values(admissions_sql, sample_data).items():
        assert (
            abs(estimates.get(key, 0) - len(episodes))
            <= 15 * math.sqrt(len(episodes)) + 30
        )

    episodes = Warehouse(spark, sample_data).table("episodes")
    sample_df = TableStore(spark, str(tmp_path)).read(audits.SAMPLE_TABLE)
    complete_spells_df = episodes.join(sample_df, "spell_id", "left_semi").select(
        *episodes.columns
    )
    assert_same_rows(sample_df, complete_spells_df)
    assert_same_rows(
        sample_df, sketches.sample_spells(episodes.orderBy(desc("note")), 10)
    )
