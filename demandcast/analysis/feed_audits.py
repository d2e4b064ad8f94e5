"""Data quality audits of the raw feeds: rows the extracts silently drop, fan out or double-count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    upper,
    when,
    year,
    zeroifnull,
)

from demandcast.config import ForecastConfig, ReportingLag
from demandcast.functions.codes import first_failed_rule, first_match
from demandcast.functions.periods import shift_month
from demandcast.operators.extracts import AdmissionRules, AttendanceRules, stay_class
from demandcast.operators.feeds import (
    conform_feed,
    join_calendar,
    join_lookup,
    union_feeds,
)
from demandcast.operators.history import is_immature
from demandcast.sources.schemas import EVENT_FEEDS


def profile_feed_quality(
    feeds: Mapping[str, DataFrame], calendar: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Count unusable dates, late-arriving rows and duplicate ids per feed and load month."""
    conformed = []
    for name, feed in feeds.items():
        id_col, date_col = EVENT_FEEDS[name]
        column_mapping = {
            "id": id_col,
            "day": col(date_col).cast("date"),
            "loaded_ts": "loaded_ts",
        }
        conformed.append(conform_feed(feed, column_mapping, {"feed": name}))
    events = union_feeds(*conformed).withColumn("load_month", shift_month("loaded_ts"))

    in_calendar = isnotnull("month_start")
    is_late = in_calendar & (datediff("loaded_ts", "day") > late_after_days)
    profile = (
        join_calendar(events, calendar, "day")
        .groupBy("feed", "load_month")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("day")).alias("no_date"),
            count_if(isnotnull("day") & ~in_calendar).alias("off_calendar"),
            count_if(is_late).alias("late_rows"),
        )
    )
    new_id_counts = (
        events.groupBy("feed", "id")
        .agg(F.min("load_month").alias("load_month"))
        .groupBy("feed", "load_month")
        .agg(count("*").alias("new_ids"))
    )
    duplicate_count = (col("n_rows") - zeroifnull("new_ids")).alias("repeat_rows")
    return profile.join(new_id_counts, ["feed", "load_month"], "left").select(
        *profile.columns, duplicate_count
    )


def build_exclusion_funnel(
    episodes: DataFrame,
    specialties: DataFrame,
    calendar: DataFrame,
    rules: AdmissionRules,
    config: ForecastConfig,
    lags: Sequence[ReportingLag],
) -> DataFrame:
    """Count episodes per admission year by the first inclusion rule they fail, or as ``kept``."""
    deduplicated_lookup = (
        specialties.filter(rules.acute())
        .groupBy("local_code")
        .agg(F.min("national_code").alias("national_code"))
    )
    enriched = join_lookup(episodes, deduplicated_lookup, "local_code").withColumn(
        "stay_class", stay_class()
    )
    month = col("month_start")
    inclusion_rules = {
        **rules.cohort(),
        "no_month": month.isNotNull(),
        "no_specialty": isnotnull("specialty"),
        "open_month": month < config.run_month,
        "excluded_year": ~year(month).isin(list(config.excluded_years)),
        "immature": ~is_immature(month, lags),
    }
    outcome = first_failed_rule(inclusion_rules, "kept").alias("outcome")
    return (
        join_calendar(enriched, calendar, "admit_ts")
        .groupBy(year("admit_ts").alias("admit_year"), outcome)
        .agg(count("*").alias("n_episodes"))
    )


def _count_rows_by_code(df: DataFrame, feed_name: str, code_col: str) -> DataFrame:
    return df.groupBy(lit(feed_name).alias("feed"), col(code_col).alias("code")).agg(
        count("*").alias("n_rows"),
        F.min("loaded_ts").alias("first_loaded_ts"),
        F.max("loaded_ts").alias("last_loaded_ts"),
    )


def find_unmapped_site_codes(
    feeds: Mapping[str, DataFrame], rules: AttendanceRules
) -> DataFrame:
    """Find unmapped site codes (upper-cased), whose attendances are left out of every forecast."""
    raw_code_counts = union_feeds(
        *(
            _count_rows_by_code(
                feed.filter(rules.site(name).isNull()), name, "site_code"
            )
            for name, feed in feeds.items()
        )
    )
    return raw_code_counts.groupBy("feed", upper("code").alias("code")).agg(
        lit("unmapped").alias("problem"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_loaded_ts").alias("first_loaded_ts"),
        F.max("last_loaded_ts").alias("last_loaded_ts"),
    )


def find_unmapped_specialty_codes(
    episodes: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Find local codes for which the specialty lookup drops or duplicates episodes."""
    lookup_counts = specialties.groupBy(col("local_code").alias("code")).agg(
        count("*").alias("n_entries"), count("national_code").alias("n_national")
    )
    problem = first_match(
        [
            (isnull("n_entries"), "unmapped"),
            (col("n_entries") > 1, "ambiguous"),
            (col("n_national") == 0, "no_national_code"),
        ]
    )
    code_counts = join_lookup(
        _count_rows_by_code(episodes, "episodes", "local_code"), lookup_counts, "code"
    )
    return code_counts.select(
        "feed",
        "code",
        problem.alias("problem"),
        "n_rows",
        "first_loaded_ts",
        "last_loaded_ts",
    ).filter(isnotnull("problem"))


def audit_feed_overlap(
    current: DataFrame, legacy: DataFrame, calendar: DataFrame, rules: AttendanceRules
) -> DataFrame:
    """Count visits recorded in both main-site systems, for each month in which both have data.

    Visits are matched by counting each feed per patient and day and taking the smaller count,
    which avoids a many-to-many join.
    """
    feeds = {
        "main_current": current,
        "main_legacy": legacy.filter(rules.legacy_main_site()),
    }
    measures = ("matched", "attendances_twice", "ambulances_twice")
    conformed = [
        conform_feed(
            feed,
            {
                "patient_id": "patient_id",
                "arrival_date": rules.arrival_date(name),
                "attendances_twice": rules.counts_as_attendance(name),
                "ambulances_twice": rules.counts_as_ambulance(name),
            },
            {"is_current": name == "main_current", "matched": True},
        )
        for name, feed in feeds.items()
    ]
    is_current = col("is_current")
    patient_days = (
        union_feeds(*conformed)
        .groupBy("arrival_date", "patient_id")
        .agg(
            *(
                count_if(is_current & col(name)).alias(f"current_{name}")
                for name in measures
            ),
            *(
                count_if(~is_current & col(name)).alias(f"legacy_{name}")
                for name in measures
            ),
        )
    )
    has_patient_id = isnotnull("patient_id")
    overlap_counts = [
        F.sum(
            when(has_patient_id, least(f"current_{name}", f"legacy_{name}")).otherwise(
                0
            )
        ).alias(name)
        for name in measures
    ]
    return (
        join_calendar(patient_days, calendar, "arrival_date")
        .filter(isnotnull("month_start"))
        .groupBy("month_start")
        .agg(
            F.sum("current_matched").alias("current_rows"),
            F.sum("legacy_matched").alias("legacy_rows"),
            *overlap_counts,
        )
        .filter((col("current_rows") > 0) & (col("legacy_rows") > 0))
    )
