"""The hospital's four monthly extracts and the rules that filter and classify feed events.

Each extract scans its feeds once, pushes filters down and shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from demandcast.functions.codes import (
    passes_deny_list,
    in_feed_window,
    is_code,
    map_codes,
    classify_binary,
)
from demandcast.operators.feeds import (
    conform_feed,
    filter_cohort,
    join_calendar,
    join_lookup,
    monthly_counts,
    union_feeds,
)

EMERGENCY_CARE = "01"
ZERO_DAY_STAY = "0 Day LoS"
LONGER_STAY = "1+ Day LoS"

MAIN_SITE_FEEDS = ("main_current", "main_legacy")
SATELLITE_FEEDS = ("urgent_centre", "minor_units", "satellite_legacy")
LIVE_FEEDS = ("main_current", "urgent_centre", "minor_units")

# National codes for non-acute specialties.
NON_ACUTE_SPECIALTIES = tuple("""
    199 223 290 291 331 344 345 346 360 424 499 501 560
    650 651 652 653 654 655 656 657 658 659 660 661 662
    700 710 711 712 713 715 720 721 722 723 724 725 726 727 840 920
    """.split())


@dataclass(frozen=True)
class AttendanceRules:
    """Codes and validity periods of the attendance feeds. Site codes are case-insensitive."""

    main_site: str = "Main Site"
    urgent_centre: str = "Urgent Centre"
    urgent_centre_code: str = "ZQ210"
    minor_units: Mapping[str, str] = field(
        default_factory=lambda: {"ZQ320": "North Unit", "ZQ430": "South Unit"}
    )
    legacy_site_code: str = "MH"
    legacy_dept_type: str = EMERGENCY_CARE
    legacy_months: tuple[str, str] = ("201101", "201711")
    legacy_ambulance_mode: str = "1"
    legacy_ambulance_months: tuple[str, str] = ("201101", "202206")
    ambulance_recorded_after: datetime = datetime(2022, 6, 1, 23, 59, 59)
    satellite_legacy_dept_type: str = "03"
    satellite_legacy_start: date = date(2011, 1, 1)

    @property
    def satellite_sites(self) -> dict[str, str]:
        return {self.urgent_centre_code: self.urgent_centre, **self.minor_units}

    def legacy_main_site(self) -> Column:
        return is_code("site_code", self.legacy_site_code, ignore_case=True)

    def counts_as_attendance(self, feed_name: str) -> Column:
        """Return the attendance predicate for a feed.

        Legacy feeds are valid only for the period before their replacements, or a short overlap.
        """
        if feed_name == "main_legacy":
            return self.legacy_main_site() & in_feed_window(
                "year_month", *self.legacy_months
            )
        if feed_name == "satellite_legacy":
            return in_feed_window("arrival_date", self.satellite_legacy_start)
        return lit(True)

    def counts_as_ambulance(self, feed_name: str) -> Column:
        """Return the ambulance arrival predicate for a feed.

        The legacy system flags ambulances with a mode code; the current one uses a timestamp.
        """
        if feed_name == "main_legacy":
            return (
                self.legacy_main_site()
                & in_feed_window("year_month", *self.legacy_ambulance_months)
                & is_code("arrival_mode", self.legacy_ambulance_mode)
            )
        return in_feed_window("ambulance_ts", after=self.ambulance_recorded_after)

    def arrival_date(self, feed: str) -> Column:
        return (
            col("arrival_ts").cast("date")
            if feed == "main_legacy"
            else col("arrival_date")
        )

    def dept_type(self, feed_name: str) -> Column:
        """Return the department type column for a feed.

        Legacy feeds use a constant: those systems each served one type and did not record it.
        """
        legacy_types = {
            "main_legacy": self.legacy_dept_type,
            "satellite_legacy": self.satellite_legacy_dept_type,
        }
        return (
            lit(legacy_types[feed_name])
            if feed_name in legacy_types
            else col("dept_type")
        )

    def site(self, feed: str) -> Column:
        """Return the site name: a constant for single-site feeds, else mapped from ``site_code``.

        Unknown codes map to null.
        """
        if feed in MAIN_SITE_FEEDS:
            return lit(self.main_site)
        if feed == "urgent_centre":
            return lit(self.urgent_centre)
        sites = {
            "minor_units": self.minor_units,
            "satellite_legacy": self.satellite_sites,
        }[feed]
        return map_codes("site_code", sites, ignore_case=True)


@dataclass(frozen=True)
class AdmissionRules:
    """Inclusion criteria for non-elective acute inpatient admissions at the main site."""

    admitted_after: datetime = datetime(2013, 3, 31, 23, 59, 59)
    site_code: str = "ZQ100"
    elective_method: str = "EL"
    inpatient_class: str = "1"
    excluded_spell_types: tuple[str, ...] = ("L", "O")
    non_acute_specialties: tuple[str, ...] = NON_ACUTE_SPECIALTIES

    def acute(self) -> Column:
        return passes_deny_list("national_code", self.non_acute_specialties)

    def cohort(self) -> dict[str, Column]:
        """Return the inclusion predicates in audit order, keyed by exclusion reason.

        Patients not yet discharged have no final class and are treated as inpatients.
        """
        is_inpatient = is_code("patient_class", self.inpatient_class) | isnull(
            "discharge_ts"
        )
        return {
            "not_first": is_code("first_episode", "Y"),
            "too_early": in_feed_window("admit_ts", after=self.admitted_after),
            "elective": passes_deny_list("admission_method", [self.elective_method]),
            "not_inpatient": is_inpatient,
            "other_site": is_code("site_code", self.site_code, ignore_case=True),
            "no_acute_code": self.acute(),
            "spell_type": passes_deny_list(
                "spell_type", self.excluded_spell_types, keep_null=True
            ),
        }


ATTENDANCE_RULES = AttendanceRules()
ADMISSION_RULES = AdmissionRules()


def stay_class() -> Column:
    """Classify stays as same-day or longer. Stays of unknown length count as longer."""
    return classify_binary("stay_days", "0", ZERO_DAY_STAY, LONGER_STAY)


def attendance_events(
    feeds: Mapping[str, DataFrame],
    calendar: DataFrame | None,
    rules: AttendanceRules = ATTENDANCE_RULES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Filter any of the five attendance feeds to valid rows and union them in a common schema.

    Columns: ``feed``, ``arrival_date``, ``dept_type``, ``site``, the ``passthrough_cols`` and
    ``month_start``.
    """
    conformed_dfs = [
        conform_feed(
            filter_cohort(feed_df, rules.counts_as_attendance(name)),
            {
                "arrival_date": rules.arrival_date(name),
                "dept_type": rules.dept_type(name),
                "site": rules.site(name),
                **{column: column for column in passthrough_cols},
            },
            {"feed": name},
        )
        for name, feed_df in feeds.items()
    ]
    return join_calendar(union_feeds(*conformed_dfs), calendar, "arrival_date")


def extract_attendances(
    feeds: Mapping[str, DataFrame],
    calendar: DataFrame | None,
    rules: AttendanceRules = ATTENDANCE_RULES,
) -> DataFrame:
    """Count monthly ``attendances`` per feed, department type and site."""
    events = attendance_events(feeds, calendar, rules)
    counts = monthly_counts(events, ["feed", "dept_type", "site"], "attendances")
    return counts.select("feed", "month_start", "dept_type", "site", "attendances")


def extract_flagged_arrivals(
    feeds: Mapping[str, DataFrame],
    calendar: DataFrame | None,
    rules: AttendanceRules = ATTENDANCE_RULES,
) -> DataFrame:
    """Count monthly ambulance ``arrivals`` per main-site feed, by patient arrival date."""
    ambulance_dfs = [
        conform_feed(
            filter_cohort(feed_df, rules.counts_as_ambulance(name)),
            {"arrival_date": rules.arrival_date(name)},
            {"feed": name},
        )
        for name, feed_df in feeds.items()
    ]
    events = join_calendar(union_feeds(*ambulance_dfs), calendar, "arrival_date")
    return monthly_counts(events, ["feed"], "arrivals").select(
        "feed", "month_start", "arrivals"
    )


def extract_main_site_demand(
    feeds: Mapping[str, DataFrame],
    calendar: DataFrame | None,
    rules: AttendanceRules = ATTENDANCE_RULES,
) -> DataFrame:
    """Count monthly ``attendances`` and ambulance ``arrivals`` per department type in one scan.

    The two measures have different validity periods, so either can be 0.
    """
    measures = {
        "attendances": rules.counts_as_attendance,
        "arrivals": rules.counts_as_ambulance,
    }
    flagged_dfs = [
        conform_feed(
            feed_df,
            {
                "arrival_date": rules.arrival_date(name),
                "dept_type": rules.dept_type(name),
                **{measure: predicate(name) for measure, predicate in measures.items()},
            },
            {"site": rules.main_site},
        ).filter("attendances OR arrivals")
        for name, feed_df in feeds.items()
    ]
    events = join_calendar(union_feeds(*flagged_dfs), calendar, "arrival_date")
    count_aggs = [count_if(measure).alias(measure) for measure in measures]
    return events.groupBy("month_start", "dept_type", "site").agg(*count_aggs)


def admission_events(
    episodes: DataFrame,
    specialties: DataFrame,
    calendar: DataFrame | None,
    rules: AdmissionRules = ADMISSION_RULES,
) -> DataFrame:
    """Filter episodes to the admission cohort and add ``stay_class`` and ``month_start``.

    An episode whose local code matches several acute rows in ``specialties`` appears once per
    match.
    """
    joined = join_lookup(episodes, specialties, "local_code")
    cohort = filter_cohort(joined, *rules.cohort().values()).withColumn(
        "stay_class", stay_class()
    )
    return join_calendar(cohort, calendar, "admit_ts")


def extract_admissions(
    episodes: DataFrame,
    specialties: DataFrame,
    calendar: DataFrame | None,
    rules: AdmissionRules = ADMISSION_RULES,
) -> DataFrame:
    """Count monthly ``admissions`` per specialty and stay class."""
    events = admission_events(episodes, specialties, calendar, rules)
    return monthly_counts(events, ["specialty", "stay_class"], "admissions")
