"""Entry points for the adverse event jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators.counts import add_frequency_ranks
from trialframe.operators.skew import find_hot_keys
from trialframe.plans.deliveries import DEFAULT_CUTOFF_DATES, build_delivery_filters
from trialframe.plans.events import (
    analysis,
    estimates,
    frequencies,
    history,
    patterns,
    review,
    safety,
)
from trialframe.plans.subjects.facts import get_unique_subjects
from trialframe.plans.terminology import ACTIVE_ARMS, PLACEBO
from trialframe.sources.tables import (
    read_domain,
    read_domains,
    write_report,
    write_table,
)
from trialframe.workspace import checkpoint, generate_temp_path


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all demographics columns to the event records, keeping unmatched events.

    Events are duplicated for subjects with multiple demographics rows. Shared column names are
    suffixed with ``_x`` for the event and ``_y`` for the subject.
    """
    return frequencies.add_demographics(*read_domains(spark, data_dir, "ae", "dm"))


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first events joined to demographics, in input order.

    Only the ``n`` returned rows are joined, so the job stays cheap at any data volume.
    """
    return frequencies.preview_merge(*read_domains(spark, data_dir, "ae", "dm"), n)


def ae_merge_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the join of events to demographics for unmatched records and fan-out.

    Returns one row of totals. Unknown subjects cause unmatched events, and duplicate subjects
    cause fan-out.
    """
    return frequencies.summarise_merge(*read_domains(spark, data_dir, "ae", "dm"))


def ae_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event records per severity, ranked by frequency and by label.

    Counts are of records after the join to demographics, not subjects, and include duplicates.
    """
    counts = frequencies.count_merged(
        *read_domains(spark, data_dir, "ae", "dm"), ["aesev"]
    )
    return add_frequency_ranks(frequencies.count_severities(counts), "aesev")


def top_ae_by_arm(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Count records per actual arm for the most frequent terms.

    The top ``k`` terms are selected across all arms, so every arm reports the same terms.
    """
    counts = frequencies.count_merged(
        *read_domains(spark, data_dir, "ae", "dm"), ["aedecod"]
    )
    return frequencies.count_top_terms(checkpoint(counts), k)


def adae_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the event-level analysis table (ADAE) with treatment-emergent and occurrence flags.

    Writes the ``adae`` table and a ``no_subject`` report of events with no matching subject.
    """
    output_dir = output_dir or generate_temp_path(spark, "adae")
    ae, dm, ex = read_domains(spark, data_dir, "ae", "dm", "ex")
    event_ids = ae.select("rec_no", "studyid", "usubjid", "aeseq")
    hot_keys = find_hot_keys(ae, ["usubjid"])
    orphans = analysis.find_orphan_events(event_ids, get_unique_subjects(dm), hot_keys)
    write_report(orphans, f"{output_dir}/no_subject", "events belong to no subject")
    return write_table(analysis.build_adae(ae, dm, ex, hot_keys), f"{output_dir}/adae")


def time_to_first_ae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time-to-event table (ADTTE) for the first emergent and first serious event.

    Returns two rows per treated subject, 'ANY' and 'SERIOUS'. ``aval`` is the number of days from
    first dose to the event or, if censored (``cnsr`` is 1), to the subject's last known date.
    """
    return analysis.build_adtte(*read_domains(spark, data_dir, "ae", "dm", "ex", "ds"))


def ae_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent records for the same subject and term into episodes.

    Sites often report one illness as several records. Returns one row per episode, with its dates,
    record count and worst severity.
    """
    return analysis.collapse_episodes(read_domain(spark, data_dir, "ae"))


def ae_dose_at_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dose that the subject was taking on each event's onset date.

    Returns one row per event. A dosing interval without an end date is treated as ongoing. If
    several intervals cover the onset date, the one with the latest start is used.
    """
    return analysis.add_dose_at_onset(*read_domains(spark, data_dir, "ae", "ex"))


def teae_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects with treatment-emergent events per arm, body system and term.

    An event is treatment-emergent if it started on or after the first dose. Each row counts
    distinct subjects, so the 'term', 'system' and 'any' levels are not additive. The denominator
    of ``pct`` is the number of treated subjects in the arm.
    """
    return safety.tabulate_incidence(*read_domains(spark, data_dir, "ae", "dm", "ex"))


def teae_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects with any, serious, severe, related or fatal emergent events per study.

    Returns one row per study and actual arm, with its treated subjects as the denominator.
    """
    return safety.tabulate_overview(*read_domains(spark, data_dir, "ae", "dm", "ex"))


def ae_worst_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject once per term, at the worst severity of their emergent events.

    Returns one row per actual arm and term. The four severity counts sum to its subject count.
    """
    return safety.tabulate_worst_severity(
        *read_domains(spark, data_dir, "ae", "dm", "ex")
    )


def exposure_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's incidence per 100 subject-years, to compare arms with unequal exposure.

    Time at risk runs from the first dose to the term's first onset or the last dose.
    """
    return safety.tabulate_rates(*read_domains(spark, data_dir, "ae", "dm", "ex"))


def ae_risk_ratio(
    spark: SparkSession,
    data_dir: str,
    active_arms: Sequence[str] = ACTIVE_ARMS,
    control_arm: str = PLACEBO,
) -> DataFrame:
    """Screen all terms for safety signals using the risk ratio versus control, pooled over studies.

    Comparisons are stratified by study (Mantel-Haenszel) to avoid confounding by differences
    between studies. Returns one row per active arm and term, with a 95% confidence interval.
    """
    tables = read_domains(spark, data_dir, "ae", "dm", "ex")
    return safety.estimate_risk_ratios(*tables, active_arms, control_arm)


def ae_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event records per subject for each actual arm.

    Subjects without events are included. ``pct_at_least`` is the percentage of subjects with at
    least that many records.
    """
    return patterns.tabulate_events_per_subject(
        *read_domains(spark, data_dir, "ae", "dm")
    )


def top_ae_by_subgroup(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the terms that affect the most subjects within each sex, race and age group.

    Returns up to ``k`` rows per subgroup, each with the percentage of the subgroup affected.
    """
    return patterns.rank_terms_by_subgroup(
        *read_domains(spark, data_dir, "ae", "dm"), k
    )


def site_ae_reporting(
    spark: SparkSession,
    data_dir: str,
    flag_below: float = patterns.UNDER_REPORTING_Z_THRESHOLD,
) -> DataFrame:
    """Flag sites whose event reporting rate is far below that of the rest of the study.

    Under-reporting warrants a monitoring visit. Returns one row per site, with a binomial z-score
    for the proportion of its treated subjects with an event.
    """
    tables = read_domains(spark, data_dir, "ae", "dm", "ex")
    return patterns.compare_site_reporting(*tables, flag_below)


def ae_term_pairs(
    spark: SparkSession, data_dir: str, min_subjects: int = 5
) -> DataFrame:
    """Find pairs of terms that co-occur in the same subjects, and compute their lift.

    Returns one row per pair seen in at least ``min_subjects`` subjects. A ``lift`` well above 1
    suggests a syndrome that was reported as separate symptoms.
    """
    return patterns.find_term_pairs(read_domain(spark, data_dir, "ae"), min_subjects)


def ae_narrative_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all events for subjects who require a safety narrative in the study report.

    These are subjects who had a serious or fatal event, died, or discontinued due to an event.
    """
    return review.list_narrative_events(*read_domains(spark, data_dir, "ae", "ds"))


def ae_coding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verbatim terms that were coded inconsistently within a study, for coders to reconcile.

    Returns one row per study, verbatim term and minority coded term, with the most common coding.
    """
    return review.find_coding_conflicts(read_domain(spark, data_dir, "ae"))


def approx_subjects_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects per term, per body system and overall.

    Intended for exploring large pooled datasets. Record counts are exact, and subject counts are
    accurate to about 1%.
    """
    return estimates.estimate_subjects(read_domain(spark, data_dir, "ae"))


def approx_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of event duration for every term.

    Only events with both start and end dates are included. Each quartile is an observed duration,
    with a rank error of at most 0.1% of the term's events.
    """
    return estimates.estimate_duration_quartiles(read_domain(spark, data_dir, "ae"))


def approx_frequent_verbatims(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent verbatim terms, as candidates for coding rules.

    Case and surrounding spaces are ignored. Every verbatim term found in at least ``min_share`` of
    the rows is returned.
    """
    return estimates.estimate_frequent_verbatims(
        read_domain(spark, data_dir, "ae"), min_share
    )


def ae_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event record's audit trail: its versions and their validity periods.

    An unchanged duplicate does not create a version. ``valid_to`` is null for the current version.
    """
    return history.build_version_history(read_domain(spark, data_dir, "ae"))


def ae_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = DEFAULT_CUTOFF_DATES,
    first_delivery: int = 1,
) -> DataFrame:
    """Upsert deliveries of new and corrected events into a stored table of latest versions.

    ``cuts`` splits the input by load time into deliveries, numbered from ``first_delivery``.
    A delivery already applied to ``output_dir`` with the same rows is skipped, and no row is
    counted twice. A rerun therefore resumes where it stopped, even with more input or different
    cutoffs.
    """
    store = history.EventStore(
        spark, output_dir or generate_temp_path(spark, "ae-upsert")
    )
    ae = read_domain(spark, data_dir, "ae")
    for delivery_no, delivery_filter in build_delivery_filters(
        cuts, first_delivery
    ).items():
        store.apply(delivery_no, ae.where(delivery_filter))
    return store.latest.read()
