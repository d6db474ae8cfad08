"""Named jobs over a folder of release tables.

Each job takes ``(spark, data_dir)`` and optional :class:`Settings`, which name
the releases, targets and thresholds.  By default ``data_dir`` holds the Parquet
tables ``filings`` (the converted release) and ``later_filings`` (the next
release as a text-only loader stores it).  Jobs
return lazy DataFrames; jobs whose purpose is to write (the cleaned table,
exports, quarantines, the case table) write under the session's shared folder
and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.dates import parse_date_text
from laborlens.operators import (
    approx,
    cases,
    cleaning,
    contacts,
    distributions,
    frequencies,
    occupations,
    outreach,
    prospects,
    release_checks,
    selection,
    wage_estimates,
    wage_repairs,
)
from laborlens.plans import report
from laborlens.plans.ingest import landing, open_store
from laborlens.session import run_dir
from laborlens.settings import DATE_COLUMNS, INTEGER_FIELDS, Settings
from laborlens.sources.tables import path_exists, read_release, read_table, write_and_read

FILINGS = "filings"
LATER = "later_filings"
WAGE = cleaning.ANNUAL_COLUMN
SETTINGS = Settings()


# ---------------------------------------------------------------- inputs


def filings(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The first release: text fields and timestamp dates."""
    return read_release(spark, data_dir, settings.releases[0])


def later_filings(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The second release, as stored by a text-only loader."""
    return read_release(spark, data_dir, settings.releases[1])


def releases(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """All releases appended by column name, dates as timestamps."""
    return cleaning.union_periods(*[read_release(spark, data_dir, name) for name in settings.releases])


def cleaned(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The analysis table: all releases, annual wage with the report's override, outliers removed."""
    return cleaning.clean_filings(releases(spark, data_dir, settings), settings.yearly_override, settings.unit_cutoffs)


# ---------------------------------------------------------------- cleaning


def union_periods(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Both releases appended by standardised name; absent columns are NULL, every row kept."""
    return releases(spark, data_dir, settings)


def parse_release_dates(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Every distinct raw date text of the text-only release, with the timestamp it stands for."""
    later = later_filings(spark, data_dir, settings)
    cols = [c for c in DATE_COLUMNS if c in later.columns]
    texts = later.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("raw_text"))
    return texts.where(F.col("raw_text").isNotNull()).distinct().withColumn("parsed", parse_date_text("raw_text"))


def parse_wage_amount(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Every distinct offered-wage text with its parsed amount."""
    return cleaning.wage_amounts(releases(spark, data_dir, settings))


def normalize_pay_unit(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Every distinct pay-unit text with its canonical unit."""
    return cleaning.pay_units(releases(spark, data_dir, settings))


def annual_wage(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Every distinct (amount, unit) text pair, annualised with the report's override, with its outlier flag."""
    return cleaning.wage_pairs(releases(spark, data_dir, settings), settings.yearly_override)


def clean_filings(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Write the cleaned analysis table to the shared folder and return it."""
    path = run_dir(spark, "clean_filings") + "/cleaned"
    return write_and_read(spark, cleaned(spark, data_dir, settings), path)


def wage_outlier_rows(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The rows the unit-cutoff rule removes, with unit, amount and cutoff."""
    return cleaning.wage_outlier_rows(releases(spark, data_dir, settings))


def profile_columns(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Each column of the converted release with its type and non-null count."""
    return frequencies.profile_columns(read_table(spark, data_dir, settings.releases[0]))


def validate_integer_fields(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Write the values of integer fields that are not integer text to a quarantine table."""
    bad = cases.invalid_integer_values(releases(spark, data_dir, settings))
    path = run_dir(spark, "validate_integer_fields") + "/quarantine"
    return write_and_read(spark, bad, path)


# ---------------------------------------------------------------- selection


def match_titles(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Occupation titles the target-occupation rule selects, with row counts."""
    return selection.matched_titles(filings(spark, data_dir, settings), settings.soc_targets)


def match_keywords(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Job titles the keyword rule selects, with row counts."""
    return selection.matched_keywords(filings(spark, data_dir, settings), settings.job_title_keywords)


def filter_positions(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Data-position filings."""
    return selection.filter_positions(filings(spark, data_dir, settings), settings.soc_targets, settings.job_title_keywords)


def filter_transfers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Data-position filings that change employer, the flag as an integer."""
    return selection.filter_transfers(filter_positions(spark, data_dir, settings))


def filter_states(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Filings whose worksite or employer state is a target state."""
    return selection.filter_states(filings(spark, data_dir, settings), settings.target_states)


def tag_roles(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Each distinct (job title, occupation) pair of both releases with its analytics roles."""
    return selection.tag_roles(releases(spark, data_dir, settings).select("JOB_TITLE", "SOC_TITLE"))


def role_wages(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Annual wages per analytics role over the cleaned filings."""
    return selection.role_wages(cleaned(spark, data_dir, settings))


# ---------------------------------------------------------------- outreach


def _export(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, "contact_lists") + "/" + name
    contacts.export_csv(df, path)
    return contacts.read_csv_export(spark, path, df.schema)


def contact_list_transfers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The outreach list for employer changes, exported as CSV and read back."""
    out = contacts.contact_list(filings(spark, data_dir, settings), settings)
    return _export(spark, out, "output_company_list_transfer")


def contact_list_positions(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The outreach list without the employer-change filter, exported as CSV and read back."""
    everyone = replace(settings, change_employer_only=False)
    out = contacts.contact_list(filings(spark, data_dir, settings), everyone)
    return _export(spark, out, "output_company_list")


def contact_list_with_worksites(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The transfer outreach list with the worksite states behind each row, exported."""
    out = contacts.contact_list_with_worksites(filings(spark, data_dir, settings), settings)
    return _export(spark, out, "output_company_list_transfer_worksites")


def worksite_states(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Per employer name: its sorted distinct worksite states."""
    return contacts.worksite_states(filings(spark, data_dir, settings))


def employer_name_variants(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employer names of both releases that differ only in case, spacing or punctuation."""
    return contacts.employer_name_variants(releases(spark, data_dir, settings))


def employer_contact_groups(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employer name variants linked through shared contact emails."""
    run_dir(spark, "employer_contact_groups")
    return contacts.employer_contact_groups(releases(spark, data_dir, settings))


def outreach_searches(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS, folder: str | None = None) -> DataFrame:
    """Contacts for each of the users' searches, over the first release and the converted landing workbooks.

    New and changed workbooks are converted first; ``folder`` keeps them from
    run to run.  Each search is exported as CSV and read back.
    """
    store = open_store(spark, "outreach_searches", folder)
    store.refresh(landing(spark, data_dir), uuid.uuid4().hex)
    rows = cleaning.union_periods(filings(spark, data_dir, settings), store.rows())
    found = outreach.searched_contacts(rows, settings.searches, settings.contact_columns)
    path = f"{store.folder}/searches/{uuid.uuid4().hex}"
    outreach.export_searches(found, path)
    return outreach.read_searches(spark, path, found.schema)


def outreach_call_sheet(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """One line per employer to write to: contact, cases, typical pay, last activity and worksites; exported as CSV."""
    return _export(spark, outreach.call_sheet(filings(spark, data_dir, settings), settings), "call_sheet")


def new_outreach_contacts(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS, folder: str | None = None) -> DataFrame:
    """The newest release's outreach contacts whose email no earlier list holds, exported as CSV.

    Earlier lists are those of the releases before it and, with ``folder``, all
    lists that this job exported there before.
    """
    *earlier, newest = [cleaning.union_periods(read_release(spark, data_dir, name)) for name in settings.releases]
    base = folder or run_dir(spark, "new_outreach_contacts")
    known = [outreach.known_emails(contacts.contact_rows(df, settings)) for df in earlier]
    if path_exists(spark, f"{base}/emails"):
        known.append(spark.read.schema("email string").parquet(f"{base}/emails"))
    found = contacts.contact_list(newest, settings)
    for emails in known:
        found = outreach.new_contacts(found, emails)
    path = f"{base}/lists/{uuid.uuid4().hex}"
    contacts.export_csv(found, path)
    written = contacts.read_csv_export(spark, path, found.schema)
    outreach.known_emails(written).write.mode("append").parquet(f"{base}/emails")
    return written


def transfer_prospects(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employers by their chance of filing a data-position transfer in the release after the first."""
    first, later = filings(spark, data_dir, settings), later_filings(spark, data_dir, settings)
    return prospects.transfer_prospects(first, later, settings.soc_targets, settings.job_title_keywords)


def suggest_title_keywords(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Phrases that could extend the job-title keywords, with the rows each would add and how many fit."""
    return selection.suggest_keywords(releases(spark, data_dir, settings), settings.soc_targets, settings.job_title_keywords)


# ---------------------------------------------------------------- report tables


def case_totals(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases and summed worker positions per cohort (every cohort listed)."""
    return report.case_totals(spark, cleaned(spark, data_dir, settings), settings)


def monthly_cases(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases per decision month and cohort."""
    return report.monthly_cases(spark, cleaned(spark, data_dir, settings), settings)


def monthly_cases_by_worksite_state(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct cases per decision month and worksite state."""
    return report.monthly_cases_by_worksite_state(spark, cleaned(spark, data_dir, settings), settings)


def status_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Case status distribution for all filings and data positions."""
    return report.status_shares(spark, cleaned(spark, data_dir, settings), settings)


def visa_class_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Visa class distribution: upper-cased for all filings, as stored for data positions."""
    return report.visa_class_shares(spark, cleaned(spark, data_dir, settings), settings)


def full_time_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Full-time position answers over the cleaned filings."""
    return report.full_time_shares(spark, cleaned(spark, data_dir, settings), settings)


def worker_positions_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Stated worker positions per filing row, as stored."""
    return report.worker_positions_shares(spark, cleaned(spark, data_dir, settings), settings)


def dependency_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Answers to the two employer attestations over the cleaned filings."""
    return report.dependency_shares(spark, cleaned(spark, data_dir, settings), settings)


def petition_flag_shares(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Share of rows with each petition flag above zero, for all filings and data positions."""
    return report.petition_flag_shares(spark, cleaned(spark, data_dir, settings), settings)


def support_shares_when_dependent(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """SUPPORT_H1B answers among rows whose employer answers exactly 'Yes' to H_1B_DEPENDENT."""
    return report.support_shares_when_dependent(spark, cleaned(spark, data_dir, settings), settings)


def flagged_employers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Distinct employer names answering exactly 'Yes' to each attestation."""
    return report.flagged_employers(spark, cleaned(spark, data_dir, settings), settings)


def flagged_employer_counts(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Number of distinct employers answering exactly 'Yes' to each attestation."""
    return report.flagged_employer_counts(spark, cleaned(spark, data_dir, settings), settings)


def top_occupations(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The 30 most frequent occupations plus Other, over all cleaned filings."""
    return report.top_occupations(spark, cleaned(spark, data_dir, settings), settings)


def top_occupations_by_cohort(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The 40 most frequent occupations plus Other, for every cohort."""
    return report.top_occupations_by_cohort(spark, cleaned(spark, data_dir, settings), settings)


def top_employers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The 40 largest employers plus Other, per cohort."""
    return report.top_employers(spark, cleaned(spark, data_dir, settings), settings)


def top_employer_states(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employer state ranking, top 40 plus Other, per cohort."""
    return report.top_employer_states(spark, cleaned(spark, data_dir, settings), settings)


def top_worksite_states(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Worksite state ranking, top 40 plus Other, per cohort."""
    return report.top_worksite_states(spark, cleaned(spark, data_dir, settings), settings)


def occupation_medians(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage of every occupation with at least 50 wage rows."""
    return report.occupation_medians(spark, cleaned(spark, data_dir, settings), settings)


def occupation_median_extremes(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The ten highest and ten lowest occupation medians among occupations with at least ``min_extreme_rows`` rows."""
    return report.occupation_median_extremes(spark, cleaned(spark, data_dir, settings), settings)


def occupation_state_medians(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage per occupation and worksite state, for pairs with at least 50 rows."""
    return report.occupation_state_medians(spark, cleaned(spark, data_dir, settings), settings)


def wage_deciles(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Deciles of annual wage over the cleaned filings, with a formatted value."""
    return report.wage_deciles(spark, cleaned(spark, data_dir, settings), settings)


def wage_deciles_by_cohort(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Deciles of annual wage for every cohort, with a formatted value."""
    return report.wage_deciles_by_cohort(spark, cleaned(spark, data_dir, settings), settings)


def wage_summary(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of annual wage."""
    return report.wage_summary(spark, cleaned(spark, data_dir, settings), settings)


def wage_box_stats(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Box-plot statistics of annual wage over the cleaned filings."""
    return report.wage_box_stats(spark, cleaned(spark, data_dir, settings), settings)


def wage_box_outliers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Cleaned rows whose annual wage lies beyond the box-plot whiskers."""
    return report.wage_box_outliers(spark, cleaned(spark, data_dir, settings), settings)


def role_box_stats(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Box-plot statistics of annual wage per analytics role, for all filings and transfers."""
    return report.role_box_stats(spark, cleaned(spark, data_dir, settings), settings)


def role_deciles(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Wide decile table of annual wage by analytics role, for all filings and transfers."""
    return report.role_deciles(spark, cleaned(spark, data_dir, settings), settings)


def employer_wage_trend(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Median annual wage per decision month for the 40 largest employers."""
    return report.employer_wage_trend(spark, cleaned(spark, data_dir, settings), settings)


def employer_wage_profile(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Per employer: rows, distinct cases, positions, median wage and data-position rows."""
    return report.employer_wage_profile(spark, cleaned(spark, data_dir, settings), settings)


def employer_pay_against_market(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Per employer: how its offers compare with the median for the same occupation and worksite state."""
    return distributions.pay_against_market(cleaned(spark, data_dir, settings), WAGE, settings.min_group_rows)


def count_field_summary(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Every count stored as text: how many values are numbers, and how these are distributed."""
    return distributions.summarize_counts(cleaned(spark, data_dir, settings), INTEGER_FIELDS)


def estimate_missing_wages(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """An annual wage for every cleaned filing that states none, learned from the filings that do."""
    return wage_estimates.estimate_wages(cleaned(spark, data_dir, settings), run_dir(spark, "estimate_missing_wages"), WAGE)


def repair_pay_units(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Wages that the report loses or distorts because of a wrong or missing pay unit, before and after repair.

    All filings, repaired wages included, are written under ``filings`` in the
    run's folder, a release for the other jobs.
    """
    base = run_dir(spark, "repair_pay_units")
    medians = write_and_read(spark, occupation_medians(spark, data_dir, settings), f"{base}/medians")
    repaired = wage_repairs.repair_units(releases(spark, data_dir, settings), medians, settings.yearly_override, settings.unit_cutoffs)
    repaired = write_and_read(spark, repaired, f"{base}/repaired")
    wage_repairs.as_filings(repaired).write.mode("error").parquet(f"{base}/filings")
    columns = ["CASE_NUMBER", "SOC_TITLE", cleaning.AMOUNT_COLUMN, cleaning.UNIT_COLUMN, "before", "unit", "after"]
    return repaired.where("needs_repair").select(*columns)


def cohort_standouts(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employers and states that stand out in data positions and transfers against all other filings."""
    return release_checks.cohort_standouts(cleaned(spark, data_dir, settings), settings.soc_targets, settings.job_title_keywords)


def cohort_report(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """The whole cohort report: write the cleaned table once, then every report table from it.

    Returns the index of written tables with their row counts and paths.
    """
    base = run_dir(spark, "cohort_report")
    cores = spark.sparkContext.defaultParallelism
    clean = cleaned(spark, data_dir, settings)
    clean = clean.withColumn(selection.COHORT_COLUMN, selection.cohort_array(settings.soc_targets, settings.job_title_keywords))
    clean = write_and_read(spark, clean, f"{base}/cleaned", min_files=cores)
    return report.write_report(spark, clean, f"{base}/tables", settings)


# ---------------------------------------------------------------- cases


def repeated_cases(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Case numbers on more than one row across both releases."""
    out = cases.repeated_cases({FILINGS: filings(spark, data_dir, settings), LATER: later_filings(spark, data_dir, settings)})
    return out.select(
        "CASE_NUMBER", "rows",
        F.col("_n0").cast("bigint").alias("filings_rows"),
        F.col("_n1").cast("bigint").alias("later_rows"),
        "distinct_rows",
    )


def merge_release_into_cases(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS, folder: str | None = None) -> DataFrame:
    """Merge all releases into a per-case table (the last release wins) and return it.

    With ``folder``, the table there is kept: releases it already has are not merged again.
    """
    table = cases.CaseTable(spark, folder or run_dir(spark, "case_table"), dict(enumerate(settings.releases)))
    for priority, name in enumerate(settings.releases):
        table.merge(name, cleaning.union_periods(read_release(spark, data_dir, name)), priority)
    return table.view()


def release_changes(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """What the second release changes about cases of the first: fields that differ, with their values before and after."""
    return cases.release_changes(filings(spark, data_dir, settings), later_filings(spark, data_dir, settings))


def release_drift(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Which columns the second release fills differently than the first."""
    return release_checks.release_drift(filings(spark, data_dir, settings), later_filings(spark, data_dir, settings))


def withdrawn_refilings(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """For each withdrawn case the nearest case for the same job that was not withdrawn."""
    return release_checks.withdrawn_refilings(releases(spark, data_dir, settings))


def processing_times(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Days from receipt to decision per month of receipt and visa class."""
    return cases.processing_times(releases(spark, data_dir, settings))


def occupation_from_job_title(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Suggested occupations for filings without one, learned from both releases' labelled filings."""
    return occupations.occupation_from_job_title(releases(spark, data_dir, settings))


# ---------------------------------------------------------------- approximate


def approx_wage_quantiles(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Approximate annual wage percentiles 0, 10, ..., 100."""
    return approx.approx_quantiles(cleaned(spark, data_dir, settings), WAGE, settings.quantile_step)


def approx_distinct_cases_by_month(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Approximate distinct cases per decision month."""
    return approx.approx_monthly_cases(cleaned(spark, data_dir, settings))


def approx_top_employers(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Employers with at least 1% of cleaned rows, with their row counts."""
    return approx.heavy_employers(cleaned(spark, data_dir, settings), 0.01)


def approx_employer_cases(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    """Approximate distinct cases per employer."""
    return approx.approx_employer_cases(cleaned(spark, data_dir, settings))
