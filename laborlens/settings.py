"""Domain constants and job settings.

The values below define the filing layout and the business rules of the
outreach and report jobs.  Jobs take a :class:`Settings` instance so a team can
change targets without touching code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields

# The five date fields of a filing.
DATE_COLUMNS = (
    "RECEIVED_DATE",
    "DECISION_DATE",
    "ORIGINAL_CERT_DATE",
    "BEGIN_DATE",
    "END_DATE",
)

# Standard filing fields in release order.
FILING_COLUMNS = (
    "CASE_NUMBER",
    "CASE_STATUS",
    "RECEIVED_DATE",
    "DECISION_DATE",
    "ORIGINAL_CERT_DATE",
    "VISA_CLASS",
    "SOC_TITLE",
    "JOB_TITLE",
    "FULL_TIME_POSITION",
    "BEGIN_DATE",
    "END_DATE",
    "TOTAL_WORKER_POSITIONS",
    "NEW_EMPLOYMENT",
    "CONTINUED_EMPLOYMENT",
    "CHANGE_PREVIOUS_EMPLOYMENT",
    "NEW_CONCURRENT_EMPLOYMENT",
    "CHANGE_EMPLOYER",
    "AMENDED_PETITION",
    "EMPLOYER_NAME",
    "EMPLOYER_ADDRESS1",
    "EMPLOYER_POC_LAST_NAME",
    "EMPLOYER_POC_FIRST_NAME",
    "EMPLOYER_POC_JOB_TITLE",
    "EMPLOYER_POC_EMAIL",
    "EMPLOYER_POC_ADDRESS1",
    "EMPLOYER_POC_ADDRESS2",
    "EMPLOYER_POC_CITY",
    "EMPLOYER_POC_STATE",
    "EMPLOYER_POC_POSTAL_CODE",
    "EMPLOYER_STATE",
    "WORKSITE_STATE",
    "WAGE_RATE_OF_PAY_FROM",
    "WAGE_UNIT_OF_PAY",
    "H_1B_DEPENDENT",
    "SUPPORT_H1B",
)

# The contact list's columns, in export order.
CONTACT_COLUMNS = (
    "RECEIVED_DATE",
    "JOB_TITLE",
    "SOC_TITLE",
    "TOTAL_WORKER_POSITIONS",
    "WAGE_RATE_OF_PAY_FROM",
    "WAGE_UNIT_OF_PAY",
    "EMPLOYER_NAME",
    "EMPLOYER_ADDRESS1",
    "EMPLOYER_POC_LAST_NAME",
    "EMPLOYER_POC_FIRST_NAME",
    "EMPLOYER_POC_JOB_TITLE",
    "EMPLOYER_POC_EMAIL",
    "EMPLOYER_POC_ADDRESS1",
    "EMPLOYER_POC_ADDRESS2",
    "EMPLOYER_POC_CITY",
    "EMPLOYER_POC_STATE",
    "EMPLOYER_POC_POSTAL_CODE",
    "EMPLOYER_STATE",
)

# Petition type flags: integer counts, tested for > 0.
PETITION_FLAGS = (
    "NEW_EMPLOYMENT",
    "CONTINUED_EMPLOYMENT",
    "CHANGE_PREVIOUS_EMPLOYMENT",
    "NEW_CONCURRENT_EMPLOYMENT",
    "CHANGE_EMPLOYER",
    "AMENDED_PETITION",
)

# Fields that must hold integer text.
INTEGER_FIELDS = ("TOTAL_WORKER_POSITIONS",) + PETITION_FLAGS

# Employer attestations answered Yes / No.
ATTESTATION_FLAGS = ("H_1B_DEPENDENT", "SUPPORT_H1B")

# Pay unit -> yearly multiplier (40 hours x 52 weeks for an hour).
ANNUAL_FACTORS = {"HOUR": 2080, "WEEK": 52, "BI-WEEKLY": 26, "MONTH": 12, "YEAR": 1}

# Pay unit -> largest plausible amount; YEAR has no cutoff.
UNIT_CUTOFFS = {"HOUR": 1000.0, "WEEK": 10000.0, "BI-WEEKLY": 50000.0, "MONTH": 250000.0}

# Amount above which a wage is taken as yearly whatever its unit.
DEFAULT_YEARLY_OVERRIDE = 60000.0
REPORT_YEARLY_OVERRIDE = 50000.0

# Occupation titles that mark a data position (exact match after strip and case fold).
SOC_TARGETS = ("Data Scientists", "Business Intelligence Analysts")

# Job-title keywords that mark a data position (case-insensitive substrings).
JOB_TITLE_KEYWORDS = (
    "Data Analyst",
    "Data Scientist",
    "Data Science",
    "Business Analyst",
    "Data Analytics",
    "Advanced Analytics",
)

# States kept by the outreach job (worksite or employer state).
TARGET_STATES = ("NJ", "NY", "CT")

# Analytics roles: job-title substrings and occupation prefixes, case-insensitive.
ROLE_RULES = (
    ("Data Analyst", ("data analyst", "data analytics", "advanced analytics"), ()),
    ("Data Scientist", ("data science", "data scientist"), ("data scientist",)),
    ("Business Analyst", ("business analyst",), ("business intelligence analyst",)),
)

# Report cohorts, nested: every cleaned row, data positions, and their employer changes.
COHORTS = ("all", "data_positions", "transfers")


@dataclass(frozen=True)
class Search:
    """An outreach search: occupations or title keywords, in some states or all (None), for all filings or transfers only."""

    name: str
    occupations: tuple = ()
    keywords: tuple = ()
    states: tuple | None = None
    transfers_only: bool = False


# Searches that the outreach job runs unless the settings name others.
SEARCHES = (
    Search("software_west", ("Software Developers", "Computer Systems Analysts"), (), ("CA", "OR", "WA"), True),
    Search("finance_northeast", ("Financial Analysts",), ("Accountant", "Financial Analyst"), ("NY", "NJ", "CT", "MA")),
    Search("french_titles", (), ("Ingénieur", "Analyste de données")),
)


@dataclass(frozen=True)
class Settings:
    """Releases, targets and thresholds of the outreach and report jobs.

    ``releases`` names the tables of the data folder that the report appends, in
    any number; a name with a slash is the path of a Parquet table elsewhere,
    such as converted workbooks.  The outreach jobs read the first one.
    """

    releases: tuple = ("filings", "later_filings")
    soc_targets: tuple = SOC_TARGETS
    job_title_keywords: tuple = JOB_TITLE_KEYWORDS
    target_states: tuple = TARGET_STATES
    change_employer_only: bool = True
    yearly_override: float | None = REPORT_YEARLY_OVERRIDE
    unit_cutoffs: dict = field(default_factory=lambda: dict(UNIT_CUTOFFS))
    contact_columns: tuple = CONTACT_COLUMNS
    searches: tuple = SEARCHES
    top_n_labels: int = 40
    top_n_occupations: int = 30
    min_group_rows: int = 50
    min_extreme_rows: int = 500
    extremes: int = 10
    quantile_step: float = 0.10


def load_settings(path: str) -> Settings:
    """Settings from a JSON object; fields it leaves out keep their defaults."""
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    known = {f.name for f in fields(Settings)}
    if unknown := sorted(set(given) - known):
        raise ValueError(f"unknown settings {unknown}; known are {sorted(known)}")
    if "searches" in given:
        given["searches"] = [Search(**{name: _frozen(value) for name, value in search.items()}) for search in given["searches"]]
    return Settings(**{name: _frozen(value) for name, value in given.items()})


def _frozen(value):
    return tuple(value) if isinstance(value, list) else value
