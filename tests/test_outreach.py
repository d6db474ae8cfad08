"""Outreach searches, the call sheet and new contacts against plain Python answers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from laborlens.plans import jobs
from laborlens.settings import CONTACT_COLUMNS, Search, Settings, load_settings

from oracle import rows_of


def belongs(row, search: Search) -> bool:
    title, occupation = row["JOB_TITLE"], row["SOC_TITLE"]
    hit = occupation is not None and occupation.strip().casefold() in {o.casefold() for o in search.occupations}
    hit = hit or title is not None and any(re.search(re.escape(k), title, re.IGNORECASE) for k in search.keywords)
    if search.transfers_only:
        flag = (row["CHANGE_EMPLOYER"] or "").strip()
        hit = hit and bool(re.fullmatch(r"[+-]?[0-9]+", flag)) and int(flag) > 0
    if search.states is not None:
        hit = hit and bool({(row[c] or "").strip().upper() for c in ("WORKSITE_STATE", "EMPLOYER_STATE")} & set(search.states))
    return hit


def answers(rows, searches) -> list:
    return rows_of({(s.name, *[row[c] for c in CONTACT_COLUMNS]) for s in searches for row in rows if belongs(row, s)})


def test_settings_file(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"target_states": ["TX"], "searches": [{"name": "a", "keywords": ["Ingénieur"], "states": ["TX"]}]}', encoding="utf-8")
    settings = load_settings(str(path))
    assert settings.target_states == ("TX",)
    assert settings.searches == (Search("a", keywords=("Ingénieur",), states=("TX",)),)
    assert settings.soc_targets == Settings().soc_targets
    path.write_text('{"states": []}')
    with pytest.raises(ValueError, match="unknown settings"):
        load_settings(str(path))


# Made-up filings for the call sheet.
FILING = {
    "CASE_NUMBER": "c1", "SOC_TITLE": "Data Scientists", "JOB_TITLE": None, "CHANGE_EMPLOYER": "1", "WORKSITE_STATE": "NY", "EMPLOYER_STATE": "NJ",
    "EMPLOYER_NAME": "Straße AG", "EMPLOYER_POC_EMAIL": "a@firm.example", "EMPLOYER_POC_FIRST_NAME": "Ann", "EMPLOYER_POC_LAST_NAME": "A",
    "WAGE_RATE_OF_PAY_FROM": "100000", "WAGE_UNIT_OF_PAY": "Year", "RECEIVED_DATE": "2025-01-01",
}


def test_nobody_is_listed_twice(spark, medium_dir, scratch):
    same = Settings(releases=("filings", "filings"))
    left = jobs.new_outreach_contacts(spark, medium_dir, same)
    assert left.where(F.trim("EMPLOYER_POC_EMAIL") != "").count() == 0
    only = Settings(releases=("filings",))
    first = jobs.new_outreach_contacts(spark, medium_dir, only, folder=scratch)
    assert rows_of(first.collect()) == rows_of(jobs.contact_list_transfers(spark, medium_dir).collect()) != []
    again = jobs.new_outreach_contacts(spark, medium_dir, only, folder=scratch)
    assert again.where(F.trim("EMPLOYER_POC_EMAIL") != "").count() == 0
