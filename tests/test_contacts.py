"""Outreach lists, their export, worksite states and employer groups by shared email."""

from __future__ import annotations

import datetime as dt


def _filing(job, soc, change, wstate, estate, name="E", email="a@x.example"):
    return (job, soc, change, wstate, estate, name, email)


SCHEMA = "JOB_TITLE string, SOC_TITLE string, CHANGE_EMPLOYER string, WORKSITE_STATE string, EMPLOYER_STATE string, EMPLOYER_NAME string, EMPLOYER_POC_EMAIL string"


def _union_find(pairs, keys):
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_employer_name_variants_match_brute_force(spark, small_dir):
    import regex

    from laborlens.plans import jobs

    names = [r[0] for r in jobs.releases(spark, small_dir).select("EMPLOYER_NAME").collect()]
    groups = {}
    for name in names:
        if name is None or not name.strip():
            continue
        spelling = name.strip()
        key = regex.sub(r"[^\p{L}\p{N}]+", " ", spelling.casefold()).strip()
        if key:
            entry = groups.setdefault(key, {})
            entry[spelling] = entry.get(spelling, 0) + 1
    expected = {
        k: (len(v), sum(v.values()), " | ".join(sorted(v)))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.employer_name_variants(spark, small_dir).collect()}
    assert got == expected
