"""DuckDB SQL that states what each job returns, used to check the Spark jobs.

The SQL reads the tables as views named after them (``filings``,
``later_filings``) and is built from shared fragments: the appended releases,
the cleaned table and the cohort expansion.  It is written independently of
the Spark code, from the same rules, so the two implementations check each other.
"""

from __future__ import annotations

from laborlens.settings import (
    ANNUAL_FACTORS,
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    FILING_COLUMNS,
    INTEGER_FIELDS,
    JOB_TITLE_KEYWORDS,
    PETITION_FLAGS,
    REPORT_YEARLY_OVERRIDE,
    SOC_TARGETS,
    TARGET_STATES,
    UNIT_CUTOFFS,
)

# Python's str.strip() white space, as a DuckDB string expression.
WS = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)
WS_CLASS = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def nonblank(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def date_text(x: str) -> str:
    s = "regexp_replace(" + strip(x) + r", '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( |$)', '\3-\1-\2\4')"
    pattern = r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?'"
    return (
        f"CASE WHEN regexp_full_match({s}, {pattern}) AND NOT starts_with({s}, '0000') "
        f"THEN try_cast({s} AS TIMESTAMP) END"
    )


def amount(x: str) -> str:
    head = f"split_part(regexp_replace({x}, '[,$" + WS_CLASS + "]', '', 'g'), '-', 1)"
    return (
        f"CASE WHEN regexp_full_match({head}, " + r"'\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?'"
        f") THEN try_cast({head} AS DOUBLE) END"
    )


def unit(x: str) -> str:
    t = f"replace(upper({strip(x)}), '_', '-')"
    return (
        f"CASE WHEN {t} IN ('BIWEEKLY', 'BI-WEEKLY') THEN 'BI-WEEKLY' "
        f"WHEN {t} IN ('HOUR', 'WEEK', 'MONTH', 'YEAR') THEN {t} END"
    )


def _lookup(u: str, table: dict) -> str:
    return "CASE " + " ".join(f"WHEN {u} = {_q(k)} THEN {float(v)}" for k, v in table.items()) + " END"


def annual(a: str, u: str, override: float = REPORT_YEARLY_OVERRIDE) -> str:
    return f"CASE WHEN {a} > {float(override)} THEN {a} ELSE {a} * {_lookup(u, ANNUAL_FACTORS)} END"


def outlier(a: str, u: str) -> str:
    return f"coalesce({a} > {_lookup(u, UNIT_CUTOFFS)}, false)"


def int_value(x: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(x)}, '[+-]?[0-9]+') THEN try_cast({strip(x)} AS BIGINT) END"


def is_int(x: str) -> str:
    return f"coalesce(regexp_full_match({strip(x)}, '[+-]?[0-9]+'), false)"


def positive_number(x: str) -> str:
    pattern = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return f"coalesce(CASE WHEN regexp_full_match({strip(x)}, {pattern}) THEN try_cast({strip(x)} AS DOUBLE) > 0 END, false)"


def contains_any(x: str, words) -> str:
    alternation = "|".join(w.lower() for w in words)
    return f"coalesce(regexp_matches({x}, {_q('(?i)' + alternation)}), false)"


def starts_any(x: str, words) -> str:
    alternation = "|".join(w.lower() for w in words)
    return f"coalesce(regexp_matches({x}, {_q('(?i)^(' + alternation + ')')}), false)"


POSITION = (
    f"(coalesce(lower({strip('SOC_TITLE')}) IN ({', '.join(_q(t.lower()) for t in SOC_TARGETS)}), false) "
    f"OR {contains_any('JOB_TITLE', JOB_TITLE_KEYWORDS)})"
)
TRANSFER = f"coalesce({int_value('CHANGE_EMPLOYER')} > 0, false)"
STATES = " OR ".join(
    f"coalesce(upper({strip(c)}) IN ({', '.join(_q(s) for s in TARGET_STATES)}), false)"
    for c in ("WORKSITE_STATE", "EMPLOYER_STATE")
)
ROLE_SQL = {
    "Data Analyst": contains_any("JOB_TITLE", ["data analyst", "data analytics", "advanced analytics"]),
    "Data Scientist": f"({contains_any('JOB_TITLE', ['data science', 'data scientist'])} OR {starts_any('SOC_TITLE', ['data scientist'])})",
    "Business Analyst": f"({starts_any('SOC_TITLE', ['business intelligence analyst'])} OR {contains_any('JOB_TITLE', ['business analyst'])})",
}

LATER_DATES = [c for c in DATE_COLUMNS if c != "ORIGINAL_CERT_DATE"]

RELEASES_CTE = (
    "releases AS (SELECT * FROM filings UNION ALL BY NAME SELECT * REPLACE ("
    + ", ".join(f"{date_text(c)} AS {c}" for c in LATER_DATES)
    + ") FROM later_filings)"
)
CLEAN_CTE = (
    RELEASES_CTE
    + ", clean AS (SELECT * EXCLUDE (_a, _u), "
    + annual("_a", "_u")
    + " AS OFFERED_WAGE_ANNUAL_USD FROM (SELECT *, "
    + amount("WAGE_RATE_OF_PAY_FROM")
    + " AS _a, "
    + unit("WAGE_UNIT_OF_PAY")
    + " AS _u FROM releases) WHERE NOT "
    + outlier("_a", "_u")
    + ")"
)
COHORTS_CTE = (
    CLEAN_CTE
    + ", cohorts AS (SELECT 'all' AS cohort, * FROM clean"
    + f" UNION ALL SELECT 'data_positions' AS cohort, * FROM clean WHERE {POSITION}"
    + f" UNION ALL SELECT 'transfers' AS cohort, * FROM clean WHERE {POSITION} AND {TRANSFER})"
)


def _shares(source: str, value: str, keys: str = "", digits: int = 2) -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    scale = 10**digits
    return (
        f"SELECT {k}value, count, round_even(CAST(count AS DOUBLE) / sum(count) OVER ({part}) * 100 * {scale}, 0) / {scale} AS pct "
        f"FROM (SELECT {k}{value} AS value, CAST(count(*) AS BIGINT) AS count FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL)"
    )


def _top(cohorts: list[str], label: str, n: int) -> str:
    where = "cohort IN (" + ", ".join(_q(c) for c in cohorts) + ")"
    return (
        f"WITH {COHORTS_CTE}, counts AS (SELECT cohort, {nonblank(label)} AS value, CAST(count(*) AS BIGINT) AS count "
        f"FROM cohorts WHERE {where} AND {nonblank(label)} IS NOT NULL GROUP BY ALL), "
        "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort ORDER BY count DESC, value) AS INTEGER) AS rank, "
        "sum(count) OVER (PARTITION BY cohort) AS total, count(*) OVER (PARTITION BY cohort) AS labels FROM counts), "
        f"rows AS (SELECT cohort, rank, value, count, false AS is_other, total FROM ranked WHERE rank <= {n} "
        f"UNION ALL SELECT cohort, {n + 1}, 'Other', CAST(sum(count) AS BIGINT), true, any_value(total) FROM ranked "
        f"WHERE rank > {n} GROUP BY cohort) "
        "SELECT cohort, rank, value, count, round_even(CAST(count AS DOUBLE) / total * 100 * 10, 0) / 10 AS pct, is_other FROM rows"
    )


def _quantiles(values: str, fractions: list[float]) -> str:
    return f"quantile_cont(CAST({values} AS DOUBLE), [{', '.join(repr(f) for f in fractions)}])"


DECILES = [i / 10 for i in range(11)]
CONTACTS = ", ".join(CONTACT_COLUMNS)

PARSE_WAGE_AMOUNT_SQL = (
    f"WITH {RELEASES_CTE} SELECT raw_amount, {amount('raw_amount')} AS amount FROM "
    "(SELECT DISTINCT WAGE_RATE_OF_PAY_FROM AS raw_amount FROM releases WHERE WAGE_RATE_OF_PAY_FROM IS NOT NULL)"
)
NORMALIZE_PAY_UNIT_SQL = (
    f"WITH {RELEASES_CTE} SELECT raw_unit, {unit('raw_unit')} AS unit FROM "
    "(SELECT DISTINCT WAGE_UNIT_OF_PAY AS raw_unit FROM releases WHERE WAGE_UNIT_OF_PAY IS NOT NULL)"
)
ANNUAL_WAGE_SQL = (
    f"WITH {RELEASES_CTE} SELECT raw_amount, raw_unit, amount, unit, {annual('amount', 'unit')} AS annual_wage, "
    f"{outlier('amount', 'unit')} AS is_outlier FROM (SELECT raw_amount, raw_unit, {amount('raw_amount')} AS amount, "
    f"{unit('raw_unit')} AS unit FROM (SELECT DISTINCT WAGE_RATE_OF_PAY_FROM AS raw_amount, WAGE_UNIT_OF_PAY AS raw_unit FROM releases))"
)
UNION_PERIODS_SQL = f"WITH {RELEASES_CTE} SELECT * FROM releases"
CLEAN_FILINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"
PARSE_RELEASE_DATES_SQL = (
    "SELECT raw_text, " + date_text("raw_text") + " AS parsed FROM (SELECT DISTINCT raw_text FROM ("
    + " UNION ALL ".join(f"SELECT {c} AS raw_text FROM later_filings" for c in LATER_DATES)
    + ") WHERE raw_text IS NOT NULL)"
)
WAGE_OUTLIER_ROWS_SQL = (
    f"WITH {RELEASES_CTE} SELECT CASE_NUMBER, EMPLOYER_NAME, WAGE_RATE_OF_PAY_FROM, WAGE_UNIT_OF_PAY, u AS unit, a AS amount, "
    f"{_lookup('u', UNIT_CUTOFFS)} AS cutoff FROM (SELECT *, {amount('WAGE_RATE_OF_PAY_FROM')} AS a, "
    f"{unit('WAGE_UNIT_OF_PAY')} AS u FROM releases) WHERE {outlier('a', 'u')}"
)
PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {_q(c)} AS column_name, {_q('timestamp_ntz' if c in DATE_COLUMNS else 'string')} AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count, CAST(count(*) AS BIGINT) AS row_count FROM filings"
    for c in FILING_COLUMNS
)
VALIDATE_INTEGER_FIELDS_SQL = f"WITH {RELEASES_CTE} " + " UNION ALL ".join(
    f"SELECT CASE_NUMBER, {_q(c)} AS column_name, {c} AS raw_value FROM releases WHERE NOT {is_int(c)}"
    for c in INTEGER_FIELDS
)
MATCH_TITLES_SQL = (
    "SELECT SOC_TITLE, CAST(count(*) AS BIGINT) AS rows FROM filings WHERE "
    f"coalesce(lower({strip('SOC_TITLE')}) IN ({', '.join(_q(t.lower()) for t in SOC_TARGETS)}), false) GROUP BY SOC_TITLE"
)
MATCH_KEYWORDS_SQL = (
    f"SELECT JOB_TITLE, CAST(count(*) AS BIGINT) AS rows FROM filings WHERE {contains_any('JOB_TITLE', JOB_TITLE_KEYWORDS)} "
    "GROUP BY JOB_TITLE"
)
FILTER_POSITIONS_SQL = f"SELECT * FROM filings WHERE {POSITION}"
FILTER_TRANSFERS_SQL = (
    f"SELECT * REPLACE ({int_value('CHANGE_EMPLOYER')} AS CHANGE_EMPLOYER) FROM filings WHERE {POSITION} AND {TRANSFER}"
)
FILTER_STATES_SQL = f"SELECT * FROM filings WHERE {STATES}"
TAG_ROLES_SQL = (
    f"WITH {RELEASES_CTE} SELECT JOB_TITLE, SOC_TITLE, {ROLE_SQL['Data Analyst']} AS is_data_analyst, "
    f"{ROLE_SQL['Data Scientist']} AS is_data_scientist, {ROLE_SQL['Business Analyst']} AS is_business_analyst, "
    "CAST(count(*) AS BIGINT) AS rows FROM releases GROUP BY JOB_TITLE, SOC_TITLE"
)
ROLE_WAGES_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"SELECT {_q(role)} AS role, CASE_NUMBER, OFFERED_WAGE_ANNUAL_USD FROM clean WHERE OFFERED_WAGE_ANNUAL_USD > 0 AND {cond}"
    for role, cond in ROLE_SQL.items()
)
CONTACT_LIST_TRANSFERS_SQL = f"SELECT DISTINCT {CONTACTS} FROM filings WHERE {POSITION} AND {TRANSFER} AND ({STATES})"
CONTACT_LIST_POSITIONS_SQL = f"SELECT DISTINCT {CONTACTS} FROM filings WHERE {POSITION} AND ({STATES})"
_STATE = f"upper({nonblank('WORKSITE_STATE')})"
CONTACT_LIST_WITH_WORKSITES_SQL = (
    f"SELECT {CONTACTS}, nullif(string_agg(DISTINCT {_STATE}, ',' ORDER BY {_STATE}), '') AS WORKSITE_STATES "
    f"FROM filings WHERE {POSITION} AND {TRANSFER} AND ({STATES}) GROUP BY ALL"
)
WORKSITE_STATES_SQL = (
    f"SELECT EMPLOYER_NAME, nullif(string_agg(DISTINCT {_STATE}, ',' ORDER BY {_STATE}), '') AS WORKSITE_STATES "
    "FROM filings WHERE EMPLOYER_NAME IS NOT NULL GROUP BY EMPLOYER_NAME"
)
CASE_TOTALS_SQL = (
    f"WITH {COHORTS_CTE}, t AS (SELECT cohort, CAST(count(DISTINCT CASE_NUMBER) AS BIGINT) AS total_cases, "
    f"CAST(coalesce(sum({int_value('TOTAL_WORKER_POSITIONS')}), 0) AS BIGINT) AS total_positions FROM cohorts GROUP BY cohort) "
    "SELECT d.cohort, coalesce(total_cases, 0) AS total_cases, coalesce(total_positions, 0) AS total_positions "
    "FROM (VALUES ('all'), ('data_positions'), ('transfers')) d(cohort) LEFT JOIN t USING (cohort)"
)
MONTHLY_CASES_SQL = (
    f"WITH {COHORTS_CTE}, f AS (SELECT cohort, bool_or(DECISION_DATE IS NOT NULL) AS has_date FROM cohorts GROUP BY cohort) "
    "SELECT cohort, strftime(CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END, '%Y-%m') AS DECISION_MONTH, "
    "CAST(count(DISTINCT CASE_NUMBER) AS BIGINT) AS CASE_COUNT FROM cohorts JOIN f USING (cohort) "
    "WHERE (CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END) IS NOT NULL GROUP BY ALL"
)
MONTHLY_CASES_BY_WORKSITE_STATE_SQL = (
    f"WITH {CLEAN_CTE}, f AS (SELECT bool_or(DECISION_DATE IS NOT NULL) AS has_date FROM clean) "
    "SELECT strftime(CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END, '%Y-%m') AS DECISION_MONTH, "
    f"{_STATE} AS WORKSITE_STATE, CAST(count(DISTINCT CASE_NUMBER) AS BIGINT) AS CASE_COUNT FROM clean, f "
    f"WHERE (CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END) IS NOT NULL AND {_STATE} IS NOT NULL GROUP BY ALL"
)
STATUS_SHARES_SQL = (
    f"WITH {COHORTS_CTE}, s AS (SELECT cohort, CASE_STATUS FROM cohorts WHERE cohort IN ('all', 'data_positions')) "
    + _shares("s", "CASE_STATUS", "cohort")
)
VISA_CLASS_SHARES_SQL = (
    f"WITH {COHORTS_CTE}, v AS (SELECT cohort, CASE WHEN cohort = 'all' THEN upper(VISA_CLASS) ELSE VISA_CLASS END AS visa "
    "FROM cohorts WHERE cohort IN ('all', 'data_positions')) " + _shares("v", "visa", "cohort")
)
FULL_TIME_SHARES_SQL = f"WITH {CLEAN_CTE} " + _shares("clean", "FULL_TIME_POSITION")
WORKER_POSITIONS_SHARES_SQL = f"WITH {CLEAN_CTE} " + _shares("clean", "TOTAL_WORKER_POSITIONS")
DEPENDENCY_SHARES_SQL = (
    f"WITH {CLEAN_CTE}, a AS (SELECT 'H_1B_DEPENDENT' AS flag_column, H_1B_DEPENDENT AS answer FROM clean "
    "UNION ALL SELECT 'SUPPORT_H1B', SUPPORT_H1B FROM clean) " + _shares("a", "answer", "flag_column")
)
PETITION_FLAG_SHARES_SQL = f"WITH {COHORTS_CTE} " + " UNION ALL ".join(
    f"SELECT d.cohort, {_q(c)} AS variable, CAST(count_if(x.cohort IS NOT NULL AND {positive_number('x.' + c)}) AS BIGINT) AS nonzero_count, "
    "CAST(count(x.cohort) AS BIGINT) AS total_rows, "
    f"CASE WHEN count(x.cohort) > 0 THEN CAST(format('{{:.1f}}', count_if(x.cohort IS NOT NULL AND {positive_number('x.' + c)}) / count(x.cohort) * 100) AS DOUBLE) END AS pct_nonzero "
    "FROM (VALUES ('all'), ('data_positions')) d(cohort) LEFT JOIN cohorts x ON x.cohort = d.cohort GROUP BY d.cohort"
    for c in PETITION_FLAGS
)
SUPPORT_SHARES_WHEN_DEPENDENT_SQL = (
    f"WITH {CLEAN_CTE}, d AS (SELECT SUPPORT_H1B FROM clean WHERE H_1B_DEPENDENT = 'Yes') " + _shares("d", "SUPPORT_H1B")
)
FLAGGED_EMPLOYERS_SQL = (
    f"WITH {CLEAN_CTE} SELECT DISTINCT 'H_1B_DEPENDENT' AS flag_column, EMPLOYER_NAME FROM clean WHERE H_1B_DEPENDENT = 'Yes' "
    "UNION SELECT DISTINCT 'SUPPORT_H1B', EMPLOYER_NAME FROM clean WHERE SUPPORT_H1B = 'Yes'"
)
FLAGGED_EMPLOYER_COUNTS_SQL = (
    f"WITH {CLEAN_CTE}, f AS (SELECT DISTINCT 'H_1B_DEPENDENT' AS flag_column, EMPLOYER_NAME FROM clean WHERE H_1B_DEPENDENT = 'Yes' "
    "UNION SELECT DISTINCT 'SUPPORT_H1B', EMPLOYER_NAME FROM clean WHERE SUPPORT_H1B = 'Yes') "
    "SELECT d.flag_column, CAST(count(f.flag_column) AS BIGINT) AS employers FROM (VALUES ('H_1B_DEPENDENT'), ('SUPPORT_H1B')) d(flag_column) "
    "LEFT JOIN f USING (flag_column) GROUP BY d.flag_column"
)
TOP_OCCUPATIONS_SQL = _top(["all"], "SOC_TITLE", 30)
TOP_OCCUPATIONS_BY_COHORT_SQL = _top(["all", "data_positions", "transfers"], "SOC_TITLE", 40)
TOP_EMPLOYERS_SQL = _top(["all", "data_positions", "transfers"], "EMPLOYER_NAME", 40)
TOP_EMPLOYER_STATES_SQL = _top(["all", "data_positions", "transfers"], "EMPLOYER_STATE", 40)
TOP_WORKSITE_STATES_SQL = _top(["all", "data_positions", "transfers"], "WORKSITE_STATE", 40)


def _medians(min_rows: int, extra_key: str = "") -> str:
    key = f", {extra_key}" if extra_key else ""
    return (
        f"SELECT {nonblank('SOC_TITLE')} AS SOC_TITLE{key}, CAST(count(*) AS BIGINT) AS n, "
        "quantile_cont(OFFERED_WAGE_ANNUAL_USD, 0.5) AS median_annual FROM clean "
        f"WHERE {nonblank('SOC_TITLE')} IS NOT NULL AND OFFERED_WAGE_ANNUAL_USD IS NOT NULL "
        f"{'AND ' + extra_key.split(' AS ')[0] + ' IS NOT NULL ' if extra_key else ''}"
        f"GROUP BY ALL HAVING count(*) >= {min_rows}"
    )


OCCUPATION_MEDIANS_SQL = f"WITH {CLEAN_CTE} " + _medians(50)
OCCUPATION_STATE_MEDIANS_SQL = f"WITH {CLEAN_CTE} " + _medians(50, f"{_STATE} AS WORKSITE_STATE")
OCCUPATION_MEDIAN_EXTREMES_SQL = (
    f"WITH {CLEAN_CTE}, m AS ({_medians(500)}) "
    "SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY median_annual DESC, SOC_TITLE) AS INTEGER) AS rank, SOC_TITLE, n, median_annual "
    "FROM m QUALIFY rank <= 10 UNION ALL "
    "SELECT 'bottom', CAST(row_number() OVER (ORDER BY median_annual, SOC_TITLE) AS INTEGER) AS rank, SOC_TITLE, n, median_annual "
    "FROM m QUALIFY rank <= 10"
)
WAGE_DECILES_SQL = (
    f"WITH {CLEAN_CTE}, q AS (SELECT {_quantiles('OFFERED_WAGE_ANNUAL_USD', DECILES)} AS qs FROM clean "
    "WHERE OFFERED_WAGE_ANNUAL_USD IS NOT NULL HAVING count(*) > 0) "
    "SELECT CAST((i - 1) * 10 AS INTEGER) AS percentile, qs[i] AS value, format('{:,.0f}', qs[i]) AS value_fmt "
    "FROM q, range(1, 12) r(i)"
)
WAGE_DECILES_BY_COHORT_SQL = (
    f"WITH {COHORTS_CTE}, q AS (SELECT cohort, {_quantiles('OFFERED_WAGE_ANNUAL_USD', DECILES)} AS qs FROM cohorts "
    "WHERE OFFERED_WAGE_ANNUAL_USD IS NOT NULL GROUP BY cohort) "
    "SELECT cohort, CAST((i - 1) * 10 AS INTEGER) AS percentile, qs[i] AS value, format('{:,.0f}', qs[i]) AS value_fmt "
    "FROM q, range(1, 12) r(i)"
)
WAGE_SUMMARY_SQL = (
    f"WITH {CLEAN_CTE}, q AS (SELECT CAST(count(OFFERED_WAGE_ANNUAL_USD) AS BIGINT) AS count, avg(OFFERED_WAGE_ANNUAL_USD) AS mean, "
    "stddev_samp(OFFERED_WAGE_ANNUAL_USD) AS std, min(OFFERED_WAGE_ANNUAL_USD) AS min, "
    f"{_quantiles('OFFERED_WAGE_ANNUAL_USD', [0.25, 0.5, 0.75])} AS qs, max(OFFERED_WAGE_ANNUAL_USD) AS max FROM clean) "
    "SELECT count, mean, std, min, qs[1] AS p25, qs[2] AS p50, qs[3] AS p75, max FROM q"
)


def _box(source: str, keys: str) -> str:
    k = f"{keys}, " if keys else ""
    join = f"USING ({keys})" if keys else "ON true"
    return (
        f"q AS (SELECT {k}CAST(count(*) AS BIGINT) AS n, {_quantiles('w', [0.25, 0.5, 0.75])} AS qs FROM {source} GROUP BY ALL), "
        f"f AS (SELECT {k}n, qs[1] AS q1, qs[2] AS median, qs[3] AS q3, qs[3] - qs[1] AS iqr, "
        "qs[1] - 1.5 * (qs[3] - qs[1]) AS lower_fence, qs[3] + 1.5 * (qs[3] - qs[1]) AS upper_fence FROM q), "
        f"b AS (SELECT {k}any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3, "
        "any_value(iqr) AS iqr, any_value(lower_fence) AS lower_fence, any_value(upper_fence) AS upper_fence, "
        "least(min(w) FILTER (WHERE w >= lower_fence), any_value(q1)) AS lower_whisker, "
        "greatest(max(w) FILTER (WHERE w <= upper_fence), any_value(q3)) AS upper_whisker, "
        f"CAST(count_if(w < lower_fence OR w > upper_fence) AS BIGINT) AS outliers FROM {source} JOIN f {join} GROUP BY ALL)"
    )


_WAGES = "(SELECT OFFERED_WAGE_ANNUAL_USD AS w FROM clean WHERE OFFERED_WAGE_ANNUAL_USD IS NOT NULL) v"
WAGE_BOX_STATS_SQL = (
    f"WITH {CLEAN_CTE}, {_box(_WAGES, '')} SELECT q1, median, q3, iqr, lower_fence, upper_fence, lower_whisker, upper_whisker, outliers FROM b"
)
WAGE_BOX_OUTLIERS_SQL = (
    f"WITH {CLEAN_CTE}, {_box(_WAGES, '')} SELECT CASE_NUMBER, EMPLOYER_NAME, SOC_TITLE, OFFERED_WAGE_ANNUAL_USD, "
    "CASE WHEN OFFERED_WAGE_ANNUAL_USD < lower_whisker THEN 'low' ELSE 'high' END AS side FROM clean, b "
    "WHERE OFFERED_WAGE_ANNUAL_USD < lower_whisker OR OFFERED_WAGE_ANNUAL_USD > upper_whisker"
)
_ROLE_COHORT_WAGES = "rw AS (" + " UNION ALL ".join(
    f"SELECT cohort, {_q(role)} AS role, OFFERED_WAGE_ANNUAL_USD AS w FROM cohorts "
    f"WHERE cohort IN ('all', 'transfers') AND OFFERED_WAGE_ANNUAL_USD > 0 AND {cond}"
    for role, cond in ROLE_SQL.items()
) + ")"
ROLE_BOX_STATS_SQL = (
    f"WITH {COHORTS_CTE}, {_ROLE_COHORT_WAGES}, {_box('rw', 'cohort, role')} "
    "SELECT cohort, role, n, q1, median, q3, lower_whisker, upper_whisker, outliers FROM b"
)
ROLE_DECILES_SQL = (
    f"WITH {COHORTS_CTE}, {_ROLE_COHORT_WAGES}, q AS (SELECT d.cohort, "
    + ", ".join(
        f"{_quantiles('w', DECILES)} FILTER (WHERE role = {_q(role)}) AS {key}"
        for role, key in (("Data Analyst", "da"), ("Data Scientist", "ds"), ("Business Analyst", "ba"))
    )
    + " FROM (VALUES ('all'), ('transfers')) d(cohort) LEFT JOIN rw USING (cohort) GROUP BY d.cohort) "
    "SELECT cohort, CAST((i - 1) * 10 AS INTEGER) AS percentile, da[i] AS data_analyst, ds[i] AS data_scientist, "
    "ba[i] AS business_analyst FROM q, range(1, 12) r(i)"
)
EMPLOYER_WAGE_PROFILE_SQL = (
    f"WITH {CLEAN_CTE} SELECT {nonblank('EMPLOYER_NAME')} AS EMPLOYER_NAME, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT CASE_NUMBER) AS BIGINT) AS cases, "
    f"CAST(coalesce(sum({int_value('TOTAL_WORKER_POSITIONS')}), 0) AS BIGINT) AS positions, "
    "quantile_cont(OFFERED_WAGE_ANNUAL_USD, 0.5) AS median_annual, "
    f"CAST(count_if({POSITION}) AS BIGINT) AS data_position_rows FROM clean "
    f"WHERE {nonblank('EMPLOYER_NAME')} IS NOT NULL GROUP BY 1"
)
EMPLOYER_WAGE_TREND_SQL = (
    f"WITH {CLEAN_CTE}, ranked AS (SELECT {nonblank('EMPLOYER_NAME')} AS name, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, " + nonblank("EMPLOYER_NAME") + ") AS INTEGER) AS rank "
    f"FROM clean WHERE {nonblank('EMPLOYER_NAME')} IS NOT NULL GROUP BY 1), "
    "f AS (SELECT bool_or(DECISION_DATE IS NOT NULL) AS has_date FROM clean), "
    "m AS (SELECT " + nonblank("EMPLOYER_NAME") + " AS name, "
    "strftime(CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END, '%Y-%m') AS month, OFFERED_WAGE_ANNUAL_USD AS w "
    "FROM clean, f WHERE (CASE WHEN has_date THEN DECISION_DATE ELSE RECEIVED_DATE END) IS NOT NULL) "
    "SELECT rank, name AS EMPLOYER_NAME, month AS DECISION_MONTH, CAST(count(*) AS BIGINT) AS rows, "
    "quantile_cont(w, 0.5) AS median_annual FROM m JOIN ranked USING (name) WHERE rank <= 40 GROUP BY rank, name, month"
)
REPEATED_CASES_SQL = (
    f"WITH {RELEASES_CTE.replace('SELECT * FROM filings', 'SELECT *, 0 AS _src FROM filings').replace('FROM later_filings', ', 1 AS _src FROM later_filings').replace('SELECT * REPLACE', 'SELECT * REPLACE')}, "
    "d AS (SELECT CASE_NUMBER, count(*) AS k FROM (SELECT DISTINCT * EXCLUDE (_src) FROM releases) GROUP BY CASE_NUMBER) "
    "SELECT CASE_NUMBER, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(_src = 0) AS BIGINT) AS filings_rows, "
    "CAST(count_if(_src = 1) AS BIGINT) AS later_rows, CAST(any_value(k) AS BIGINT) AS distinct_rows "
    "FROM releases JOIN d USING (CASE_NUMBER) GROUP BY CASE_NUMBER HAVING count(*) >= 2"
)
MERGE_RELEASE_INTO_CASES_SQL = (
    f"WITH {RELEASES_CTE.replace('SELECT * FROM filings', 'SELECT *, 0 AS _src FROM filings').replace('FROM later_filings', ', 1 AS _src FROM later_filings')}, "
    "w AS (SELECT CASE_NUMBER, max(_src) AS win, count(*) AS rows_merged FROM releases GROUP BY CASE_NUMBER), "
    "d AS (SELECT CASE_NUMBER, max(DECISION_DATE) AS dd FROM releases JOIN w USING (CASE_NUMBER) WHERE _src = win GROUP BY CASE_NUMBER) "
    "SELECT CASE_NUMBER, CASE WHEN win = 1 THEN 'later_filings' ELSE 'filings' END AS source, dd AS DECISION_DATE, "
    "max(CASE_STATUS) FILTER (WHERE _src = win AND DECISION_DATE IS NOT DISTINCT FROM dd) AS CASE_STATUS, "
    "CAST(any_value(rows_merged) AS BIGINT) AS rows_merged FROM releases JOIN w USING (CASE_NUMBER) JOIN d USING (CASE_NUMBER) "
    "GROUP BY CASE_NUMBER, win, dd"
)
STREAM_MONTHLY_CASES_SQL = (
    "SELECT strftime(DECISION_DATE, '%Y-%m') AS DECISION_MONTH, CAST(count(DISTINCT CASE_NUMBER) AS BIGINT) AS CASE_COUNT "
    "FROM filings WHERE DECISION_DATE IS NOT NULL GROUP BY 1"
)
STREAM_TOP_EMPLOYERS_SQL = (
    _top(["all"], "EMPLOYER_NAME", 40)
    .replace(f"WITH {COHORTS_CTE}, counts AS (", "WITH cohorts AS (SELECT 'all' AS cohort, * FROM filings), counts AS (", 1)
)


def folded(x: str) -> str:
    """Stripped and case-folded text, NULL if blank (as far as lower-casing folds)."""
    return f"lower({nonblank(x)})"


def contact_filings(table: str) -> str:
    """The filings of a table that the transfer outreach selects."""
    return f"SELECT * FROM {table} WHERE {POSITION} AND {TRANSFER} AND ({STATES})"


CHANGED_FIELDS = [c for c in FILING_COLUMNS if c not in ("CASE_NUMBER", "ORIGINAL_CERT_DATE")]


def _change(c: str) -> str:
    value = f"strftime({c}, '%Y-%m-%d')" if c in DATE_COLUMNS else c

    def values(side: int) -> str:
        return f"coalesce(list_sort(list(DISTINCT {value}) FILTER (WHERE _side = {side} AND {c} IS NOT NULL)), [])"

    return f"SELECT CASE_NUMBER, '{c}' AS column_name, {values(0)} AS before, {values(1)} AS after FROM shared GROUP BY CASE_NUMBER"


RELEASE_CHANGES_SQL = (
    "WITH both_sides AS (SELECT 0 AS _side, * FROM filings UNION ALL BY NAME SELECT 1 AS _side, * REPLACE ("
    + ", ".join(f"{date_text(c)} AS {c}" for c in LATER_DATES)
    + ") FROM later_filings), shared AS (SELECT * FROM both_sides WHERE CASE_NUMBER IN (SELECT CASE_NUMBER FROM filings) "
    "AND CASE_NUMBER IN (SELECT CASE_NUMBER FROM later_filings)) SELECT * FROM ("
    + " UNION ALL ".join(_change(c) for c in CHANGED_FIELDS)
    + ") WHERE before <> after"
)
PROCESSING_TIMES_SQL = (
    f"WITH {RELEASES_CTE}, d AS (SELECT strftime(RECEIVED_DATE, '%Y-%m') AS received_month, upper({nonblank('VISA_CLASS')}) AS visa_class, "
    "date_diff('day', CAST(RECEIVED_DATE AS DATE), CAST(DECISION_DATE AS DATE)) AS days FROM releases WHERE RECEIVED_DATE IS NOT NULL) "
    "SELECT received_month, visa_class, (count(*) FILTER (WHERE days >= 0))::BIGINT AS decided_rows, count_if(days IS NULL)::BIGINT AS undecided_rows, "
    "(count(*) FILTER (WHERE days < 0))::BIGINT AS impossible_rows, quantile_cont(days, 0.5) FILTER (WHERE days >= 0) AS median_days, "
    "quantile_cont(days, 0.9) FILTER (WHERE days >= 0) AS p90_days FROM d GROUP BY ALL"
)
EMPLOYER_PAY_AGAINST_MARKET_SQL = (
    f"WITH {CLEAN_CTE}, offers AS (SELECT {nonblank('SOC_TITLE')} AS title, upper({nonblank('WORKSITE_STATE')}) AS state, "
    f"{nonblank('EMPLOYER_NAME')} AS employer, OFFERED_WAGE_ANNUAL_USD AS wage FROM clean WHERE OFFERED_WAGE_ANNUAL_USD IS NOT NULL), "
    "market AS (SELECT title, state, quantile_cont(wage, 0.5) AS m FROM offers WHERE title IS NOT NULL AND state IS NOT NULL "
    "GROUP BY ALL HAVING count(*) >= 50 AND m <> 0) "
    "SELECT employer AS EMPLOYER_NAME, count(*)::BIGINT AS compared_rows, count_if(wage > m)::BIGINT AS above_rows, "
    "quantile_cont(wage / m, 0.5) AS median_ratio FROM offers JOIN market USING (title, state) WHERE employer IS NOT NULL GROUP BY ALL"
)
SUGGEST_TITLE_KEYWORDS_SQL = (
    f"WITH {RELEASES_CTE}, t AS (SELECT JOB_TITLE, lower({strip('SOC_TITLE')}) IN ({', '.join(_q(t.lower()) for t in SOC_TARGETS)}) AS fits "
    f"FROM releases WHERE JOB_TITLE IS NOT NULL AND NOT {contains_any('JOB_TITLE', JOB_TITLE_KEYWORDS)}), "
    r"w AS (SELECT fits, regexp_extract_all(lower(JOB_TITLE), '[\p{L}\p{N}]+') AS words FROM t), "
    "p AS (SELECT fits, unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase FROM w) "
    "SELECT phrase, count(*)::BIGINT AS rows, count_if(fits)::BIGINT AS target_rows, count_if(fits) / count(*) AS target_share "
    "FROM p GROUP BY phrase HAVING count_if(fits) > 0"
)
OUTREACH_CALL_SHEET_SQL = (
    f"WITH r AS (SELECT *, {folded('EMPLOYER_NAME')} AS employer_key, {folded('EMPLOYER_POC_EMAIL')} AS contact_email, "
    f"upper({nonblank('WORKSITE_STATE')}) AS state, {amount('WAGE_RATE_OF_PAY_FROM')} AS _a, {unit('WAGE_UNIT_OF_PAY')} AS _u "
    f"FROM ({contact_filings('filings')})), k AS (SELECT *, CASE WHEN NOT {outlier('_a', '_u')} THEN {annual('_a', '_u')} END AS wage "
    "FROM r WHERE employer_key IS NOT NULL), "
    "e AS (SELECT employer_key, contact_email, count(DISTINCT CASE_NUMBER) AS n, max(RECEIVED_DATE) AS last FROM k GROUP BY ALL), "
    "best AS (SELECT employer_key, contact_email FROM e QUALIFY row_number() OVER (PARTITION BY employer_key "
    "ORDER BY contact_email IS NULL, n DESC, last DESC NULLS LAST, contact_email) = 1), "
    "who AS (SELECT employer_key, contact_email, EMPLOYER_NAME, EMPLOYER_POC_FIRST_NAME, EMPLOYER_POC_LAST_NAME FROM k "
    "QUALIFY row_number() OVER (PARTITION BY employer_key, contact_email ORDER BY RECEIVED_DATE DESC NULLS LAST, EMPLOYER_NAME DESC NULLS LAST, "
    "EMPLOYER_POC_FIRST_NAME DESC NULLS LAST, EMPLOYER_POC_LAST_NAME DESC NULLS LAST) = 1), "
    "a AS (SELECT employer_key, count(DISTINCT CASE_NUMBER)::BIGINT AS cases, max(RECEIVED_DATE) AS last_received, "
    "quantile_cont(wage, 0.5) AS median_annual, string_agg(DISTINCT state, ',' ORDER BY state) AS WORKSITE_STATES FROM k GROUP BY employer_key) "
    "SELECT a.employer_key, EMPLOYER_NAME, best.contact_email, EMPLOYER_POC_FIRST_NAME, EMPLOYER_POC_LAST_NAME, cases, last_received, "
    "median_annual, WORKSITE_STATES FROM a JOIN best USING (employer_key) JOIN who ON who.employer_key = a.employer_key "
    "AND who.contact_email IS NOT DISTINCT FROM best.contact_email"
)
NEW_OUTREACH_CONTACTS_SQL = (
    f"WITH known AS (SELECT DISTINCT {folded('EMPLOYER_POC_EMAIL')} AS email FROM ({contact_filings('filings')})), "
    f"later AS (SELECT * REPLACE ({date_text('RECEIVED_DATE')} AS RECEIVED_DATE) FROM later_filings) "
    f"SELECT DISTINCT {', '.join(CONTACT_COLUMNS)} FROM ({contact_filings('later')}) "
    f"WHERE {folded('EMPLOYER_POC_EMAIL')} IS NULL OR {folded('EMPLOYER_POC_EMAIL')} NOT IN (SELECT email FROM known WHERE email IS NOT NULL)"
)


def _count_field(c: str) -> str:
    number = (
        f"CASE WHEN regexp_full_match({strip(c)}, "
        + r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
        + f") AND isfinite(try_cast({strip(c)} AS DOUBLE)) THEN try_cast({strip(c)} AS DOUBLE) END"
    )
    quantiles = ", ".join(f"quantile_cont(v, {q}) AS {name}" for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")))
    return (
        f"SELECT '{c}' AS column_name, count(v)::BIGINT AS numbers, count_if(v IS NULL AND t IS NOT NULL)::BIGINT AS not_numbers, "
        f"count_if(t IS NULL)::BIGINT AS missing, avg(v) AS mean, min(v) AS min, {quantiles}, max(v) AS max "
        f"FROM (SELECT {c} AS t, {number} AS v FROM clean)"
    )


COUNT_FIELD_SUMMARY_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(_count_field(c) for c in INTEGER_FIELDS)

REPAIR_PAY_UNITS_SQL = (
    f"WITH {CLEAN_CTE}, med AS (SELECT {nonblank('SOC_TITLE')} AS title, quantile_cont(OFFERED_WAGE_ANNUAL_USD, 0.5) AS m FROM clean "
    "WHERE OFFERED_WAGE_ANNUAL_USD IS NOT NULL GROUP BY title HAVING count(*) >= 50 AND title IS NOT NULL AND m > 0), "
    f"r AS (SELECT row_number() OVER () AS id, *, {amount('WAGE_RATE_OF_PAY_FROM')} AS _a, {unit('WAGE_UNIT_OF_PAY')} AS _u FROM releases), "
    f"w AS (SELECT r.*, m, CASE WHEN NOT {outlier('_a', '_u')} THEN {annual('_a', '_u')} END AS before "
    f"FROM r JOIN med ON title = {nonblank('SOC_TITLE')} WHERE _a > 0), "
    "bad AS (SELECT * FROM w WHERE before IS NULL OR before * 5 < m OR before > 5 * m), "
    "u(name, factor) AS (VALUES " + ", ".join(f"({_q(k)}, {float(v)})" for k, v in ANNUAL_FACTORS.items()) + "), "
    "best AS (SELECT *, _a * factor AS p FROM bad, u QUALIFY row_number() OVER (PARTITION BY id "
    "ORDER BY greatest(_a * factor, m) / least(_a * factor, m), factor) = 1) "
    "SELECT CASE_NUMBER, SOC_TITLE, WAGE_RATE_OF_PAY_FROM, WAGE_UNIT_OF_PAY, before, "
    "CASE WHEN p * 5 >= m AND p <= 5 * m THEN name END AS unit, CASE WHEN p * 5 >= m AND p <= 5 * m THEN p END AS after FROM best"
)


def _drift(c: str) -> str:
    value = f"strftime({c}, '%Y-%m-%d')" if c in DATE_COLUMNS else f"CASE WHEN {nonblank(c)} IS NOT NULL THEN {c} END"
    return (
        f"SELECT '{c}' AS column_name, any_value(1 - p0 / nullif(r0, 0)) AS before_missing, any_value(1 - p1 / nullif(r1, 0)) AS after_missing, "
        "sum(CASE WHEN n0 = 0 THEN n1 ELSE 0 END) FILTER (WHERE v IS NOT NULL) / nullif(any_value(p1), 0) AS new_share, "
        "sum(abs(n0 / nullif(p0, 0) - n1 / nullif(p1, 0))) FILTER (WHERE v IS NOT NULL) / 2 AS distance "
        "FROM (SELECT *, sum(n0) OVER () AS r0, sum(n1) OVER () AS r1, sum(CASE WHEN v IS NOT NULL THEN n0 ELSE 0 END) OVER () AS p0, "
        "sum(CASE WHEN v IS NOT NULL THEN n1 ELSE 0 END) OVER () AS p1 FROM "
        f"(SELECT {value} AS v, count_if(_side = 0) AS n0, count_if(_side = 1) AS n1 FROM both_sides GROUP BY v))"
    )


RELEASE_DRIFT_SQL = (
    "WITH both_sides AS (SELECT 0 AS _side, * FROM filings UNION ALL BY NAME SELECT 1 AS _side, * REPLACE ("
    + ", ".join(f"{date_text(c)} AS {c}" for c in LATER_DATES)
    + ") FROM later_filings) "
    + " UNION ALL ".join(_drift(c) for c in (*FILING_COLUMNS, "WORKSITE_CITY"))
)


def _standout(cohort: str, inside: str, field: str) -> str:
    return (
        f"SELECT '{cohort}' AS cohort, '{field}' AS field, {nonblank(field)} AS value, count_if({inside}) AS a, count_if(NOT ({inside})) AS b "
        f"FROM clean WHERE {nonblank(field)} IS NOT NULL GROUP BY value"
    )


COHORT_STANDOUTS_SQL = (
    f"WITH {CLEAN_CTE}, c AS ("
    + " UNION ALL ".join(
        _standout(cohort, inside, field)
        for cohort, inside in (("data_positions", POSITION), ("transfers", f"{POSITION} AND {TRANSFER}"))
        for field in ("EMPLOYER_NAME", "EMPLOYER_STATE", "WORKSITE_STATE")
    )
    + "), t AS (SELECT *, sum(a) OVER k AS n, sum(b) OVER k AS m FROM c WINDOW k AS (PARTITION BY cohort, field)), "
    "s AS (SELECT *, (a + b) / (n + m) AS e FROM t WHERE a > 0) "
    "SELECT cohort, field, value, a::BIGINT AS cohort_rows, b::BIGINT AS other_rows, a / n AS cohort_share, b / nullif(m, 0) AS other_share, "
    "round(CASE WHEN a / n < b / nullif(m, 0) THEN -2 ELSE 2 END * (a * ln(a / (n * e)) + CASE WHEN b > 0 THEN b * ln(b / (m * e)) ELSE 0 END "
    "+ CASE WHEN n > a THEN (n - a) * ln((n - a) / (n * (1 - e))) ELSE 0 END "
    "+ CASE WHEN m > b THEN (m - b) * ln((m - b) / (m * (1 - e))) ELSE 0 END), 2) AS score FROM s"
)
WITHDRAWN_REFILINGS_SQL = (
    f"WITH {RELEASES_CTE}, k AS (SELECT CASE_NUMBER, CAST(min(RECEIVED_DATE) AS DATE) AS day, "
    f"coalesce(bool_or({folded('CASE_STATUS')} IN ('withdrawn', 'certified - withdrawn')), false) AS gone FROM releases GROUP BY 1), "
    f"j AS (SELECT DISTINCT CASE_NUMBER, {folded('EMPLOYER_NAME')} AS e, {folded('JOB_TITLE')} AS t, upper({nonblank('WORKSITE_STATE')}) AS s "
    "FROM releases), jk AS (SELECT * FROM j JOIN k USING (CASE_NUMBER)), "
    "p AS (SELECT a.CASE_NUMBER, b.CASE_NUMBER AS other_case, date_diff('day', a.day, b.day) AS days_apart "
    "FROM jk a JOIN jk b USING (e, t, s) WHERE a.gone AND NOT b.gone), "
    "best AS (SELECT * FROM p WHERE days_apart IS NOT NULL QUALIFY row_number() OVER (PARTITION BY CASE_NUMBER "
    "ORDER BY abs(days_apart), days_apart DESC, other_case) = 1) "
    "SELECT CASE_NUMBER, other_case, days_apart FROM k LEFT JOIN best USING (CASE_NUMBER) WHERE gone"
)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the tables."""
    return {
        "parse_wage_amount": PARSE_WAGE_AMOUNT_SQL,
        "normalize_pay_unit": NORMALIZE_PAY_UNIT_SQL,
        "annual_wage": ANNUAL_WAGE_SQL,
        "union_periods": UNION_PERIODS_SQL,
        "clean_filings": CLEAN_FILINGS_SQL,
        "parse_release_dates": PARSE_RELEASE_DATES_SQL,
        "wage_outlier_rows": WAGE_OUTLIER_ROWS_SQL,
        "profile_columns": PROFILE_COLUMNS_SQL,
        "validate_integer_fields": VALIDATE_INTEGER_FIELDS_SQL,
        "match_titles": MATCH_TITLES_SQL,
        "match_keywords": MATCH_KEYWORDS_SQL,
        "filter_positions": FILTER_POSITIONS_SQL,
        "filter_transfers": FILTER_TRANSFERS_SQL,
        "filter_states": FILTER_STATES_SQL,
        "tag_roles": TAG_ROLES_SQL,
        "role_wages": ROLE_WAGES_SQL,
        "contact_list_transfers": CONTACT_LIST_TRANSFERS_SQL,
        "contact_list_positions": CONTACT_LIST_POSITIONS_SQL,
        "contact_list_with_worksites": CONTACT_LIST_WITH_WORKSITES_SQL,
        "worksite_states": WORKSITE_STATES_SQL,
        "case_totals": CASE_TOTALS_SQL,
        "monthly_cases": MONTHLY_CASES_SQL,
        "monthly_cases_by_worksite_state": MONTHLY_CASES_BY_WORKSITE_STATE_SQL,
        "status_shares": STATUS_SHARES_SQL,
        "visa_class_shares": VISA_CLASS_SHARES_SQL,
        "full_time_shares": FULL_TIME_SHARES_SQL,
        "worker_positions_shares": WORKER_POSITIONS_SHARES_SQL,
        "dependency_shares": DEPENDENCY_SHARES_SQL,
        "petition_flag_shares": PETITION_FLAG_SHARES_SQL,
        "support_shares_when_dependent": SUPPORT_SHARES_WHEN_DEPENDENT_SQL,
        "flagged_employers": FLAGGED_EMPLOYERS_SQL,
        "flagged_employer_counts": FLAGGED_EMPLOYER_COUNTS_SQL,
        "top_occupations": TOP_OCCUPATIONS_SQL,
        "top_occupations_by_cohort": TOP_OCCUPATIONS_BY_COHORT_SQL,
        "top_employers": TOP_EMPLOYERS_SQL,
        "top_employer_states": TOP_EMPLOYER_STATES_SQL,
        "top_worksite_states": TOP_WORKSITE_STATES_SQL,
        "occupation_medians": OCCUPATION_MEDIANS_SQL,
        "occupation_state_medians": OCCUPATION_STATE_MEDIANS_SQL,
        "occupation_median_extremes": OCCUPATION_MEDIAN_EXTREMES_SQL,
        "wage_deciles": WAGE_DECILES_SQL,
        "wage_deciles_by_cohort": WAGE_DECILES_BY_COHORT_SQL,
        "wage_summary": WAGE_SUMMARY_SQL,
        "wage_box_stats": WAGE_BOX_STATS_SQL,
        "wage_box_outliers": WAGE_BOX_OUTLIERS_SQL,
        "role_box_stats": ROLE_BOX_STATS_SQL,
        "role_deciles": ROLE_DECILES_SQL,
        "employer_wage_profile": EMPLOYER_WAGE_PROFILE_SQL,
        "employer_wage_trend": EMPLOYER_WAGE_TREND_SQL,
        "repeated_cases": REPEATED_CASES_SQL,
        "merge_release_into_cases": MERGE_RELEASE_INTO_CASES_SQL,
        "release_changes": RELEASE_CHANGES_SQL,
        "processing_times": PROCESSING_TIMES_SQL,
        "employer_pay_against_market": EMPLOYER_PAY_AGAINST_MARKET_SQL,
        "suggest_title_keywords": SUGGEST_TITLE_KEYWORDS_SQL,
        "outreach_call_sheet": OUTREACH_CALL_SHEET_SQL,
        "new_outreach_contacts": NEW_OUTREACH_CONTACTS_SQL,
        "count_field_summary": COUNT_FIELD_SUMMARY_SQL,
        "repair_pay_units": REPAIR_PAY_UNITS_SQL,
        "release_drift": RELEASE_DRIFT_SQL,
        "cohort_standouts": COHORT_STANDOUTS_SQL,
        "withdrawn_refilings": WITHDRAWN_REFILINGS_SQL,
        "stream_monthly_cases": STREAM_MONTHLY_CASES_SQL,
        "stream_contact_list": CONTACT_LIST_TRANSFERS_SQL,
        "stream_top_employers": STREAM_TOP_EMPLOYERS_SQL,
    }
