"""Suggest occupation titles for filings without one, learned from filings that have one.

The suggestion is the occupation with the highest smoothed share among
labelled filings with the same normalised job title (case-folded, stripped,
inner white space collapsed); a title never seen labelled falls back to its
word tokens.  Shares are smoothed towards the overall occupation mix with
weight ``alpha``::

    score(soc | title) = (n(title, soc) + alpha * P(soc)) / (n(title) + alpha)

so a title seen a few times does not outvote the overall mix, while a title
seen often decides on its own.  For tokens the score is the sum of the same
smoothed share over the title's tokens.

All work is aggregates and joins on distinct titles and tokens: a title shared
by a third of all rows is still one group, and counts are pre-aggregated per
(title, occupation) and (token, occupation) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.text import WHITESPACE_CLASS, casefold, nonblank
from laborlens.operators.joins import attach_row

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
DEFAULT_ALPHA = 20.0


def title_key(c: Column | str) -> Column:
    """Job title normalised for matching: case-folded, stripped, white space collapsed."""
    col = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(nonblank(col), "[" + WHITESPACE_CLASS + "]+", " ")
    return casefold(collapsed)


def _tokens(key: str) -> Column:
    return F.array_distinct(F.filter(F.split(key, TOKEN_SPLIT), lambda t: F.length(t) >= 1))


def _with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row."""
    return attach_row(df, one_row)


def _best(scored: DataFrame, key: str, label: str, score: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc(score), F.asc(label))
    return scored.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def suggest_occupations(
    targets: DataFrame,
    labelled: DataFrame,
    title_col: str = "JOB_TITLE",
    soc_col: str = "SOC_TITLE",
    keep=("CASE_NUMBER",),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """For each target row: a suggested occupation, the method and a score in [0, 1].

    ``method`` is 'exact_title' when the normalised title occurs among the
    labelled rows, 'title_tokens' otherwise; a row without a usable title gets
    the most common occupation with method 'overall_mix'.
    """
    a = F.lit(float(alpha))
    rows = labelled.select(title_key(title_col).alias("key"), nonblank(soc_col).alias("soc")).where(
        F.col("soc").isNotNull()
    )
    per_title = rows.where(F.col("key").isNotNull()).groupBy("key", "soc").agg(F.count(F.lit(1)).alias("n"))
    soc_counts = rows.groupBy("soc").agg(F.count(F.lit(1)).alias("n"))
    total = soc_counts.agg(F.sum("n").alias("_total"))
    prior = _with_row(soc_counts, total).select(
        "soc", (F.col("n") / F.col("_total")).alias("p")
    )
    top = prior.orderBy(F.desc("p"), F.asc("soc")).limit(1).select(F.col("soc").alias("_top"), F.col("p").alias("_top_p"))

    keyed = targets.select(*keep, title_col, title_key(title_col).alias("key"))
    keys = keyed.select("key").where(F.col("key").isNotNull()).distinct()

    # Exact titles: smoothed share of each occupation seen with the title, or the top occupation.
    title_n = per_title.groupBy("key").agg(F.sum("n").alias("_n"))
    seen = keys.join(title_n, "key")
    exact_candidates = (
        seen.join(per_title, "key")
        .join(prior, "soc")
        .select("key", "soc", ((F.col("n") + a * F.col("p")) / (F.col("_n") + a)).alias("score"))
    )
    exact_top = _with_row(seen, top).select(
        "key", F.col("_top").alias("soc"), (a * F.col("_top_p") / (F.col("_n") + a)).alias("score")
    )
    exact = _best(exact_candidates.unionByName(exact_top), "key", "soc", "score")

    # Unseen titles: smoothed shares summed over the title's tokens.
    unseen = keys.join(title_n, "key", "left_anti")
    key_tokens = unseen.select("key", F.explode(_tokens("key")).alias("token"))
    token_soc = per_title.select("soc", "n", F.explode(_tokens("key")).alias("token")).groupBy("token", "soc").agg(
        F.sum("n").alias("n")
    )
    token_n = token_soc.groupBy("token").agg(F.sum("n").alias("_n"))
    weights = key_tokens.join(token_n, "token", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    per_key = weights.groupBy("key").agg(
        F.sum(a / (F.col("_n") + a)).alias("_w"), F.count(F.lit(1)).alias("_tokens")
    )
    evidence = (
        weights.join(token_soc, "token")
        .groupBy("key", "soc")
        .agg(F.sum(F.col("n") / (F.col("_n") + a)).alias("_e"))
    )
    top_key = _with_row(per_key, top).select(
        "key", F.col("_top").alias("soc"), F.lit(0.0).alias("_e")
    )
    token_candidates = (
        evidence.unionByName(top_key)
        .groupBy("key", "soc")
        .agg(F.sum("_e").alias("_e"))
        .join(prior, "soc")
        .join(per_key, "key")
        .select("key", "soc", ((F.col("_e") + F.col("p") * F.col("_w")) / F.col("_tokens")).alias("score"))
    )
    by_tokens = _best(token_candidates, "key", "soc", "score")

    suggestions = (
        exact.withColumn("method", F.lit("exact_title"))
        .unionByName(by_tokens.withColumn("method", F.lit("title_tokens")))
    )
    out = _with_row(keyed.join(suggestions, "key", "left"), top)
    return out.select(
        *keep,
        title_col,
        F.coalesce("soc", "_top").alias("suggested_soc_title"),
        F.coalesce("method", F.lit("overall_mix")).alias("method"),
        F.coalesce("score", "_top_p").alias("confidence"),
    )


def occupation_from_job_title(rows: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Suggestions for the rows whose occupation is NULL or blank, learned from the others."""
    has_soc = nonblank("SOC_TITLE").isNotNull()
    return suggest_occupations(rows.where(~has_soc), rows.where(has_soc), alpha=alpha)
