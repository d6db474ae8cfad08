"""Rank employers by how likely they are to file a data-position transfer in the next release."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.text import casefold, nonblank
from laborlens.operators.selection import changes_employer, is_data_position
from laborlens.settings import JOB_TITLE_KEYWORDS, SOC_TARGETS

#: The part of the filings, by date of receipt, that plays the next release while learning.
HELD_BACK = 0.25
HISTORY = ["_rows", "_positions", "_transfers", "_both"]


def employer_history(rows: DataFrame) -> DataFrame:
    """Per employer: logarithms of its filings, data positions, employer changes, and both at once."""
    counts = rows.groupBy("employer_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_position").alias("_positions"),
        F.count_if("_transfer").alias("_transfers"),
        F.count_if(F.col("_position") & F.col("_transfer")).alias("_both"),
    )
    logs = counts.withColumns({c: F.log1p(c) for c in HISTORY})
    return VectorAssembler(inputCols=HISTORY, outputCol="_history").transform(logs).select("employer_key", "_history")


def transfer_prospects(filings: DataFrame, later: DataFrame, soc_targets=SOC_TARGETS, keywords=JOB_TITLE_KEYWORDS) -> DataFrame:
    """Each employer's chance of another data-position transfer, its past ones, and whether the next release has one.

    The chance is learned from ``filings`` alone: a logistic regression predicts from an employer's
    earlier filings whether it files such a row in the latest quarter of them, and is then
    applied to its whole history.  Without any such row to learn from, all chances are 0.
    """

    def flagged(df: DataFrame) -> DataFrame:
        return df.select(
            casefold(nonblank("EMPLOYER_NAME")).alias("employer_key"), "CASE_NUMBER", "RECEIVED_DATE",
            is_data_position(soc_targets, keywords).alias("_position"), changes_employer().alias("_transfer"),
        ).where(F.col("employer_key").isNotNull())

    rows, wanted = flagged(filings), F.col("_position") & F.col("_transfer")
    turn = rows.agg(F.percentile_approx(F.unix_micros(F.col("RECEIVED_DATE").cast("timestamp")), 1 - HELD_BACK)).first()[0]
    received = F.unix_micros(F.col("RECEIVED_DATE").cast("timestamp"))
    recent = F.coalesce(received > F.lit(turn), F.lit(False))
    filed = rows.where(recent & wanted).select("employer_key").distinct().withColumn("label", F.lit(1.0))
    examples = employer_history(rows.where(~recent)).join(filed, "employer_key", "left").fillna(0.0, ["label"])
    history = employer_history(rows)
    if examples.where(F.col("label") == 1).isEmpty():
        scored = history.select("employer_key", F.lit(0.0).alias("score"))
    else:
        model = LogisticRegression(featuresCol="_history", regParam=1e-4).fit(examples)
        scored = model.transform(history).select("employer_key", vector_to_array("probability")[1].alias("score"))
    past = rows.where(wanted).groupBy("employer_key").agg(F.count_distinct("CASE_NUMBER").alias("past_cases"))
    next_release = flagged(later).where(wanted).select("employer_key").distinct().withColumn("filed_later", F.lit(True))
    return scored.join(past, "employer_key", "left").join(next_release, "employer_key", "left").select(
        "employer_key", "score", F.coalesce("past_cases", F.lit(0)).alias("past_cases"), F.coalesce("filed_later", F.lit(False)).alias("filed_later")
    )
