"""Wage distributions: exact medians per group, quantile tables, summaries, box plots.

Quantiles are exact and linearly interpolated.  Medians of many groups come from
Spark's ``median``, whose memory grows with the distinct wages of a group, not with
its rows; quantiles of whole tables and cohorts come from :func:`exact_quantiles`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.rounding import thousands
from laborlens.functions.text import decimal_value, nonblank, upper_state
from laborlens.operators.joins import attach_row, join_group_table
from laborlens.session import run_dir
from laborlens.sources.tables import write_and_read


def quantile_grid(step: float = 0.10) -> list[tuple[int, float]]:
    """(label, fraction) pairs 0, step, 2*step, ... up to 1, computed in decimal."""
    s = Decimal(str(step))
    if s <= 0:
        raise ValueError("step must be positive")
    out, q = [], Decimal(0)
    while q <= Decimal(1):
        out.append((int(q * 100), float(q)))
        q += s
    return out


def _grouped(df: DataFrame, by):
    keys = list(by or [])
    if keys:
        return df, keys, keys
    return df.withColumn("_group", F.lit(0)), ["_group"], []


def group_medians(df: DataFrame, keys, wage_col: str = "OFFERED_WAGE_ANNUAL_USD", min_count: int = 50) -> DataFrame:
    """Row count and exact median wage per group, for groups of at least ``min_count`` rows.

    Rows with a NULL wage are left out (zero wages count); string keys are
    expected to be cleaned by the caller.
    """
    return (
        df.where(F.col(wage_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.median(wage_col).alias("median_annual"))
        .where(F.col("n") >= min_count)
    )


def occupation_medians(df: DataFrame, wage_col: str = "OFFERED_WAGE_ANNUAL_USD", min_count: int = 50) -> DataFrame:
    """Median wage per stripped occupation title (case kept), blank titles left out."""
    titled = df.select(nonblank("SOC_TITLE").alias("SOC_TITLE"), wage_col).where(F.col("SOC_TITLE").isNotNull())
    return group_medians(titled, ["SOC_TITLE"], wage_col, min_count)


def median_extremes(medians: DataFrame, label: str = "SOC_TITLE", k: int = 10) -> DataFrame:
    """The ``k`` highest and ``k`` lowest medians, ties by label; a group may be on both sides."""
    sides = []
    for side, order in (("top", F.desc("median_annual")), ("bottom", F.asc("median_annual"))):
        picked = medians.orderBy(order, F.asc(label)).limit(k)
        ranked = picked.withColumn("side", F.lit(side)).withColumn(
            "rank", F.row_number().over(Window.partitionBy("side").orderBy(order, F.asc(label))).cast("int")
        )
        sides.append(ranked.select("side", "rank", label, "n", "median_annual"))
    return sides[0].unionByName(sides[1])


def exact_quantiles(counts: DataFrame, value_col: str, fractions, keys) -> DataFrame:
    """Exact, linearly interpolated quantiles per group, without a task that holds all values of a group.

    ``counts`` comes from :func:`value_counts`.  Values are put in buckets a
    fraction of a percent wide, whose sizes tell which of them hold a wanted
    rank; only values in those are put in order.  Bucket widths grow with the value, so an
    absurdly large one does not push all others into one bucket.  Results equal
    Spark's ``percentile``.

    Returns the keys, ``_n`` (values in the group) and ``_q`` (array of quantiles); no row for a group without values.
    """
    v = F.col(value_col).cast("double")
    names = [f"_key{i}" for i in range(len(keys))]
    rows = counts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], v.alias("_v"), "_freq")
    rows = rows.withColumn("_b", (F.signum("_v") * F.floor(F.ln(F.abs("_v") + 1) * 256)).cast("bigint"))
    # The join below asks for this anyway; asked for here, both uses of the counts are one and the same shuffle.
    rows = rows.where(F.col("_b").isNotNull())
    group = Window.partitionBy(*names)
    positions = [(F.col("_n") - 1) * F.lit(q) for q in fractions]
    ranks = F.array(*[edge(position) for position in positions for edge in (F.floor, F.ceil)])
    wanted = F.exists(ranks, lambda rank: (rank >= F.col("_start")) & (rank < F.col("_end")))

    sizes = rows.groupBy(*names, "_b").agg(F.sum("_freq").alias("_size"))
    sizes = sizes.withColumns({"_end": F.sum("_size").over(group.orderBy("_b")), "_n": F.sum("_size").over(group)})
    held = sizes.withColumn("_start", F.col("_end") - F.col("_size")).where(wanted)
    held = held.select(*[F.col(n).alias(f"{n}_held") for n in names], F.col("_b").alias("_b_held"), F.col("_start").alias("_before"), "_n")
    same = F.col("_b") == F.col("_b_held")
    for name in names:
        same &= F.col(name).eqNullSafe(F.col(f"{name}_held"))
    inside = rows.join(held, same)
    inside = inside.withColumn("_end", F.col("_before") + F.sum("_freq").over(Window.partitionBy(*names, "_b").orderBy("_v")))
    inside = inside.withColumn("_start", F.col("_end") - F.col("_freq")).where(wanted)
    found = inside.groupBy(*names).agg(F.max("_n").alias("_n"), F.collect_list(F.struct("_start", "_end", "_v")).alias("_at"))

    def at(rank):
        return F.filter("_at", lambda x: (x["_start"] <= rank) & (rank < x["_end"]))[0]["_v"]

    def between(position):
        low, high = F.floor(position), F.ceil(position)
        return F.when(at(low) == at(high), at(low)).otherwise((high - position) * at(low) + (position - low) * at(high))

    return found.select(*[F.col(n).alias(k) for k, n in zip(keys, names)], "_n", F.array(*map(between, positions)).alias("_q"))


def quantile_table(df: DataFrame, value_col: str, step: float = 0.10, by=None, formatted: bool = False) -> DataFrame:
    """Interpolated quantiles at 0, step, 2*step, ... 1 of the non-NULL values.

    One row per grid point and group; a group without values gives no rows.
    """
    grid = quantile_grid(step)
    df, keys, out_keys = _grouped(df, by)
    labels = F.array(*[F.lit(p) for p, _ in grid])
    qs = exact_quantiles(value_counts(df, value_col, keys), value_col, [q for _, q in grid], keys)
    out = qs.select(*out_keys, F.inline(F.arrays_zip(labels.alias("percentile"), F.col("_q").alias("value"))))
    out = out.withColumn("percentile", F.col("percentile").cast("int"))
    if formatted:
        out = out.withColumn("value_fmt", thousands("value"))
    return out


def describe_numeric(df: DataFrame, value_col: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the non-NULL values."""
    v = F.col(value_col)
    totals = df.where(v.isNotNull()).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    grouped, keys, _ = _grouped(df, None)
    quartiles = exact_quantiles(value_counts(grouped, value_col, keys), value_col, [0.25, 0.5, 0.75], keys)
    return attach_row(totals, quartiles.select("_q")).select(
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def value_counts(df: DataFrame, value_col: str, keys) -> DataFrame:
    """(group, value, freq): non-NULL values counted per group.

    Pre-aggregating repeated values before any shuffle keeps later passes small
    even when one group holds a large share of the rows.
    """
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count(F.lit(1)).alias("_freq"))
    )


def box_stats(df: DataFrame, value_col: str, by=None) -> DataFrame:
    """Quartiles, 1.5 IQR fences, whiskers and outlier counts per group.

    A whisker is the furthest value within its fence, never inside the box.
    Both passes run over per-group value counts, which are written once: exact
    quartiles, then (after a broadcast join of the per-group fences) the whisker
    extremes and outlier counts.
    """
    df, keys, out_keys = _grouped(df, by)
    counts = write_and_read(df.sparkSession, value_counts(df, value_col, keys), run_dir(df.sparkSession, "value_counts"))
    v = F.col(value_col)
    quart = exact_quantiles(counts, value_col, [0.25, 0.5, 0.75], keys).select(
        *keys, F.col("_n").alias("n"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "lower_fence": F.col("q1") - F.lit(1.5) * F.col("iqr"),
            "upper_fence": F.col("q3") + F.lit(1.5) * F.col("iqr"),
        }
    )
    fenced = join_group_table(counts, quart.select(*keys, "lower_fence", "upper_fence"), keys)
    ends = fenced.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_lo"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_hi"),
        F.sum(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.col("_freq")).otherwise(0)).alias("outliers"),
    )
    return join_group_table(quart, ends, keys).select(
        *out_keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        F.least(F.col("_lo"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("upper_whisker"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def box_outliers(df: DataFrame, stats: DataFrame, value_col: str, by=None, keep=None) -> DataFrame:
    """Rows beyond the whiskers of their group, with a side 'low' or 'high'."""
    keys = list(by or [])
    v = F.col(value_col)
    whiskers = stats.select(*keys, "lower_whisker", "upper_whisker")
    if not keys:
        whiskers = whiskers.withColumn("_group", F.lit(0))
        df = df.withColumn("_group", F.lit(0))
        keys = ["_group"]
    side = F.when(v < F.col("lower_whisker"), F.lit("low")).when(v > F.col("upper_whisker"), F.lit("high"))
    cols = list(keep) if keep else [c for c in df.columns if c != "_group"]
    return (
        df.where(v.isNotNull())
        .transform(lambda d: join_group_table(d, whiskers, keys))
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(*cols, "side")
    )


def role_quantiles(
    role_wages: DataFrame,
    roles,
    step: float = 0.10,
    by=None,
    wage_col: str = "OFFERED_WAGE_ANNUAL_USD",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Wide quantile table: one row per grid point (and group), one column per role.

    All grid rows are kept; a role without wages is an all-NULL column.
    ``groups`` lists the groups to report, so a group without wages still gets
    its grid rows.
    """
    grid = quantile_grid(step)
    df, keys, out_keys = _grouped(role_wages, by)
    fractions = F.array(*[F.lit(q) for _, q in grid])
    aggs = [
        F.percentile(F.when(F.col("role") == F.lit(role), F.col(wage_col)), fractions).alias(f"_q{i}")
        for i, role in enumerate(roles)
    ]
    per_group = df.groupBy(*keys).agg(*aggs) if out_keys else df.agg(*aggs)
    if groups is not None and out_keys:
        per_group = groups.select(*keys).join(per_group, keys, "left")
    labels = F.array(*[F.lit(p) for p, _ in grid])
    idx = F.posexplode(labels).alias("_i", "percentile")
    exploded = per_group.select(*out_keys, *[f"_q{i}" for i in range(len(roles))], idx)
    return exploded.select(
        *out_keys,
        F.col("percentile").cast("int").alias("percentile"),
        *[F.try_element_at(F.col(f"_q{i}"), F.col("_i") + 1).alias(_role_key(r)) for i, r in enumerate(roles)],
    )


def _role_key(role: str) -> str:
    return role.lower().replace(" ", "_")


def pay_against_market(df: DataFrame, wage_col: str = "OFFERED_WAGE_ANNUAL_USD", min_count: int = 50) -> DataFrame:
    """How each employer's offers compare with the median for the same occupation and worksite state.

    An offer's market is all rows with its stripped occupation and cleaned state,
    the employer's own included, if there are ``min_count``.  Offers without a market
    or with a median of 0 are left out.  Equal offers of an employer are counted
    before anything is joined, so a large market is a fraction of its rows.
    """
    market = ["_title", "_state"]
    rows = df.where(F.col(wage_col).isNotNull()).select(
        nonblank("SOC_TITLE").alias("_title"),
        upper_state("WORKSITE_STATE").alias("_state"),
        nonblank("EMPLOYER_NAME").alias("EMPLOYER_NAME"),
        F.col(wage_col).alias("_wage"),
    )
    offers = rows.where(F.col("_title").isNotNull() & F.col("_state").isNotNull())
    offers = offers.groupBy(*market, "EMPLOYER_NAME", "_wage").agg(F.count(F.lit(1)).alias("_rows"))
    medians = offers.groupBy(*market).agg(F.sum("_rows").alias("_n"), F.percentile("_wage", 0.5, F.col("_rows")).alias("_median"))
    medians = medians.where((F.col("_n") >= min_count) & (F.col("_median") != 0)).drop("_n")
    compared = offers.join(medians, market).where(F.col("EMPLOYER_NAME").isNotNull())
    return compared.groupBy("EMPLOYER_NAME").agg(
        F.sum("_rows").alias("compared_rows"),
        F.sum(F.when(F.col("_wage") > F.col("_median"), F.col("_rows")).otherwise(0)).alias("above_rows"),
        F.percentile(F.col("_wage") / F.col("_median"), 0.5, F.col("_rows")).alias("median_ratio"),
    )


def summarize_counts(df: DataFrame, columns) -> DataFrame:
    """Describe fields that hold counts as text: numbers, other values, missing ones, and the numbers' distribution.

    All fields are unpivoted and counted by value in one scan; each distinct text is parsed once.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_text")) for c in columns]
    texts = df.select(F.inline(F.array(*entries))).groupBy("column_name", "_text").agg(F.count(F.lit(1)).alias("_rows"))
    number = decimal_value("_text")
    texts = texts.withColumn("_value", F.when(F.abs(number) < F.lit(float("inf")), number))
    v, n = F.col("_value"), F.col("_rows")
    counted = F.sum(F.when(v.isNotNull(), n).otherwise(0))
    quantiles = F.percentile("_value", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.9)]), n)
    out = texts.groupBy("column_name").agg(
        counted.alias("numbers"),
        F.sum(F.when(v.isNull() & F.col("_text").isNotNull(), n).otherwise(0)).alias("not_numbers"),
        F.sum(F.when(F.col("_text").isNull(), n).otherwise(0)).alias("missing"),
        F.try_divide(F.sum(v * n), counted).alias("mean"),
        F.min(v).alias("min"),
        quantiles.alias("_q"),
        F.max(v).alias("max"),
    )
    at = [F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))]
    return out.select("column_name", "numbers", "not_numbers", "missing", "mean", "min", *at, "max")
