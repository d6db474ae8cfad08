"""Mix sources to target weights, preferring documents of high quality.

A source whose target is above its size is repeated: every document is taken
once for each complete epoch.  What is left of the target goes to a weighted
sample without replacement (Efraimidis-Spirakis): each document draws an
exponential key divided by its quality weight, and the smallest keys are taken
until the budget is used up.

Keys are first counted in narrow ranges, so that only the range in which a
budget ends has to be put in order.  A source may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.tables import pick, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: Times a document may be taken at most.
MOST_EPOCHS = 3
#: Ranges in which the keys of a source are counted.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in the order of their names, null last, share the sum of all sizes by
    weight.  None gets more than ``most_epochs`` times its size; what that
    leaves over is shared again by weight.

    So every target is the smaller of that limit and weight times one common
    level.  In the order of limit / weight, the limited sources come first;
    the level follows from what they leave to the weights of the others.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    by_level = everything.orderBy("_full", F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit = F.col("source_size") * F.lit(float(most_epochs))
    rows = sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    rows = rows.withColumn("_full", limit / F.col("_weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(onward))
    common = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    shared = F.col("_weight") * F.coalesce(common, F.lit(float("inf")))
    return rows.withColumn("target", F.least(limit, shared)).drop("_weight", "_full", "_level")


def sampling_key(weight: Column, seed: int) -> Column:
    """An exponential variate with the weight as its rate, fixed by doc_id and seed; infinite for weight 0."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf")))


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    source_weights: tuple[float, ...] = SOURCE_WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document (doc_id, text, source) a mixture takes, repeats counted.

    ``quality`` gives documents a weight (doc_id, weight), the largest if there
    are several; all others have weight 1, and those of weight 0 or less come last.
    The document at which a budget ends gives only its first words, so a source's
    words meet its target to the nearest word.

    Null and empty texts have no words.  A null source is a source of its own.
    Rows that repeat a doc_id are taken one by one.  An empty table gives an empty
    result.  Runs with equal rows and seed agree.

    Returns doc_id, size, source_size, target (both of its source) and taken.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = pick(docs, "doc_id", "text", "source").select("doc_id", "source", words.alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        rows = rows.join(quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight")), "doc_id", "left")
        weight = F.coalesce("weight", F.lit(1.0))
    rows = rows.select("doc_id", "source", "size", sampling_key(weight, seed).alias("key"))
    rows = stored(rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)), "source_mixing")

    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "source_mixing")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), source_weights, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    targets = targets.withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    # The range in which the budget of a source ends, and what is left of the budget there.
    same = F.col("source").eqNullSafe(F.col("_source"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    ends = ranges.withColumn("before", so_far - F.col("size")).join(targets.withColumnRenamed("source", "_source"), same)
    ends = ends.where(F.col("before") <= F.col("budget")).groupBy("_source", "source_size", "target", "epochs", "budget")
    ends = ends.agg(F.max("range").alias("last"), F.max("before").alias("before"))
    plan = stored(ends.withColumn("left", F.col("budget") - F.col("before")).drop("budget", "before"), "source_mixing")

    placed = rows.join(plan, same)
    columns = ["doc_id", "size", "source_size", "target"]
    whole = F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0)
    apart = placed.where(F.col("range") != F.col("last")).select(*columns, (F.col("epochs") * F.col("size") + whole).alias("taken"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("left") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    edge = placed.where(F.col("range") == F.col("last")).select(*columns, (F.col("epochs") * F.col("size") + part).alias("taken"))
    return apart.unionByName(edge)


#: Quality weights of documents labelled good and bad.
LABEL_WEIGHTS = {1: 2.0, 0: 0.5}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents, in which those labelled good are preferred and those labelled bad come late."""
    weight = F.when(F.col("quality") == 1, LABEL_WEIGHTS[1]).when(F.col("quality") == 0, LABEL_WEIGHTS[0])
    labels = pick(read_table(spark, data_dir, "labels"), "doc_id", "quality").select("doc_id", weight.alias("weight"))
    return mix_sources(read_table(spark, data_dir, "documents"), labels)
