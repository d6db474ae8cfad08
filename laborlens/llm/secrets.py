"""Find credentials in texts, linking the parts of multipart ones.

Clear finds (assignments to secret-like names, access identifiers, long
hexadecimal strings) are always reported.  Weak candidates, such as a bare
40-character token, a login name or an address, mean little alone; an interval
join reports one only if a complementary part stands within the same scope: a
secret next to an identifier or endpoint, and the other way round.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.tables import pick, read_table, stored

#: Characters between two parts of one credential at most.
SCOPE = 300


class Kind(NamedTuple):
    """One kind of find: its pattern, which group must have how many characters, and its part in a credential."""

    name: str
    pattern: str
    group: int
    least: int
    part: str
    weak: bool


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6, "secret", False),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", False),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, "secret", False),
    Kind("login", r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+_.@-]+)""", 1, 3, "identifier", True),
    Kind("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "secret", True),
    Kind("endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint", True),
)
BASE = [kind.name for kind in KINDS if not kind.weak]


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of one kind in a text, and the stretches between them; null without any."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    between = F.transform(F.split(text, kind.pattern), F.length)
    value = F.struct(
        F.lit(number).alias("kind"),
        F.arrays_zip(between.alias("skipped"), F.transform(found, F.length).alias("chars"), F.transform(group, F.length).alias("value")).alias("runs"),
    )
    return F.when(text.rlike(kind.pattern), value)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every match in ``docs`` (doc_id, text) of every kind: doc_id, kind (its number), start, end in characters."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = F.array(*[_matches(F.col("text"), i, kind) for i, kind in enumerate(KINDS)])
    matched = texts.select("doc_id", F.explode(kinds).alias("found")).where("found is not null")
    runs = matched.select("doc_id", "found.kind", F.posexplode("found.runs").alias("i", "run"))
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i")
    placed = runs.withColumn("end", F.sum(F.col("run.skipped") + F.coalesce("run.chars", F.lit(0))).over(so_far))
    least = F.element_at(F.array(*[F.lit(kind.least) for kind in KINDS]), F.col("kind") + 1)
    return placed.where(F.col("run.value") >= least).select("doc_id", "kind", (F.col("end") - F.col("run.chars")).alias("start"), "end")


def link_parts(candidates: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates that touch no clear find and have a complementary part within ``scope`` characters."""
    part = F.element_at(F.array(*[F.lit(kind.part) for kind in KINDS]), F.col("kind") + 1)
    weak = F.element_at(F.array(*[F.lit(kind.weak) for kind in KINDS]), F.col("kind") + 1)
    marked = candidates.select("*", part.alias("part"), weak.alias("weak"))

    def cells(margin: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("start") - margin) / scope), F.floor((F.col("end") + margin) / scope)))

    near = marked.where("weak").withColumn("cell", cells(scope))
    other = marked.select(*[F.col(name).alias(f"other_{name}") for name in marked.columns], cells(0).alias("other_cell"))
    same_cell = (F.col("doc_id") == F.col("other_doc_id")) & (F.col("cell") == F.col("other_cell"))
    touching = (F.col("start") < F.col("other_end")) & (F.col("other_start") < F.col("end"))
    gap = F.greatest("start", "other_start") - F.least("end", "other_end")
    complementary = (F.col("part") != F.col("other_part")) & ((F.col("part") == "secret") | (F.col("other_part") == "secret"))
    covered = near.join(other, same_cell & touching & ~F.col("other_weak"), "left_semi").select("doc_id", "kind", "start").distinct()
    linked = near.join(other, same_cell & complementary & ~touching & (gap <= scope), "left_semi")
    return linked.select("doc_id", "kind", "start", "end").distinct().join(covered, ["doc_id", "kind", "start"], "left_anti")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """All reported credential parts as rows: doc_id, kind (its number in ``KINDS``), start and end in characters."""
    candidates = stored(find_candidates(pick(docs, doc_id=key, text=text)), "secrets")
    clear = candidates.where(F.col("kind").isin([i for i, kind in enumerate(KINDS) if not kind.weak]))
    return clear.unionByName(link_parts(candidates, scope))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document with its finds; a document without any has zero counts and no spans.

    A null text is an empty one.  Keys are meant to be unique; rows that repeat
    one are reported with the finds of all of them.  An empty table gives an empty
    result.  Spans are written kind:start:end, ordered by start and then kind.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the clear finds' spans) and spans (of all finds).
    """
    names = F.element_at(F.array(*[F.lit(kind.name) for kind in KINDS]), F.col("kind") + 1)
    finds = find_secrets(docs, key, text, scope).select(
        "doc_id", "start", "kind", names.alias("name"), F.concat_ws(":", names, "start", "end").alias("span")
    )
    per_doc = finds.groupBy("doc_id").agg(
        *[F.count_if(F.col("name") == name).alias(f"n_{name}") for name in BASE],
        F.array_sort(F.collect_list(F.struct("start", "kind", "span", "name"))).alias("finds"),
    )
    base = F.array_join(F.filter("finds", lambda find: find["name"].isin(BASE))["span"], ",")
    return pick(docs, doc_id=key).join(per_doc, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in BASE],
        F.sha2(F.coalesce(base, F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join("finds.span", ","), F.lit("")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document."""
    return secret_spans(read_table(spark, data_dir, "documents"))
