"""Delete passages that an earlier document already has, by aligning pairs of documents line by line.

A line shared with earlier documents points to the earliest of them, however
many there are, so the number of pairs grows with the number of lines only.  Each
pair is aligned with patience diff: lines that occur once in both documents are
the anchors, and equal neighbours join them.  Aligned blocks go from the later
document; the earliest document that has a line always keeps it.  An alignment
keeps order, so what it leaves is searched once more for passages that the earlier
document has anywhere: moved ones, and ones that the later document repeats.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.tables import pick, read_table, stored

#: Words in the shortest block that is deleted; shorter ones are equal by chance.
LEAST_WORDS = 5

Block = tuple[int, int, int]


def anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The longest run of places, rising in both, of lines that occur once in each.

    If every shared line is repeated, its k-th occurrence counts as a line of its own.
    """
    in_a, in_b = Counter(a), Counter(b)
    where = {line: j for j, line in enumerate(b) if in_b[line] == 1}
    pairs = [(i, where[line]) for i, line in enumerate(a) if in_a[line] == 1 and line in where]
    if not pairs:
        seen: Counter = Counter()
        places = {}
        for j, line in enumerate(b):
            places[line, seen[line]] = j
            seen[line] += 1
        seen.clear()
        for i, line in enumerate(a):
            if (line, seen[line]) in places:
                pairs.append((i, places[line, seen[line]]))
            seen[line] += 1
    ends: list[int] = []
    last: list[int] = []
    previous: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        previous.append(last[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [j]
        last[pile : pile + 1] = [k]
    chain = []
    k = last[-1] if last else -1
    while k >= 0:
        chain.append(pairs[k])
        k = previous[k]
    return chain[::-1]


def align(a: list[int], b: list[int]) -> list[Block]:
    """Patience diff: blocks (start in a, start in b, lines) of equal lines, in order in both."""
    matched: list[tuple[int, int]] = []
    parts = [(0, len(a), 0, len(b))]
    while parts:
        a1, a2, b1, b2 = parts.pop()
        while a1 < a2 and b1 < b2 and a[a1] == b[b1]:
            matched.append((a1, b1))
            a1, b1 = a1 + 1, b1 + 1
        while a1 < a2 and b1 < b2 and a[a2 - 1] == b[b2 - 1]:
            a2, b2 = a2 - 1, b2 - 1
            matched.append((a2, b2))
        if a1 == a2 or b1 == b2:
            continue
        found = [(a1 + i, b1 + j) for i, j in anchors(a[a1:a2], b[b1:b2])]
        if not found:
            continue
        matched += found
        for (i, j), (next_i, next_j) in zip([(a1 - 1, b1 - 1), *found], [*found, (a2, b2)]):
            if i + 1 < next_i and j + 1 < next_j:
                parts.append((i + 1, next_i, j + 1, next_j))
    blocks: list[Block] = []
    for i, j in sorted(matched):
        if blocks and blocks[-1][0] + blocks[-1][2] == i and blocks[-1][1] + blocks[-1][2] == j:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def common_runs(a: list[int | None], b: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of each run of lines in ``a`` that ``b`` has anywhere and that no longer such run contains.

    The runs of ``b`` are kept in a suffix automaton, so the time grows with the number of lines however often they repeat.
    """
    follow: list[dict[int, int]] = [{}]
    shorter, longest = [-1], [0]
    state = 0
    for line in b:
        new = len(follow)
        follow.append({})
        shorter.append(0)
        longest.append(longest[state] + 1)
        while state >= 0 and line not in follow[state]:
            follow[state][line] = new
            state = shorter[state]
        if state >= 0:
            known = follow[state][line]
            if longest[known] > longest[state] + 1:
                split = len(follow)
                follow.append(dict(follow[known]))
                shorter.append(shorter[known])
                longest.append(longest[state] + 1)
                shorter[known] = split
                while state >= 0 and follow[state].get(line) == known:
                    follow[state][line] = split
                    state = shorter[state]
                known = split
            shorter[new] = known
        state = new
    state = size = 0
    for i, line in enumerate([*a, None]):
        before = size
        while state > 0 and line not in follow[state]:
            state = shorter[state]
            size = longest[state]
        if line in follow[state]:
            state, size = follow[state][line], size + 1
        if before and size <= before:
            yield i - before, i


def shared_passages(new: list[int], old: list[int], words: list[int], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Start and end of the passages of ``new`` to delete, after which it has none of ``least_words`` in common with ``old``."""
    found = [(first, first + n) for first, _, n in align(new, old) if sum(words[first : first + n]) >= least_words]
    left: list[int | None] = list(new)
    for first, end in found:
        left[first:end] = [None] * (end - first)
    known, run = set(old), 0
    for line, n in zip(left, words):
        run = run + n if line in known else 0
        if run >= least_words:
            return found + [(first, end) for first, end in common_runs(left, old) if sum(words[first:end]) >= least_words]
    return found


def line_table(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): the hashes of its lines and their numbers of words."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.trim(F.regexp_replace(line, r"[\s]+", " ")))
    return docs.select(
        "doc_id",
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(lines, lambda line: F.when(line == "", 0).otherwise(F.size(F.split(line, " ")))).alias("words"),
    )


def shared_blocks(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages that each document of ``docs`` (doc_id, text) shares with earlier ones.

    Returns doc_id, earlier_id, first_line, end_line (from 0, end exclusive).
    """
    documents = stored(line_table(docs), "line_dedup")
    lines = documents.select("doc_id", F.explode(F.arrays_zip("lines", "words")).alias("line")).where("line.words > 0")
    lines = lines.select("doc_id", F.col("line.lines").alias("line"))
    firsts = lines.groupBy("line").agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")).where("earlier_id < last_id")
    pairs = lines.join(firsts, "line").where("earlier_id < doc_id").select("doc_id", "earlier_id").distinct()
    earlier = documents.select(F.col("doc_id").alias("earlier_id"), F.col("lines").alias("earlier_lines"))
    both = pairs.join(earlier, "earlier_id").join(documents, "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, earlier_id, old, new, words in zip(*[batch.column(name) for name in _PAIR]):
                for first, end in shared_passages(new.as_py(), old.as_py(), words.as_py(), least_words):
                    rows.append((doc_id.as_py(), earlier_id.as_py(), first, end))
            if rows:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names=_NAMES)

    return both.select(*_PAIR).mapInArrow(compare, "doc_id long, earlier_id long, first_line int, end_line int")


_PAIR = ["doc_id", "earlier_id", "earlier_lines", "lines", "words"]
_NAMES = ["doc_id", "earlier_id", "first_line", "end_line"]
_KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]


def remove_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document without the blocks that it shares with earlier ones.

    Lines are equal if they differ in white space only, and a document is earlier
    if its key is smaller.  Keys are meant to be unique: rows that repeat one are
    never compared with each other.  A null text stays null, and an empty table gives an
    empty result.

    Returns doc_id, text (of the kept lines), n_lines, n_removed and earlier_ids.
    """
    source = pick(docs, doc_id=key, text=text)
    blocks = stored(shared_blocks(source, least_words), "line_dedup")
    removed = blocks.groupBy("doc_id").agg(
        F.collect_set(F.struct("first_line", "end_line")).alias("blocks"), F.array_sort(F.collect_set("earlier_id")).alias("earlier_ids")
    )
    # Lines are split below the join, so that the steps above it look them up instead of splitting again.
    split = source.select("doc_id", F.split("text", "\n").alias("lines")).join(removed, "doc_id", "left")
    gone = F.array_distinct(F.flatten(F.transform("blocks", lambda block: F.sequence(block["first_line"], block["end_line"] - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    kept = F.when(F.col("blocks").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return split.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.when(F.col("blocks").isNull(), 0).otherwise(F.size(F.array_intersect(gone, F.sequence(F.lit(0), F.size("lines") - 1)))).alias("n_removed"),
        F.coalesce("earlier_ids", F.expr("cast(array() as array<bigint>)")).alias("earlier_ids"),
    )


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with their remaining text, and all their other columns.

    Documents of which nothing but white space remains are dropped; those that lost nothing stay as they are.
    """
    at = {name: f"_{docs.columns.index(name)}" for name in (key, text)}
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    result = remove_shared_lines(docs, key, text, least_words).where("n_removed > 0").select(F.col("doc_id").alias("_key"), F.col("text").alias("_rest"))
    joined = plain.join(result.dropDuplicates(["_key"]), plain[at[key]] == result["_key"], "left")
    left = joined.where(F.col("_key").isNull() | F.col("_rest").rlike(r"\S"))
    changed = left.withColumn(at[text], F.when(F.col("_key").isNull(), F.col(at[text])).otherwise(F.col("_rest")))
    return changed.select(*plain.columns).toDF(*docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone, with a digest of the kept text."""
    result = remove_shared_lines(read_table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_lines", "n_removed", "earlier_ids", F.length("text").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256"))
