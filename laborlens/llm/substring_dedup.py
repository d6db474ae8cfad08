"""Remove byte strings that an earlier document already has, by parsing texts into phrases.

A rolling hash picks a trigger in every 50-byte string: the least hash of its
24-byte windows.  Successive strings with the same trigger form a phrase, and
phrases overlap so that each string lies whole in exactly one.  The parse depends
on nearby bytes only, so repeated text gives the same phrases wherever it stands,
and a phrase that an earlier document has settles all its strings at once.

Phrases that only share their trigger, at the edges of a repeated passage, may
have some strings in common.  Just those form the dictionary: a second exchange
brings it together with its bytes, a suffix array puts its strings in order, those that
are equal in order of the corpus, and strings that repeat an earlier one stand next to it.
Both exchanges first settle what repeats inside a
slice of text, so a frequent phrase reaches its partition once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.fingerprints import mix, running_sum, slices, stretch_hashes
from laborlens.llm.tables import pick, read_table

#: Bytes in the shortest string that is removed, and in the windows that compete to be its trigger.
LENGTH, WINDOW = 50, 24
SLICE_BYTES = 2 << 20

#: Open phrases of one trigger above which their strings are dealt out one by one, so that no task gets them all.
CROWD = 100_000
#: Strings sorted at once when open phrases are compared.
STRINGS_AT_ONCE = 500_000
#: Text whose phrases are compared in one group, about.
BUCKET_BYTES = 32 << 20

#: Stretches of texts: where they start and how many strings start in them.  Those that still look for partners have
#: their triggers, and the hashes (first exchange) or bytes (second) to compare.
STRETCHES = "bucket int, docs binary, starts binary, counts binary, triggers binary, phrases binary"
_STRETCH_KINDS = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in ("docs", "starts", "counts", "triggers", "phrases")]])
#: What became of stretches: repeated, open (their phrase is compared with others), or open among a crowd.
REPEATED, OPEN, CROWDED = range(3)
FINDS = "doc_id long, state int, starts binary, counts binary"
_FIND_KINDS = pa.schema([("doc_id", pa.int64()), ("state", pa.int32()), ("starts", pa.binary()), ("counts", pa.binary())])


def packed(values: np.ndarray, kind: type = np.uint32) -> bytes:
    """The values' lowest bytes, then their next ones and so on, which compresses well."""
    return np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(column: list[bytes | None], kind: type = np.uint32) -> np.ndarray:
    """The values of all packed parts in order."""
    width = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(width, -1).T).view(kind).ravel() for part in column if part]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``first``."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def trigger_places(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the trigger of the string at each place starts, and the hashes of all windows."""
    at = np.arange(len(sums) - WINDOW)
    hashes = stretch_hashes(sums, at, at + WINDOW)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, width, n = 1, length - WINDOW + 1, len(sums) - length
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def phrases(content: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Parse the texts of a slice: row, start in the slice, number of strings, trigger hash and phrase hash of each phrase."""
    n = len(content) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = running_sum(content, fold_case=False)
    trigger, hashes = trigger_places(sums, length)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + length <= offsets[row + 1]
    first = np.flatnonzero(whole & np.concatenate(([True], (trigger[1:] != trigger[:-1]) | ~whole[:-1] | (row[1:] != row[:-1]))))
    stops = np.flatnonzero(whole & np.concatenate(((trigger[1:] != trigger[:-1]) | ~whole[1:] | (row[1:] != row[:-1]), [True])))
    counts = stops - first + 1
    return row[first], first, counts, hashes[trigger[first]], stretch_hashes(sums, first, first + counts + length - 1)


def exchange_rows(
    docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, triggers: np.ndarray, hashes: np.ndarray, buckets: int, text: Callable[[np.ndarray], bytes] | None = None
) -> Iterator[tuple]:
    """Deal the stretches of a slice to buckets by trigger.

    Those with an equal phrase in an earlier document of the slice are settled
    already; they go along without anything to compare.  ``text`` gives the bytes of chosen stretches
    if those are to be compared instead of hashes.
    """
    order = np.lexsort((docs, hashes))
    fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[: len(order)]
    settled = np.zeros(len(order), bool)
    settled[order] = docs[order] > docs[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    bucket = (mix(np.where(settled, docs.astype(np.uint64), triggers)) % np.uint64(buckets)).astype(np.int32)
    for known in (False, True):
        chosen = np.flatnonzero(settled == known)
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        cuts = np.flatnonzero(np.diff(bucket[chosen])) + 1
        for part in np.split(chosen, cuts) if len(chosen) else []:
            place = (packed(docs[part], np.int64), packed(starts[part]), packed(counts[part]))
            partners = (None, None) if known else (packed(triggers[part] >> np.uint64(32)), text(part) if text else hashes[part].tobytes())
            yield int(bucket[part[0]]), *place, *partners


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _places(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Documents, starts and counts of all stretches of a bucket."""
    return tuple(unpacked(table[name].to_pylist(), kind) for name, kind in (("docs", np.int64), ("starts", np.uint32), ("counts", np.uint32)))


def _finds(parts: list[tuple]) -> pa.Table:
    """One row per document and state from (state, docs, starts, counts)."""
    rows = []
    for state, owners, begins, lengths in parts:
        order = np.argsort(owners, kind="stable")
        owners, begins, lengths = owners[order], begins[order], lengths[order]
        cuts = [0, *(np.flatnonzero(np.diff(owners)) + 1), len(owners)]
        rows += [(int(owners[a]), state, packed(begins[a:b]), packed(lengths[a:b])) for a, b in zip(cuts, cuts[1:]) if a < b]
    return pa.Table.from_batches([_record(rows, _FIND_KINDS)] if rows else [], _FIND_KINDS)


def settle_phrases(table: pa.Table, crowd: int) -> pa.Table:
    """Settle the stretches of a bucket: those with an earlier equal phrase, and those whose trigger has other phrases."""
    known = table.filter(table["phrases"].is_null())
    asking = table.filter(table["phrases"].is_valid())
    docs, starts, counts = _places(asking)
    triggers, hashes = unpacked(asking["triggers"].to_pylist()), np.frombuffer(b"".join(asking["phrases"].to_pylist()), np.uint64)
    order = np.lexsort((docs, hashes, triggers))
    docs, starts, counts, triggers, hashes = (values[order] for values in (docs, starts, counts, triggers, hashes))
    at = np.arange(len(docs))
    new_trigger = np.concatenate(([True], triggers[1:] != triggers[:-1]))[: len(at)]
    new_phrase = new_trigger | np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(at)]
    covered = docs > docs[np.maximum.accumulate(np.where(new_phrase, at, 0))]
    group = np.cumsum(new_trigger) - 1
    several = np.bincount(group, new_phrase, minlength=1)[group] > 1 if len(at) else covered
    unclear = several & ~covered
    crowded = unclear & (np.bincount(group, unclear, minlength=1)[group] > crowd) if len(at) else covered
    chosen = [(REPEATED, covered), (OPEN, unclear & ~crowded), (CROWDED, crowded)]
    return _finds([(REPEATED, *_places(known)), *[(state, docs[rows], starts[rows], counts[rows]) for state, rows in chosen]])


def suffix_array(content: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes, equal ones by document.

    Returns their order, and for each place in it whether these bytes differ from the neighbour's before.
    """
    suffixes = np.lib.stride_tricks.sliding_window_view(content, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(docs, kind="stable")
    order = order[np.argsort(suffixes[order], kind="stable")]
    suffixes = suffixes[order]
    return order, np.concatenate(([True], suffixes[1:] != suffixes[:-1]))


def settle_strings(table: pa.Table, length: int) -> pa.Table:
    """Find the strings of a bucket's open phrases that an earlier document has."""
    known = table.filter(table["phrases"].is_null())
    asking = table.filter(table["phrases"].is_valid())
    docs, starts, counts = _places(asking)
    counts = counts.astype(np.int64)
    triggers, content = unpacked(asking["triggers"].to_pylist()), np.frombuffer(b"".join(asking["phrases"].to_pylist()), np.uint8)
    sizes = counts + length - 1
    begins = np.cumsum(sizes) - sizes
    found = [(REPEATED, *_places(known))]
    # Equal strings have equal triggers, so triggers can be taken in shares.
    shares = int(counts.sum()) // STRINGS_AT_ONCE + 1
    for share in range(shares):
        rows = np.flatnonzero(triggers % shares == share)
        if not len(rows):
            continue
        part = content[spread(begins[rows], sizes[rows])]
        n = counts[rows]
        at = spread(np.cumsum(sizes[rows]) - sizes[rows], n)
        owner = np.repeat(docs[rows], n)
        order, fresh = suffix_array(part, at, owner, length)
        covered = np.zeros(len(order), bool)
        covered[order] = owner[order] > owner[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        # Runs of covered strings; ``at`` jumps between phrases.
        ahead = np.concatenate(([False], covered[:-1] & (np.diff(at) == 1)))
        behind = np.concatenate((covered[1:] & (np.diff(at) == 1), [False]))
        first, last = np.flatnonzero(covered & ~ahead), np.flatnonzero(covered & ~behind)
        found.append((REPEATED, owner[first], spread(starts[rows].astype(np.int64), n)[first], last - first + 1))
    return _finds(found)


def stretches(finds: list[dict] | None, states: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and counts of a document's stretches in these states."""
    chosen = [find for find in finds or () if find["state"] in states]
    return tuple(unpacked([find[name] for find in chosen]).astype(np.int64) for name in ("starts", "counts"))


def with_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``docs`` (doc_id, text) with the places where strings of ``length`` bytes start that an earlier document has.

    They are in the REPEATED stretches of the columns phrases and strings.  The texts are
    exchanged once: both joins use the same partitions.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in slices(batch, "text", SLICE_BYTES):
                row, starts, *rest = phrases(content, offsets, length)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                rows = list(exchange_rows(ids[row], starts - offsets[row], *rest, buckets))
                if rows:
                    yield _record(rows, _STRETCH_KINDS)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in slices(batch, "text", SLICE_BYTES):
                row, at, counts, single = [], [], [], []
                for i, finds in enumerate(part.column("phrases").to_pylist()):
                    for state in (OPEN, CROWDED):
                        first, n = stretches(finds, (state,))
                        if state == CROWDED:
                            first, n = spread(first, n), np.ones(n.sum(), np.int64)
                        # Rows that repeat a key have each other's stretches too.
                        whole = first + n + length - 1 <= offsets[i + 1] - offsets[i]
                        at.append(offsets[i] + first[whole])
                        counts.append(n[whole])
                        row.append(np.full(whole.sum(), i))
                        single.append(np.full(whole.sum(), state == CROWDED))
                row, at, counts, single = (np.concatenate(values) for values in (row, at, counts, single))
                sums = running_sum(content, fold_case=False)
                hashes = stretch_hashes(sums, at, at + counts + length - 1)
                places, windows = trigger_places(sums, length) if len(at) else (at, hashes)
                triggers = np.where(single, hashes, windows[places[at]]) if len(at) else hashes
                ids = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
                text = lambda chosen: content[spread(at[chosen], counts[chosen] + length - 1)].tobytes()
                rows = list(exchange_rows(ids[row], at - offsets[row], counts, triggers, hashes, buckets, text))
                if rows:
                    yield _record(rows, _STRETCH_KINDS)

    def by_document(finds: DataFrame, name: str) -> DataFrame:
        return finds.groupBy("doc_id").agg(F.collect_list(F.struct("state", "starts", "counts")).alias(name))

    found = docs.where("doc_id is not null").mapInArrow(parse, STRETCHES).groupBy("bucket").applyInArrow(lambda table: settle_phrases(table, crowd), FINDS)
    parsed = docs.join(by_document(found, "phrases"), "doc_id", "left")
    exact = parsed.mapInArrow(spell_out, STRETCHES).groupBy("bucket").applyInArrow(lambda table: settle_strings(table, length), FINDS)
    return parsed.join(by_document(exact, "strings"), "doc_id", "left")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that an earlier document has.

    Texts are compared as UTF-8 bytes and as they came in; an earlier document has a smaller key.
    A null text is an empty one.  Keys are meant to be unique: rows that repeat one
    are never compared with each other and lose the same places, where they have them.  Rows without
    a key stay whole and take nothing from others.  An empty table gives an empty result.
    ``crowd`` sets how the work is dealt out, not what is found.

    Returns doc_id, kept (the remaining bytes, which may cut a character), n_bytes, n_removed and n_spans.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in slices(batch, "text", SLICE_BYTES):
                rows = []
                for i, (doc_id, *finds) in enumerate(zip(*[part.column(name).to_pylist() for name in ("doc_id", "phrases", "strings")])):
                    data = content[offsets[i] : offsets[i + 1]]
                    first, counts = (np.concatenate(values) for values in zip(*[stretches(found, (REPEATED,)) for found in finds]))
                    whole = first + counts + length - 1 <= len(data)
                    first, last = first[whole], (first + counts + length - 1)[whole]
                    depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(last, minlength=len(data) + 1)
                    gone = np.cumsum(depth)[: len(data)] > 0
                    spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                    rows.append((doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), spans))
                yield _record(rows, result)

    result = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    source = pick(docs, doc_id=key, text=text)
    return with_repeats(source, length, crowd).mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that earlier documents have, with a digest of it."""
    result = remove_repeats(read_table(spark, data_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
