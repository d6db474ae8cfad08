"""Find licence notices in documents by word alignment and conditional compression.

The words around every mention of licensing are aligned with each wording that they
could hold.  A wording is confirmed where nearly all its words stand in order, on one
line or many, with its exact differences.  Of confirmed wordings in one place, the one that
explains most words with the fewest differences is reported; if two do so equally well, it is the
one that, used as a raw dictionary, shrinks the compressed notice most.  What stands
before and after a notice is searched again, so a text may hold several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.license_texts import CUES, NOTICES
from laborlens.llm.tables import pick, read_table

#: Share of a template's words that a notice must have, in order.
LEAST_MATCH = 0.9
#: Words from the first to the last of a notice, for each word of its template.
WIDEST = 2

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
RESULT = (
    "doc_id long, start int, end int, license string, reduction double, matched double, missing array<string>, added array<string>"
)
_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
#: Unit of an alignment's score; the rest of the number is the place where the alignment starts.
_POINT = 1 << 32

Finding = tuple[int, int, str, float, float, list[str], list[str]]


class Template:
    """One wording of a licence, ready to align and compress with."""

    def __init__(self, license: str, wording: str) -> None:
        self.license = license
        self.words = [word.lower() for word in WORD.findall(wording)]
        dictionary = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = _compressor(dictionary)

    def reduction(self, notice: str) -> float:
        """The share by which knowing the wording shrinks a compressed notice."""
        raw = notice.encode()
        return 1 - len(self.compressor.compress(raw)) / len(_compressor().compress(raw))


def _compressor(dictionary: zstandard.ZstdCompressionDict | None = None) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def places(wanted: Sequence[int], found: np.ndarray, least_match: float = LEAST_MATCH) -> Iterator[tuple[int, int, int]]:
    """Where the words ``found`` hold nearly all ``wanted`` ones in order: score, start and end, the best first, none overlapping.

    The score is the number of equal words less those missing and those added.
    """
    at = np.arange(len(found) + 1)
    best = at.copy()
    for word in wanted:
        step = best - _POINT
        step[1:] = np.where(found == word, np.maximum(step[1:], best[:-1] + _POINT), step[1:])
        best = np.maximum.accumulate(step + at * _POINT) - at * _POINT
    score, start = best // _POINT, best % _POINT
    width = at - start
    equal = (score + len(wanted) + width) // 3
    good = (equal >= least_match * len(wanted)) & (width <= WIDEST * len(wanted))
    while good.any():
        end = int(np.where(good, score, -_POINT).argmax())
        yield int(score[end]), int(start[end]), end
        good &= (at <= start[end]) | (start >= end)


class Scanner:
    """All wordings, to find in one text after the other."""

    def __init__(self, wordings: Sequence[tuple[str, str]], cues: str) -> None:
        self.templates = [Template(*wording) for wording in wordings]
        self.cue = re.compile(cues)
        self.number = {word: i for i, word in enumerate(sorted({word for t in self.templates for word in t.words}))}
        self.wanted = [[self.number[word] for word in t.words] for t in self.templates]
        self.counts = np.zeros((len(self.wanted), len(self.number)), np.int64)
        for row, wanted in zip(self.counts, self.wanted):
            np.add.at(row, wanted, 1)
        self.reach = WIDEST * max(map(len, self.wanted), default=1)

    def notices(self, text: str) -> Iterator[Finding]:
        """All notices of a text: start, end, licence, size reduction, share matched, missing and added words."""
        spans = [match.span() for match in WORD.finditer(text)]
        words = [text[start:end].lower() for start, end in spans]
        numbers = np.array([self.number.get(word, -1) for word in words], np.int64)
        free = np.ones(len(words), bool)
        parts = [(0, len(words))]
        while parts:
            first, last = parts.pop()
            taken = []
            for _, _, i, start, end in sorted(self._candidates(text, spans, numbers, first, last), reverse=True):
                if free[start:end].all():
                    free[start:end] = False
                    taken.append((start, end))
                    yield self._finding(self.templates[-i], text, spans, words, start, end)
            if taken:
                taken.sort()
                parts += [(a, b) for a, b in zip([first, *[end for _, end in taken]], [*[start for start, _ in taken], last]) if a < b]

    def _candidates(
        self, text: str, spans: list[tuple[int, int]], numbers: np.ndarray, first: int, last: int
    ) -> Iterator[tuple[int, float, int, int, int]]:
        """Confirmed wordings between two words: score, reduction, minus the template's number, start, end.

        Windows overlap by the widest notice, so each notice is whole in one of them.
        """
        for low in range(first, max(first + 1, last - self.reach), self.reach):
            high = min(low + 2 * self.reach, last)
            if low == high or not self.cue.search(text, spans[low][0], spans[high - 1][1]):
                continue
            found = numbers[low:high]
            present = np.bincount(found[found >= 0], minlength=len(self.number))
            possible = np.minimum(self.counts, present).sum(1) >= LEAST_MATCH * self.counts.sum(1)
            for i in np.flatnonzero(possible).tolist():
                for score, start, end in places(self.wanted[i], found):
                    notice = text[spans[low + start][0] : spans[low + end - 1][1]]
                    yield score, self.templates[i].reduction(notice), -i, low + start, low + end

    @staticmethod
    def _finding(template: Template, text: str, spans: list[tuple[int, int]], words: list[str], start: int, end: int) -> Finding:
        steps = SequenceMatcher(None, template.words, words[start:end], autojunk=False).get_opcodes()
        missing = [word for kind, a, b, _, _ in steps if kind != "equal" for word in template.words[a:b]]
        added = [word for kind, _, _, a, b in steps if kind != "equal" for word in words[start:end][a:b]]
        first, last = spans[start][0], spans[end - 1][1]
        return first, last, template.license, template.reduction(text[first:last]), 1 - len(missing) / len(template.words), missing, added


def find_licenses(
    docs: DataFrame, wordings: Sequence[tuple[str, str]] = NOTICES, cues: str = CUES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per licence notice in a document.

    ``wordings`` are (licence, text) pairs, and ``cues`` a pattern that both Java
    and Python read, of which every wording has a match.  Null and empty texts
    hold none; repeated rows are reported once each; an empty table gives no rows.

    Returns doc_id, start and end (characters), license, reduction (of the notice's
    compressed size), matched (share of the wording's words), and the missing and added words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings, cues)
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, content in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for found in sorted(scanner.notices(content.as_py()))
            ]
            if rows:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names=_NAMES)

    candidates = pick(docs, doc_id=key, text=text).where(F.col("text").rlike(cues))
    return candidates.mapInArrow(scan, RESULT)


_NAMES = ["doc_id", "start", "end", "license", "reduction", "matched", "missing", "added"]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
