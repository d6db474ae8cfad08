"""Language identification with a linear-chain conditional random field over words.

Each word gets scores from hashed features: the word itself (a lexicon), its
prefixes and suffixes, and its three-byte pieces.  Learned transitions say how
likely the language changes between words, and forward-backward gives each word's
probabilities, so texts that switch languages are labelled word by word.
Documents take the language with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.fingerprints import Words, running_sum, slices, stretch_hashes, words
from laborlens.llm.tables import keep_rows, pick, read_table

#: Labelled documents that a model is fitted on, and how many characters of each, at most.
SAMPLE_ROWS = 1200
SAMPLE_CHARS = 20_000
UNKNOWN = "und"

FEATURES = 1 << 18
STEPS = 25
#: Words that successive stretches of one language have in fitting, at least and at most.
STRETCH = (10, 80)

#: Everything but ASCII letters and non-ASCII bytes.
NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


class Model(NamedTuple):
    """Languages, the weight of each feature for each of them, and scores of each language following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def features(content: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words: (feature, its distinct word) pairs, and the distinct word at each place."""
    _, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[first], found.ends[first]
    sums, each = running_sum(content, fold_case=True), np.arange(len(first))
    owners, hashes = [each], [found.hashes[first]]
    for n in (1, 2, 3):
        long = ends - starts >= n
        for kind, (a, b) in enumerate(((starts, starts + n), (ends - n, ends))):
            owners.append(each[long])
            hashes.append(stretch_hashes(sums, a[long], b[long]) + np.uint64(2 * n + kind))
    pieces = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(each, pieces)
    at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    owners.append(owner)
    hashes.append(stretch_hashes(sums, at, at + 3))
    return (np.concatenate(hashes) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(owners), word


def word_scores(weights: np.ndarray, feature: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The summed feature weights of each distinct word."""
    return np.stack([np.bincount(owner, column[feature], n) for column in weights.T], axis=1)


def forward(emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Forward probabilities of many chains laid end to end; ``starts`` marks each chain's first word.

    The words are cut into equally long stretches that advance together: first
    how each stretch maps its entry to its exit, then the entries, then all words.
    """
    n, k = emissions.shape
    length = max(1, int(np.sqrt(n / 2)))
    rows = -(-n // length)
    padded = np.ones((rows * length, k))
    padded[:n] = emissions
    fresh = np.ones(rows * length, bool)
    fresh[:n] = starts
    padded, fresh = padded.reshape(rows, length, k), fresh.reshape(rows, length)
    through = np.broadcast_to(np.eye(k), (rows, k, k))
    for i in range(length):
        moved = np.where(fresh[:, i, None, None], through.sum(2, keepdims=True), through @ transitions)
        through = moved * padded[:, i, None, :]
        through = through / through.sum((1, 2), keepdims=True)
    entry = np.full((rows, k), 1 / k)
    for i in range(1, rows):
        entry[i] = entry[i - 1] @ through[i - 1]
        entry[i] /= entry[i].sum()
    result = np.empty_like(padded)
    for i in range(length):
        entry = np.where(fresh[:, i, None], 1.0, entry @ transitions) * padded[:, i]
        entry /= entry.sum(1, keepdims=True)
        result[:, i] = entry
    return result.reshape(-1, k)[:n]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the forward and backward probabilities they come from."""
    emissions = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
    moves = np.exp(transitions)
    ahead = forward(emissions, moves, starts)
    behind = forward(emissions[::-1], moves.T, np.append(starts[1:], True)[::-1])[::-1]
    joint = ahead * behind
    joint /= emissions
    joint /= joint.sum(1, keepdims=True)
    return joint, ahead, behind


def word_sequence(texts: list[str]) -> tuple[np.ndarray, list[int], bytes]:
    """The hashes of all words in order, the number of words of each text, and every distinct word spelled out once.

    One text is hashed at a time, so memory follows the words that differ rather than the length of all texts.
    """
    hashes, sizes, spelled = [], [], {}
    for text in texts:
        content = np.frombuffer(text.encode(), np.uint8)
        found = words(content, np.array([0, len(content)]), NOT_LETTER)
        hashes.append(found.hashes)
        sizes.append(len(found.hashes))
        distinct, first = np.unique(found.hashes, return_index=True)
        for value, i in zip(distinct.tolist(), first.tolist()):
            if value not in spelled:
                spelled[value] = content[found.starts[i] : found.ends[i]].tobytes()
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), sizes, b" ".join(spelled.values())


def fit(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 7) -> Model:
    """Maximise the likelihood of labelled texts, cut into stretches that are shuffled so that languages change."""
    languages = sorted(set(labels))
    k = len(languages)
    model = Model(languages, np.zeros((FEATURES, k)), np.zeros((k, k)))
    hashes, sizes, spelled = word_sequence(texts)
    if k < 2 or not len(hashes):
        return model
    content = np.frombuffer(spelled, np.uint8)
    distinct = words(content, np.array([0, len(content)]), NOT_LETTER)
    feature, owner, _ = features(content, distinct)
    word = np.searchsorted(np.sort(distinct.hashes), hashes)
    label = np.repeat([languages.index(name) for name in labels], sizes)
    bounds = np.cumsum([0, *sizes])
    rng = np.random.default_rng(seed)
    cuts = np.unique(np.append(bounds[:-1], np.cumsum(rng.integers(*STRETCH, len(word) // STRETCH[0]))))
    parts = np.split(np.arange(len(word)), cuts[(cuts > 0) & (cuts < len(word))])
    order = np.concatenate([parts[i] for i in rng.permutation(len(parts))])
    word, label = word[order], label[order]
    n, distinct = len(word), word.max() + 1
    starts = np.zeros(n, bool)
    starts[:: 20 * STRETCH[1]] = True
    inner = np.flatnonzero(~starts)
    gold = np.eye(k)[label]
    gold_moves = gold[inner - 1].T @ gold[inner]
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(steps):
        scores = word_scores(model.weights, feature, owner, distinct)[word]
        chance, ahead, behind = forward_backward(scores, model.transitions, starts)
        chance -= gold
        miss = -np.stack([np.bincount(word, column, distinct) for column in chance.T], axis=1)
        moves = np.exp(model.transitions)
        before, after = ahead[inner - 1], behind[inner]
        del scores, chance, ahead, behind
        before /= np.einsum("ni,ij,nj->n", before, moves, after)[:, None]
        expected = before.T @ after * moves
        del before, after
        up = np.stack([np.bincount(feature, column[owner], FEATURES) for column in miss.T], axis=1) / n - 1e-7 * model.weights
        for values, slope, square in zip(model[1:], (up, (gold_moves - expected) / n), squares):
            square += slope**2
            values += 0.3 * slope / np.sqrt(square)
    return model


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on at most ``rows`` labelled documents, about as many of each language.

    Rows with a language and a text are drawn in the order of a hash of their keys.
    A text longer than ``SAMPLE_CHARS`` gives a stretch of that length, from a place
    that the hash picks.
    """
    labelled = pick(docs, doc_id=key, text=text, lang=lang).where(F.col("lang").isNotNull() & (F.length("text") > 0))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    labelled = labelled.withColumn("text", F.substring(F.col("text"), place + 1, F.lit(SAMPLE_CHARS)))
    shares = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n")))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.col("n")
    drawn = labelled.select("doc_id", "lang").join(shares, "lang").orderBy(turn, "doc_id").limit(rows).select("doc_id")
    sample = labelled.join(F.broadcast(drawn.distinct()), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "lang", "text").limit(rows).collect()
    return fit([row.text for row in sample], [row.lang for row in sample])


def identify_languages(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each whole text, from the text alone.

    A text that is null or has no letter, and every text if the model knows no
    language, is ``und`` with score 0.  Repeated rows are labelled once each.

    Returns doc_id, lang_pred and score (the mean probability of that language over all words).
    """
    k = len(model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(weights=model.weights.astype(np.float32)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part, content, offsets in slices(batch, "text"):
                found = words(content, offsets, NOT_LETTER)
                means = np.zeros((part.num_rows, k))
                counts = np.diff(found.rows, append=len(found.hashes))[: part.num_rows]
                if k and len(found.hashes):
                    feature, owner, word = features(content, found)
                    starts = np.zeros(len(word), bool)
                    starts[found.rows[:-1][counts > 0]] = True
                    scores = word_scores(known.weights, feature, owner, word.max() + 1)[word]
                    chance, _, _ = forward_backward(scores, known.transitions, starts)
                    row = np.repeat(np.arange(part.num_rows), counts)
                    means = np.stack([np.bincount(row, column, part.num_rows) for column in chance.T], axis=1)
                    means /= np.maximum(counts, 1)[:, None]
                usable = np.array(part.column("has_letter").to_pylist(), bool) & (counts > 0) & (k > 0)
                best = means.argmax(1) if k else np.zeros(part.num_rows, int)
                names = [known.languages[i] if ok else UNKNOWN for i, ok in zip(best, usable)]
                score = np.where(usable, means.max(1, initial=0), 0).clip(0, 1)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score})

    texts = pick(docs, doc_id=key, text=text).withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return texts.mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(key: str) -> F.Column:
    """Whether a row belongs to the quarter of the keys that no model may be fitted on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def keep_known_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in a language that can be identified, with all their columns."""
    labels = identify_languages(docs, learn_languages(docs.where(~held_out(key)), key, text, lang), key, text)
    return keep_rows(docs, labels.where(F.col("lang_pred") != UNKNOWN).select("doc_id"), key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of the keys."""
    docs = read_table(spark, data_dir, "documents")
    labels = identify_languages(docs, learn_languages(docs.where(~held_out("doc_id"))))
    return labels.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
