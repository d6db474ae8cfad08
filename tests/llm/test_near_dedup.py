"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from laborlens.llm.near_dedup import alike_differences, near_groups, sketch


def _brute_force(texts, similarity=85):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_groups_equal_brute_force(spark):
    random.seed(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one TWO", 5: "one two three four five", 6: "É é"}
    for base in range(6):
        words = random.choices(vocabulary, k=random.choice([30, 200, 900]))
        for _ in range(40 if base == 0 else 8):
            copy = list(words)
            for _ in range(random.choice([0, 1, 1, 2, 3, 5])):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts[len(texts) + 3 * base] = " ".join(copy)
    texts[5_000] = "word " * 40_000
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, N int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs).collect()}
    assert found == _brute_force(texts)


def test_sketch_estimates_similarity_and_is_full():
    rng = np.random.default_rng(2)
    for size in (1, 3, 50, 2_000):
        pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        a, b = sketch(pool[: size + size // 2]), sketch(pool[size // 2 :])
        assert not (a == np.uint64(0xFFFFFFFFFFFFFFFF)).any()
        if size == 2_000:
            assert abs((a == b).mean() - 0.5) < 0.12


def test_empty_table(spark):
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_links_far_from_the_central_document_equal_brute_force(spark):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(3_000)]
    base = random.choices(vocabulary, k=150)

    def edited(words, n):
        words = list(words)
        for place in random.sample(range(len(words)), n):
            words[place] = random.choice(vocabulary)
        return words

    variants = [edited(base, n) for n in (0, 1, 2, 3, 4, 5, 6, 8) for _ in range(6)]
    texts = [" ".join(edited(variant, n)) for variant in variants for n in (0, 1, 2)]
    random.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs).collect()}
    assert found == _brute_force(dict(enumerate(texts)))


def test_lower_similarity_equals_brute_force(spark):
    random.seed(9)
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = []
    for _ in range(60):
        words = random.choices(vocabulary, k=300)
        texts.append(" ".join(words))
        for place in random.sample(range(0, 300, 6), random.choice([5, 6, 7])):
            words[place] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(docs, similarity=80).collect()}
    assert found == _brute_force(dict(enumerate(texts)), 80)


def test_differences_find_every_link_beside_the_hub(spark):
    rng = np.random.default_rng(8)
    hub = rng.integers(0, 1 << 63, 120, dtype=np.uint64)
    extra = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = {0: np.sort(hub)}
    for i in range(1, 120):
        kept = hub[rng.random(120) < rng.choice([0.8, 0.9, 0.97])]
        near = sets[int(rng.integers(0, i))] if i % 2 else kept
        near = near[rng.random(len(near)) < 0.97]
        sets[i] = np.unique(np.concatenate((near, rng.choice(extra, int(rng.integers(0, 12))))))

    def linked(a, b):
        common = len(np.intersect1d(sets[a], sets[b]))
        return 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common)

    wanted = {(a, b) for a in sets for b in sets if 0 < a < b and linked(a, b) and not (linked(a, 0) and linked(b, 0))}
    table = spark.createDataFrame([(i, bytearray(values.tobytes())) for i, values in sets.items()], "id long, hashes binary")
    members = spark.createDataFrame([(0, i, len(values), i) for i, values in sets.items() if i], "hub long, id long, n long, root long")
    found = {(r.id, r.other) for r in alike_differences(members, table, 85).collect()}
    assert len(wanted) > 20 and wanted <= found


def test_differences_that_a_large_group_shares_bring_few_together(spark):
    rng = np.random.default_rng(4)
    hub, passage = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (100, 30))
    sets = {0: np.sort(hub)}
    for i in range(1, 400):
        sets[i] = np.sort(np.concatenate((hub[:70], passage, rng.integers(0, 1 << 63, 35, dtype=np.uint64))))
    sets[400] = sets[7][:-1]
    table = spark.createDataFrame([(i, bytearray(values.tobytes())) for i, values in sets.items()], "id long, hashes binary")
    members = spark.createDataFrame([(0, i, len(values), i) for i, values in sets.items() if i], "hub long, id long, n long, root long")
    found = {(r.id, r.other) for r in alike_differences(members, table, 80).collect()}
    assert found == {(7, 400)}
