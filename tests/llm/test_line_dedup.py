"""Line de-duplication: alignment against brute force, and what stays of odd documents."""

from __future__ import annotations

import random

from laborlens.llm.line_dedup import align, common_runs, remove_shared_lines, shared_passages


def test_alignment_is_common_and_ordered():
    random.seed(5)
    for _ in range(500):
        a = [random.randrange(12) for _ in range(random.randrange(25))]
        b = [random.choice([line, random.randrange(12)]) for line in a] if random.random() < 0.5 else random.sample(a, len(a))
        blocks = align(a, b)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in blocks)
        assert all(i + n <= k and j + n <= m for (i, j, n), (k, m, _) in zip(blocks, blocks[1:]))
        if set(a) & set(b):
            assert blocks
        assert align(a, a) == ([(0, 0, len(a))] if a else [])


def _has(run, lines):
    return any(lines[j : j + len(run)] == run for j in range(len(lines)))


def test_runs_equal_brute_force():
    random.seed(6)
    for _ in range(500):
        a, b = ([random.randrange(random.choice([2, 5])) for _ in range(random.randrange(20))] for _ in range(2))
        runs = [(i, k) for i in range(len(a)) for k in range(i + 1, len(a) + 1) if _has(a[i:k], b)]
        assert sorted(common_runs(a, b)) == [r for r in runs if not any(s != r and s[0] <= r[0] and r[1] <= s[1] for s in runs)]


def test_no_shared_passage_is_left():
    random.seed(7)
    for _ in range(500):
        old = [random.randrange(9) for _ in range(random.randrange(20))]
        new = [random.choice([random.randrange(12), *old]) for _ in range(random.randrange(20))]
        words = [line % 4 for line in new]
        gone = {i for first, end in shared_passages(new, old, words) for i in range(first, end)}
        for i in range(len(new)):
            for k in range(i + 1, len(new) + 1):
                assert gone & set(range(i, k)) or sum(words[i:k]) < 5 or not _has(new[i:k], old)


def test_moved_and_repeated_passages(spark):
    first, second = ([f"line {i} of the {name} passage" for i in range(12)] for name in ("first", "second"))
    docs = [(1, first + second), (2, second + ["in between"] + first), (3, first + ["own"] + first + first)]
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_shared_lines(table).where("doc_id > 1").collect()} == {2: "in between", 3: "own"}


def test_documents(spark):
    long = [f"line number {i} of a long shared passage" for i in range(3_000)]
    docs = [
        (1, "one two three four five\n" + "\n".join(long), "x"),
        (2, "\n".join(["own first line here", *long[:10], "own last line here"]), "x"),
        (3, "one  two three\tfour five\nOk.\nsomething new", "x"),
        (4, "Ok.\nanother text", "x"),
        (5, None, "x"),
        (6, "", "x"),
        (7, "\n".join(long), "x"),
        (8, "same again and again ok\n" * 5, "x"),
        (9, "same again and again ok\n" * 5, "x"),
    ]
    rows = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(docs, "doc_id long, text string, Lines string")).collect()}
    assert {i: r.n_removed for i, r in rows.items()} == {1: 0, 2: 10, 3: 1, 4: 0, 5: 0, 6: 0, 7: 3_000, 8: 0, 9: 6}
    assert rows[2].text == "own first line here\nown last line here"
    assert rows[3].text == "Ok.\nsomething new"
    assert [rows[i].text for i in (4, 5, 6, 7, 9)] == ["Ok.\nanother text", None, "", "", ""]
    assert list(rows[3].earlier_ids) == [1]


def test_empty_table(spark):
    assert remove_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_deleted_passages_in_one_text(spark):
    """Made-up texts in which shared and own lines alternate 30,000 times."""
    shared = [f"shared line number {i} here" for i in range(30_000)]
    mixed = [line for i, text in enumerate(shared) for line in (text, f"own line {i}")]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(mixed))], "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_shared_lines(docs).collect()}
    assert (rows[1].n_removed, rows[2].n_removed, rows[2].n_lines) == (0, 30_000, 60_000)
    assert rows[2].text == "\n".join(mixed[1::2])
