"""Repeated passages and lines against plain loops over small corpora made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from ratewise.llm.repeats import remove_repeated_lines, remove_repeated_passages

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int, n: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["é", "日本", "x" * 50]
    passages = [[rng.choice(words) for _ in range(rng.randint(4, 30))] for _ in range(6)]
    docs: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "a " * 300)]
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(9)]
        docs.append((i, rng.choice([" ", "\n", "  \t"]).join(parts)))
    docs += [(1000 + i, docs[10 + i % 3][1]) for i in range(9)]
    return docs


def passages_left(docs, window):
    units = {d: SPACE.findall(t or "") for d, t in docs}
    first = {}
    for d in sorted(units):
        for i in range(len(units[d]) - window + 1):
            first.setdefault(tuple(units[d][i : i + window]), d)
    out = {}
    for d, w in units.items():
        cut = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < d:
                cut.update(range(i, i + window))
        out[d] = (" ".join(x for i, x in enumerate(w) if i not in cut), len(w), len(cut))
    return out


def test_passages_equal_a_plain_loop(spark):
    docs = corpus(1, 60)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for window in (8, 13):
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(df, window).collect()}
        want = passages_left(docs, window)
        assert got == want
        assert sum(n for _, _, n in want.values()) > 500


def test_rearranged_texts_are_no_copies(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices("01", k=60))) for i in range(300)]
    base = [f"w{i}" for i in range(70)]
    for i, (a, b) in enumerate([(5, 40), (20, 50), (30, 31)]):  # two words change places here, and back there
        swapped = base.copy()
        swapped[a], swapped[a + 7], swapped[b], swapped[b + 7] = swapped[b], swapped[b + 7], swapped[a], swapped[a + 7]
        docs.append((400 + i, " ".join(swapped)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(df, 50).collect()}
    assert got == passages_left(docs, 50)
    letters = [(i, "\n".join(rng.choices("abc", k=6))) for i in range(200)] + [(300, "b\na\nc\na\nb\nd"), (299, "a\nb\nc\nb\na\nd")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(letters, "doc_id long, text string"), 4).collect()}
    assert got == lines_left(letters, 4)


def test_texts_that_share_a_key_keep_what_only_they_have(spark):
    first, own = " ".join(f"a{i}" for i in range(9)), " ".join(f"b{i}" for i in range(9))
    df = spark.createDataFrame([(1, first), (2, first), (2, own)], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_passages(df, 5).collect()) == ["", first, own]
    df = df.withColumn("text", F.translate("text", " ", "\n"))
    assert sorted(r.n_removed for r in remove_repeated_lines(df).collect()) == [0, 0, 9]


def lines_left(docs, window):
    units = {d: [x for x in (t or "").split("\n") if x] for d, t in docs}
    first, out = {}, {}
    for d in sorted(units):
        for i in range(len(units[d]) - window + 1):
            first.setdefault(tuple(units[d][i : i + window]), (d, i))
    for d, t in docs:
        w, cut = units[d], set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < (d, i):
                cut.update(range(i, i + window))
        out[d] = ("\n".join(x for i, x in enumerate(w) if i not in cut) if cut else t, len(w), len(cut))
    return out


def test_lines_equal_a_plain_loop(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(rng.choice(["", "a", "b b", "c", "dé", f"u{i}", f"v{i}"]) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    docs += [(100, None), (101, "a\na\na\na\na"), (102, docs[7][1]), (103, docs[7][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for window in (2, 3):
        got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(df, window).collect()}
        assert got == lines_left(docs, window)


def test_long_lines_repeat_between_unique_neighbours(spark):
    long, kana = " ".join(f"word{i}" for i in range(10)), "同じ文がここにもあります"
    short = long.rpartition(" ")[0]
    docs = [(i, f"a{i}\n{long}\nb{i}\n{short}\nc{i}\n{kana}\nd{i}") for i in range(1, 4)]
    docs += [(4, f"{long}\ne\n{long}"), (5, long), (0, f"f\n{long}\ng\n{long}"), (6, docs[0][1])]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0] == (f"f\n{long}\ng", 1)
    assert got[1] == (f"a1\nb1\n{short}\nc1\n{kana}\nd1", 1)
    assert got[2] == (f"a2\nb2\n{short}\nc2\nd2", 2)
    assert (got[4], got[5], got[6]) == (("e", 2), ("", 1), ("", 7))


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    names = "doc_id long, text string, doc string, hash int, Row double, n_removed string, runs int"
    rows = [(1, "a b c d", "x", None, 1.0, "y", 3), (1, "a b c d", "x", None, 1.0, "y", 3)]
    rows += [(2, "z a b c d", None, 1, None, None, None), (None, "a b c d", "n", 1, 2.0, "", 1)]
    df = spark.createDataFrame(rows, names)
    got = sorted(remove_repeated_passages(df, 4).collect(), key=str)
    assert [(r.doc_id, r.text, r.n_removed) for r in got] == [
        (1, "a b c d", 0),
        (1, "a b c d", 0),
        (2, "z", 4),
        (None, "a b c d", 0),
    ]
    assert got[0].doc == "x" and got[0].Row == 1.0
    for operator in (remove_repeated_passages, remove_repeated_lines):
        assert operator(df.limit(0)).count() == 0
        assert operator(df).count() == 4
