"""SimHash groups against a plain loop over small corpora made up for the tests."""

import random
import re
from itertools import combinations

import pytest
import xxhash

import ratewise.llm.simhash as simhash
from ratewise.llm.components import connected_components
from ratewise.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates


def plain_print(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(values, bits):
    """Smallest index that each value reaches over pairs at most `bits` bits apart."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_a_plain_loop(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "One two", "one TWO", "a b c", "é 日本 x y z"]
    for _ in range(8):
        base = [f"w{rng.randint(0, 300)}" for _ in range(400)]
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = "new"
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r.doc: r for r in near_duplicates(df).collect()}
    prints = [plain_print(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    groups = plain_groups(prints, 2)
    assert [got[i].component for i in range(len(texts))] == groups
    assert 8 < len(set(groups)) < len(texts) - 5
    assert {r.doc_id for r in drop_near_duplicates(df).collect()} == set(groups)


@pytest.mark.parametrize("longest", [2, 64])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, monkeypatch, longest, bits):
    """Also with lists so short that nearly all fingerprints meet at neighbours."""
    monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
    rng = random.Random(bits)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(8):
            values.add(x)
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "print long")
    root = {r.node: r.root for r in connected_components(close_pairs(df, bits)).collect()}
    want = plain_groups([v % (1 << 64) for v in signed], bits)
    assert [root.get(v, v) for v in signed] == [signed[i] for i in want]


def test_shared_keys_tell_how_many_bytes_agree():
    """Fingerprints that differ in one byte more than allowed share fewer keys than the minimum."""
    for n_differ, least in enumerate(simhash.LEAST_SHARED):
        shared = {sum(not set(p) & set(d) for p in simhash.POSITIONS) for d in combinations(range(8), n_differ)}
        more = {sum(not set(p) & set(d) for p in simhash.POSITIONS) for d in combinations(range(8), n_differ + 1)}
        assert shared == {least} and max(more) < least


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (500, 499), (499, 500)]
    df = spark.createDataFrame(links, "a long, b long")
    root = {r.node: r.root for r in connected_components(df).collect()}
    assert root == {i: 0 for i in range(1, 41)} | {200 + i: 100 for i in range(30)} | {500: 499}


def test_empty_and_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, "a b", 1)], "doc_id long, text string, print int")
    assert [r.component for r in near_duplicates(df).collect()] == [1, 1, 1]
    assert drop_near_duplicates(df).count() == 3
    assert near_duplicates(df.limit(0)).count() == 0
