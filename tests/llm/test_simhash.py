import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import xxhash

from fundlake.llm.simhash import components, drop_near_duplicates, fingerprint, link_cell, links, near_duplicates


def plain_fingerprint(text, n=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(b"\t\n\v\f\r", " ")).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, near):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if near(a, b):
                a_, b_ = sorted((find(a), find(b)))
                root[b_] = a_
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", "One", "one TWO three", "a b c d e\x1cf g É", "x " * 50 + "\ny\tz", "ß b c d e f"])
def test_fingerprint_equals_plain_version(text):
    assert fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_links_connect_exactly_what_brute_force_connects(spark):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for fp in list(fps)[:25]:
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                fp ^= 1 << bit
            fps.add(fp)
    signed = sorted(f - 2**64 if f >> 63 else f for f in fps)
    found = components(links(spark.createDataFrame([(f,) for f in signed], "fp long"), 4)).collect()
    want = grouped(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    got = {f: f for f in signed} | {r.node: r.root for r in found}
    assert got == want and len(found) == len({r.node for r in found})


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**12 - 1), min_size=2, max_size=40, unique=True))
def test_links_within_a_cell(fps):
    cell = 0b11 << 62
    nodes = sorted((f | cell) - 2**64 for f in fps)
    got = dict(link_cell(np.array(nodes), 2))
    want = grouped(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {n: got.get(n, n) for n in nodes} == want


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(9, base), (4, base.upper()), (7, base + " more"), (5, "something else entirely here"), (5, "something else entirely here"),
            (3, None), (2, ""), (8, " \n"), (None, base), (None, "quite another text without an id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fp string, row int")
    got = near_duplicates(docs).collect()
    groups = {(r.doc_id, r.component_id) for r in got}
    assert len(got) == len(rows)
    assert groups == {(9, 4), (4, 4), (7, 4), (5, 5), (3, 2), (2, 2), (8, 2), (None, 4), (None, None)}
    assert {r.fingerprint for r in got if r.doc_id in (2, 3, 8)} == {"0" * 16}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 2), (False, 4), (False, 5), (True, None)]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
