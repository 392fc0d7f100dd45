"""Line, substring and near-duplicate removal against brute force."""

import random

import numpy as np

from ashgrid.llm import line_dedup, simhash, substring_dedup
from ashgrid.llm.induced_sort import suffix_array


def test_lines_of_repeated_windows_go(odd_docs):
    rows = line_dedup.drop_repeated_lines(odd_docs).collect()
    left = {(r.doc_id, r.text, r.n_removed) for r in rows}
    assert len(rows) == odd_docs.count()
    assert {(1, "one\ntwo\nthree\nfour", 0), (2, "x\ny", 3), (3, None, 0), (4, "", 0), (None, "", 3), (6, "", 400),
            (7, "\n\n\n\n", 0), (8, "\n\n\n\n", 0)} <= left
    assert line_dedup.drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_short_texts_and_long_lines_go(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["one line", "one line", "two\nlines", "two\nlines", "two\nlines\nand more", f"a\nb\n{long}\nc", f"d\n{long}", f"{long}", "a\nx\nc", " ", " "]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    assert left == [texts[0], "", texts[2], "", texts[4], texts[5], "d", "", *texts[8:]]


def test_suffixes_sort_like_bytes():
    draw = random.Random(5)
    for _ in range(150):
        k = draw.choice([1, 2, 3, 30])
        data = bytes(draw.randrange(1, k + 1) for _ in range(draw.randrange(80))) + b"\0"
        assert suffix_array(np.frombuffer(data, np.uint8).astype(np.int16), k + 1).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_strings_go(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(draw.randrange(1, 9)))
    shared = " ".join(word() for _ in range(40))
    texts = {i: " ".join(word() for _ in range(draw.randrange(60))) for i in range(60)}
    for i in range(0, 60, 3):  # made-up repeats of uneven length
        texts[i] += shared[draw.randrange(60):][:draw.randrange(30, 200)] + word()
    texts[60], texts[61], texts[62] = texts[3], None, "a" * 4000
    texts[63] = "b" + "a" * 300
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_strings(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), bytes_per_part=2_000).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        covered = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in covered)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(covered))
        assert got[i].n_spans == sum(k - 1 not in covered for k in covered)


def test_simhash_components_match_brute_force(spark):
    draw = random.Random(9)
    base = [draw.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in draw.sample(range(64), draw.randrange(4))) for b in base for _ in range(25)}
    signed = sorted(int(np.uint64(p).view(np.int64)) for p in prints)
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 3
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for block_rows in (8192, 4):
        links = simhash.near_links(frame, block_rows)
        assert all(near(r.a, r.b) for r in links.collect())
        got = {r.node: r.root for r in simhash.components(links).collect()}
        assert {p: got.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_one_near_duplicate_stays(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs).collect()
    ids = [r.doc_id for r in kept]
    assert 5 in ids and 6 not in ids and ids.count(3) == 1 and 4 not in ids and 7 not in ids
    assert set(kept[0].asDict()) == {"doc_id", "text", "key"}
