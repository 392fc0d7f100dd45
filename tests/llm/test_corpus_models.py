"""Scores, fingerprints, tokens, leaks and archives on small made-up corpora."""

import os
import struct

import numpy as np

from ashgrid.llm import bpe, decontamination, kneser_ney, quality, spot_signatures, web_archives

WORDS = [a + b for a in ("ba", "ko", "ri", "sem", "tu", "lan", "por", "ve") for b in ("nt", "lo", "sa", "mir", "du", "ke")]


def passage(seed: int, n: int) -> list[str]:
    return [WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), n)]


def test_leaks_survive_substitutions(spark):
    item = passage(1, 20)
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    broken = [w if i % 3 else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(passage(2, 30) + item + passage(3, 9))), (2, "... " + " ".join(changed).upper()), (3, " ".join(broken)),
            (4, None), (5, ""), (None, " ".join(item)), (6, " ".join(passage(4, 500)))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "ba"), (9, None)], "item_id long, text string")
    for most in (10_000, 0):
        found = decontamination.benchmark_overlaps(docs, bench, max_broadcast=most).collect()
        assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 7), (1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6]


def test_quality_separates_unseen_documents(spark):
    rows = [(i, " ".join(passage(i, 80)) if i % 4 else " | ".join(w + "$$" for w in passage(i, 80))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(docs, quality.fit(docs, labels)).collect()}
    assert all((got[i] >= quality.ACCEPT) == (i % 4 > 0) for i in range(100, 200))
    assert got[200] == got[201] == 0.5
    assert {r.score for r in quality.scored(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_codec_matches_the_tokenizers_library():
    from tokenizers import Tokenizer

    texts = ["", "The cat's 12 hats!!", "a<|endoftext|>b", "Σας ΟΔΟΣ é́ x", "th" * 2500, "a" * 3000 + "!" * 900, "日本語 😀", "a\x1cb"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        codec, theirs = bpe.codec_from(name=name), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for text in texts:
            ids = theirs.encode(text, add_special_tokens=False).ids
            assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
            assert codec.decode(codec.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_language_model_prefers_what_it_has_seen(spark):
    texts = [(" ".join(passage(i, 30)),) for i in range(60)] + [(None,), ("",)]
    model = kneser_ney.fit(spark.createDataFrame(texts, "text string"), bytes_per_part=3_000)
    vocabulary = sorted({w for t, in texts for w in (t or "").split()})
    one = lambda text: 10 ** model.score([text.encode()])[3][0]
    # One-word texts are some of all texts, so their probabilities stay below one together.
    first = [one(w) for w in vocabulary]
    now, before, _ = model.pairs([b"ba zz"])
    assert now[1] == model.size + 1 and before[0] == model.size
    assert 0 < sum(first) < 1 and one("") > one("zz zz")
    assert model.score([texts[0][0].encode()])[3][0] > model.score([b" ".join(reversed(texts[0][0].encode().split()))])[3][0]


def test_neighbours_wrap_around(spark):
    rows = [(i, i * 7, f"t{i}") for i in range(50)] + [(None, 1, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, key long, text string")
    got = {r.row.text: r.next.text for r in spot_signatures.with_next(docs, lambda d: d, rows_per_range=6).collect()}
    assert got == {f"t{i}": f"t{i - 1}" for i in range(1, 50)} | {"t0": "none", "none": "t49"}


def test_archives_convert_and_read_back(spark):
    body = lambda n, html: b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n%s" % (n, html)
    record = lambda n, html, more=b"": b"http://made.up/a b 192.0.2.1 20200102030405 text/html %s%d\n%s\n" % (more, len(body(n, html)), body(n, html))
    names = b"1 0 made-up\nfields\n"
    old = b"filedesc://a 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(names), names) + record(5, b"same") + record(3, b"same") + record(9, b"")
    names = b"2 0 made-up\nfields\n"
    new = b"filedesc://a 0.0.0.0 20200101000000 text/plain 200 - - 0 a %d\n%s\n" % (len(names), names) + record(1, b"own\n\nlines", b"200 - - 0 a ")
    frame = spark.createDataFrame([(old,), (new,), (None,), (b"",)], "content binary")
    got = {r.number: (r.record_type, r.refers_to_number, r.payload_bytes, r.date) for r in web_archives.converted_records(frame, "X-Number").collect()}
    at = "2020-01-02T03:04:05Z"
    assert got == {5: ("revisit", 3, 4, at), 3: ("response", None, 4, at), 9: ("response", None, 0, at), 1: ("response", None, 10, at)}
