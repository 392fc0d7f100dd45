"""Ranked search, conversation trie and byte-level BPE against plain Python on small made-up rows."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np

from ashgrid.llm import byte_level_bpe, conversation_trie, ranked_search


def plain_search(docs, items, k):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    terms = lambda text: re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", (text or "").translate(lower))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(ranked_search.term_weight(n_docs, holding[w]) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(terms(text)) & set(c))
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(item, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_search_ranks_as_a_full_scan(spark, odd_docs):
    rng = random.Random(3)
    words = [a + b for a in "bcdfgklm" for b in ("a", "Ei", "ou", "é")]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, 33), k=rng.randint(0, 30)))) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)] + [(None, "ba ba"), (2000, None), (2001, " -- ")]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(25)] + [(98, None), (99, "unheard of")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = [(r.query.item_id, r["rank"], r.doc_id, r.score) for r in ranked_search.search(docs, asked, 7).collect()]
    assert sorted(got, key=str) == plain_search(rows, items, 7)
    assert ranked_search.search(docs.limit(0), asked).count() == ranked_search.search(docs, asked.limit(0)).count() == 0
    assert ranked_search.search(odd_docs, asked).count() == 0


def test_late_words_only_update_open_documents():
    # The rare word lifts three documents beyond anything the common one can give to others.
    postings = {0: (np.array([1, 4, 5]), np.array([90, 80, 70])), 1: (np.arange(8), np.full(8, 5))}
    (query, rows, scores), = ranked_search.best_of_range({7: [0, 1]}, {0: 1000, 1: 2}, postings, np.arange(8), 2)
    assert (query, rows.tolist(), scores.tolist()) == (7, [1, 4], [90_010, 80_010])


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
             digest(c for c in m if len(conversations[c]) == len(n))) for n, m in members.items()}


def test_trie_of_rebuilt_conversations(spark, monkeypatch):
    # Made-up chat turns; short blocks make long conversations and end lists cross them.
    monkeypatch.setattr(conversation_trie, "TURNS_PER_BLOCK", 4)
    monkeypatch.setattr(conversation_trie, "ENDS_PER_BLOCK", 30)
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "", None, "tell me"])) for c in range(95, 230) for t in range(c % 4)]
    rows += [(c, t, "user", f"step {t}") for c in (300, 301, 302) for t in range(30)] + [(303, None, "user", "b"), (303, None, "user", "a"), (303, 0, None, None)]
    rows += [(None, 0, "user", "hi"), (120, 0, "user", "again"), (120, 0, "user", "again")]
    rng.shuffle(rows)
    own = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            own[c].append((t is not None, t or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    head = lambda c: zlib.crc32(str(c).encode()) % 6
    rebuilt = {c: own.get(c - c % 100, [])[:head(c)] + turns[head(c):] for c, turns in own.items()}
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = conversation_trie.turn_hashes(frame)
    assert {tuple(r) for r in conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(turns)).collect()} == plain_trie(rebuilt)
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns, turns.select("conv_id").distinct()).collect()} == plain_trie(own)
    assert conversation_trie.prefix_trie(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0


def test_byte_tokens_match_tiktoken(spark):
    import tiktoken

    ranks = byte_level_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_level_bpe.RANK_FILE))
    theirs = tiktoken.Encoding("test", pat_str=byte_level_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = [None, "", " ", "a  b", " a", "a \n b", "a  \n", "it's  'll  x 　 y", "the" * 300, "a" * 700 + "!" * 300, "日本語 😀" * 20, "x\x1c y \x85 z", "<|endoftext|>"]
    texts += ["".join(rng.choices(" \n\t ab'sé.1", k=rng.randint(0, 40))) for _ in range(500)]
    texts += ["".join(rng.choices("theinorsta", k=600)) for _ in range(4)]
    docs = spark.createDataFrame([(t, i % 3) for i, t in enumerate(texts)], "text string, ids int")
    tokens = byte_level_bpe.encoded(docs, ranks, "tokens")
    got = tokens.select("text", "tokens", byte_level_bpe.decoded(tokens["tokens"], ranks).alias("back")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.tokens == theirs.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert byte_level_bpe.encoded(docs.limit(0), ranks).count() == 0
