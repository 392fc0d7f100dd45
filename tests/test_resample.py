"""SMOTE: exact counts, synthetic points on segments to true nearest neighbours, border rows."""

import numpy as np
import pytest

from ashgrid.operators.resample import _Cells, _k_best, border_rows, nearest_neighbours, smote


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(60):
        code = 3 if i < 12 else int(i % 3)
        x = rng.normal(code, 1.0, 4).astype(np.float32)
        rows.append((i + 1, code, [float(v) for v in x]))
    rows.append((100, 3, rows[0][2]))  # a re-exported copy of a minority row
    return spark.createDataFrame(rows, "id long, label_code int, features array<float>")


def test_neighbours_match_brute_force(matrix):
    pdf = matrix.toPandas()
    q = matrix.where("label_code = 3")
    nn = nearest_neighbours(q, q, 3).toPandas()
    mino = pdf[pdf.label_code == 3]
    X = np.stack(mino["features"].map(np.asarray).to_numpy()).astype(float)
    ids = mino["id"].to_numpy()
    for qi, qid in enumerate(ids):
        d = np.sqrt(((X - X[qi]) ** 2).sum(1))
        d[ids == qid] = np.inf
        order = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:3]
        got = nn[nn.query_id == qid].sort_values("rank")["ref_id"].tolist()
        assert got == [ids[j] for j in order]


def test_smote_counts_and_segments(matrix):
    out = smote(matrix, target=40, k=5, seed=1).toPandas()
    assert len(out[(out.label_code == 3)]) == 40
    synth = out[out.synthetic]
    assert len(synth) == 27 and synth["id"].isna().all()
    mino = out[(out.label_code == 3) & ~out.synthetic]
    X = np.stack(mino["features"].map(np.asarray).to_numpy()).astype(float)
    for s in synth["features"].map(np.asarray):
        # Some pair (x, y) of minority rows has s on the segment between them.
        ok = False
        for i in range(len(X)):
            for j in range(len(X)):
                v = X[j] - X[i]
                if not v.any():
                    continue
                u = float(np.dot(s - X[i], v) / np.dot(v, v))
                if -1e-5 <= u <= 1 + 1e-5 and np.allclose(X[i] + u * v, s, atol=1e-4):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = smote(matrix, target=40, k=5, seed=1).toPandas()
    assert sorted(map(tuple, again[again.synthetic]["features"])) == sorted(map(tuple, synth["features"]))


@pytest.mark.parametrize("target", [None, 5, 13])
def test_smote_no_op(matrix, target):
    out = smote(matrix, target=target).toPandas()
    assert not out["synthetic"].any() and len(out) == 61


def test_border_rows_match_brute_force(matrix):
    pdf = matrix.toPandas()
    X = np.stack(pdf["features"].map(np.asarray).to_numpy()).astype(float)
    ids, lab = pdf["id"].to_numpy(), pdf["label_code"].to_numpy()
    expect = set()
    for i in np.where(lab == 3)[0]:
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        d[i] = np.inf
        nn = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:10]
        other = sum(lab[j] != 3 for j in nn)
        if 5 <= other < 10:
            expect.add(int(ids[i]))
    got = {r["id"] for r in border_rows(matrix, 3).collect()}
    assert got == expect


def test_blocked_neighbours_equal_broadcast(matrix):
    q = matrix.where("label_code = 3")
    cols = ["query_id", "rank", "ref_id", "ref_label", "distance"]
    broadcast = nearest_neighbours(q, matrix, 4).toPandas()[cols].sort_values(["query_id", "rank"])
    blocked = nearest_neighbours(q, matrix, 4, max_queries=5, block_rows=7).toPandas()[cols]
    blocked = blocked.sort_values(["query_id", "rank"])
    assert len(blocked) == len(broadcast) == 13 * 4
    assert blocked.reset_index(drop=True).equals(broadcast.reset_index(drop=True))


def test_queries_meet_only_boxes_that_can_hold_their_nearest():
    x = np.random.default_rng(3).normal(size=(4000, 3)) * [9, 5, 0.1]
    x[:300] = x[0]  # copies that no cut can part
    cells, ids = _Cells(x[::4], 64), np.arange(len(x))
    home, reached = cells.home(x), []
    for i in range(0, len(x), 40):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        nearest = np.lexsort((ids, d))[:10]
        boxes = cells.within(x[i], d[nearest[-1]])
        assert home[i] in boxes and set(home[nearest]) <= set(boxes)
        there = np.flatnonzero(np.isin(home, boxes))
        got = _k_best(ids[i:i + 1], x[i:i + 1], there, x[there], there, 10, True, d[nearest[-1:]])
        assert got["ref_id"].tolist() == nearest.tolist() and np.array_equal(got["distance"], d[nearest])
        reached.append(len(boxes))
    assert np.mean(reached) < 8
