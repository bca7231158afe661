"""Importance draws, Merkle proofs and nearest vectors against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from entlens.llm.importance import draw_like_target, word_run_buckets
from entlens.llm.merkle import fold_proof, proof_digest, prove_rows, row_digest
from entlens.llm.neighbours import fit_router, nearest_vectors, partition_graph

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def runs(text, longest):
    w = words(text)
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def bucket(run, buckets):
    return zlib.crc32(run.encode()) % buckets


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_stay_inside_their_texts(longest):
    texts = ["A b, c", "", "É\x00é 9", "b", "a b c d", " "]
    found, owner, n_words = word_run_buckets([t.encode() for t in texts], longest, 10_000)
    assert n_words.tolist() == [len(words(t)) for t in texts]
    assert Counter(zip(owner.tolist(), found.tolist())) == Counter((i, bucket(r, 10_000)) for i, t in enumerate(texts) for r in runs(t, longest))


def made_up_texts(seed, n):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ä", "ß9", "THE"]
    return [" ".join(rnd.choices(vocabulary[:: rnd.choice([1, 3])], k=rnd.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw(spark, longest):
    buckets = 500
    rows = list(enumerate(made_up_texts(1, 300))) + [(900, None), (901, ""), (902, "x " * 5000), (903, "same " * 30), (904, "same " * 30)]
    target = made_up_texts(2, 20) + [None, "THE w3 " * 50]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("other")).withColumn("score", F.lit("other")).repartition(4)
    got = {r.doc_id: r for r in draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=buckets).collect()}
    s, t = (Counter(bucket(r, buckets) for text in texts for r in runs(text, longest)) for texts in ([x for _, x in rows], target))
    total_s, total_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)]
    order = []
    for i, text in rows:
        weight = sum(gain[bucket(r, buckets)] for r in runs(text, longest))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(runs(text, longest)), weight, score)
        if len(words(text)) >= 20:
            order.append((-score, i))
    rank = {i: k + 1 for k, (_, i) in enumerate(sorted(order)[: len(order) // 10])}
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == rank


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(none, none).collect() == []


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and, for each leaf, the digests left and right of its node on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, leaves = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            leaves.append(sum(below[at : at + 16], []))
        nodes, below = above, leaves
    return nodes[0], paths


def test_proofs_lead_to_the_root(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "B": 256, "ä": 257, "big": 4200}
    sizes |= {f"s{i:02}": 1 for i in range(20)}
    rows = [(k * 7 - 5, group, f"text {k}" if k % 5 else None) for group, n in sizes.items() for k in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1)).withColumn("at", F.lit("x")).repartition(5)
    proved = prove_rows(frame.withColumn("leaf", row_digest("doc_id", "text")), "leaf", "source", "doc_id")
    changed = row_digest("doc_id", F.concat("text", F.lit("!")))
    got = {(r.source, r.doc_id): r for r in proved.select("*", fold_proof("leaf", "proof").alias("same"), fold_proof(changed, "proof").alias("other"), proof_digest("proof").alias("short")).collect()}
    assert len(got) == len(rows) and proved.columns[:6] == [*frame.columns, "leaf"]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([digest(field(i), field(t)) for i, s, t in sorted((r for r in rows if r[1] == g), key=lambda r: r[0])]) for g in groups}
    root, tops = tree([trees[g][0] for g in groups])
    for g, top in zip(groups, tops):
        for k, path in enumerate(trees[g][1]):
            r = got[g, k * 7 - 5]
            assert (r.subroot, r.root, r.same) == (trees[g][0], root, root)
            assert [tuple(p) for p in r.proof] == path + top and r.short == digest(*(x for p in path + top for x in p))
            assert (r.other == root) == (r.text is None)


def test_proofs_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert prove_rows(empty, "leaf", "source", "doc_id").collect() == []
    one = spark.createDataFrame([(1, None, "d")], empty.schema)
    assert [(r.subroot, r.root, r.proof) for r in prove_rows(one, "leaf", "source", "doc_id").collect()] == [("d", "d", [])]
    twice = spark.createDataFrame([(None, "s", "a"), (None, "s", "b"), (1, "s", "a"), (1, "s", "a")], empty.schema)
    rows = prove_rows(twice, "leaf", "source", "doc_id").select("root", fold_proof("leaf", "proof").alias("folded")).collect()
    assert len(rows) == 4 and {r.folded for r in rows} == {digest("a", "b", "a", "a")}


def brute(vectors, queries, k):
    """The k nearest of each query by cosine, ties by id."""
    unit = lambda v: np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))
    usable = [(i, v) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in queries:
        if (q, x) in usable:
            near = sorted((-round(float(unit(v) @ unit(x)), 12), i) for i, v in usable if i != q)
            out[q] = [(i, -s) for s, i in near[:k]]
    return {q: near for q, near in out.items() if near}


def test_small_tables_are_searched_whole(spark):
    rnd = np.random.default_rng(5)
    vectors = [(i, rnd.normal(size=6).round(3).tolist()) for i in range(40)]
    vectors += [(50, vectors[3][1]), (51, vectors[3][1]), (52, [2 * x for x in vectors[3][1]])]
    vectors += [(60, None), (61, []), (62, [0.0] * 6), (63, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (64, [math.nan] * 6), (65, [math.inf] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("part", F.lit("other")).withColumn("id", F.lit("other")).repartition(3)
    queries = [v for v in vectors if v[0] in (3, 5, 50, 60, 62, 64)]
    got = {}
    for r in nearest_vectors(frame, frame.filter("vec_id in (3, 5, 50, 60, 62, 64)"), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute(vectors, queries, 4)
    assert got.keys() == want.keys() and all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in want)
    assert all(abs(s - t) < 1e-12 for q in want for (_, s), (_, t) in zip(got[q], want[q], strict=True))
    nothing = frame.filter("vec_id > 99")
    assert nearest_vectors(nothing, nothing).collect() == [] == nearest_vectors(frame.filter("vec_id = 3"), frame.filter("vec_id = 3")).collect()


def test_recall_over_many_cells(spark):
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(40, 16))
    x = centres[rnd.integers(40, size=4000)] + 0.6 * rnd.normal(size=(4000, 16))
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, frame.filter("vec_id % 20 = 0"), cell_size=150).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit[::20] @ unit.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -2
    best = {(20 * q, int(i)) for q, row in enumerate(near) for i in np.argsort(-row)[:5]}
    assert len(found) == 1000 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 900
    # Clustered vectors need few of the partitions.
    assert fit_router(unit).visits <= 16


def test_parts_of_a_graph_are_balanced_and_follow_its_clusters():
    members = np.arange(400).reshape(8, 50)
    rnd = np.random.default_rng(7)
    near = np.stack([rnd.choice(members[i // 50], 6) for i in range(400)])
    start = np.where(rnd.random(400) < 0.5, np.arange(400) // 50, rnd.integers(8, size=400))
    part = partition_graph(near, start, 8)
    assert np.bincount(part).max() <= 55 and (part[np.repeat(np.arange(400), 6)] == part[near.ravel()]).mean() > 0.9
