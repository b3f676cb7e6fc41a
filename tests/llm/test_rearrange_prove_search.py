"""Fill-in-the-middle, the Merkle manifest and exact vector search against brute force, odd rows included."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import fill_middle, merkle, top_k


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- fill in the middle ---------------------------------------------------------------------------------

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected_arrangement(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if key is None else key}")
    a, b, keep, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 50:
        return "plain", len(units), None, None, text
    if order % 100 < 80:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_restoration(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "one", " é ü  ", "has <M> inside", "tail \t", "x" * 300_000, "word " * 200_000]
    texts += ["".join(rng.choice(["ab", "ñ", "語", " ", "\n", "  "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i if i % 50 else None, t, "kept") for i, t in enumerate(texts)] + [(7, "twice the same id", "kept"), (7, "twice the same id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rearranged string").repartition(3)
    got = fill_middle.rearrange(docs).withColumn("back", fill_middle.restored("rearranged.text", "rearranged.form")).collect()
    assert len(got) == len(rows)
    forms = set()
    for row in got:
        r = row["rearranged"]
        expected = expected_arrangement(row["doc_id"], row["text"])
        assert (r["form"], r["units"], r["prefix_chars"], r["middle_chars"], r["text"]) == expected
        assert r["sha256"] == sha(r["text"]) and row["back"] == (row["text"] or "")
        source = ((row["text"] or "").encode(), fill_middle.SENTINELS)
        assert b"".join(source[p["buffer"]][p["start"]:p["start"] + p["length"]] for p in r["pieces"]).decode() == r["text"]
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_an_empty_table_rearranges_to_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.rearrange(docs).collect() == []


# --- Merkle manifest ------------------------------------------------------------------------------------

def folded_tree(nodes):
    """The last digest of a list of nodes, and each one's siblings by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            parents.append(sha("".join(run)))
            below.append(sum(members[i:i + 3], []))
        nodes, members = parents, below
    return nodes[0], proofs


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def expected_manifest(rows):
    groups = {}
    for doc, source, text, _ in rows:
        groups.setdefault(source, []).append((doc is not None, doc or 0, leaf(doc, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: folded_tree([x[2] for x in sorted(groups[s])]) for s in order}
    root, tops = folded_tree([trees[s][0] for s in order])
    return root, sorted((x[2], trees[s][0], root, tuple(proof + top)) for s, top in zip(order, tops)
                        for x, proof in zip(sorted(groups[s]), trees[s][1]))


@pytest.mark.parametrize("big", [1, 3, 28, 2300])  # 2300 leaves reach beyond one stretch of neighbours
def test_manifest_equals_a_tree_built_in_memory(spark, big):
    rows = [(i, "big", f"text {i}", "x") for i in range(big)]
    if big > 1:
        rows += [(None, None, None, "x"), (5, None, "a\nb", "x"), (5, None, "a\nb", "x"), (6, "", "é", "x"), (7, "Ünder", "", "x"), (8, "z", "t", "x"), (9, "z", "u", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(3)
    proven = merkle.manifest(docs.withColumn("leaf", merkle.leaf("doc_id", "source", "text")))
    got = proven.select("leaf", "subroot", "root", "proof", merkle.folded("leaf", "proof").alias("folded"), merkle.folded(merkle.leaf("doc_id", "source", F.lit("other")), "proof").alias("changed")).collect()
    root, expected = expected_manifest(rows)
    assert sorted((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in got) == expected
    assert all(r["folded"] == root and r["changed"] != root for r in got)


def test_an_empty_table_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(docs).collect() == []


# --- exact vector search --------------------------------------------------------------------------------

def expected_nearest(rows, k=10):
    usable = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v in usable)
    usable = [(i, np.pad(v, (0, width - len(v)))) for i, v in usable]
    return sorted((i, rank, j, s) for i, q in usable if i % 100 == 0
                  for rank, (s, j) in enumerate(((-s, j) for s, j in sorted((-int(q @ v), j) for j, v in usable if j != i)[:k]), 1))


def search(spark, rows, partitions=4, **options):
    vectors = top_k.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string").repartition(partitions))
    return sorted(tuple(r) for r in top_k.top_k(vectors, vectors.where("id % 100 = 0"), **options).collect())


@pytest.mark.parametrize("shape", ["unit", "long tail", "copies", "tiny"])
def test_search_equals_comparing_all_pairs(spark, shape):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5 if shape == "tiny" else 1500, 12))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if shape == "long tail":
        vectors *= rng.pareto(1.5, size=(len(vectors), 1)) + 0.01
    if shape == "copies":  # a third of all rows are one vector, so that ids decide ties
        vectors[::3] = vectors[0]
        vectors[1::3] = vectors[0] + rng.normal(scale=0.01, size=(500, 12))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 12), (2300, [float("inf")] * 12), (2400, [0.0] * 12), (2500, [0.5, 0.25])]
    assert search(spark, [(*r, "x") for r in rows], block_rows=100) == expected_nearest(rows)


def test_search_without_vectors_or_queries(spark):
    assert search(spark, []) == []
    assert search(spark, [(1, [1.0], "x"), (2, [2.0], "x")]) == []
    assert search(spark, [(100, [1.0], "x")]) == []


def test_search_never_gathers_the_vectors_on_the_driver(spark):
    like = spark.range(20_000).select(F.col("id").alias("vec_id"), F.array(*[F.lit(0.5)] * 16).alias("embedding"))
    vectors = top_k.saved(top_k.quantized(like), "vectors")  # equal vectors: small files, which invite a broadcast
    plan = top_k.top_k(vectors, vectors.where("id % 1000 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
