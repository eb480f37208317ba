"""Merkle proofs, packing in order and whitening against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import ordered_packing
from strata.llm.manifest import folded, merkle_manifest, proof_text, row_digest
from strata.llm.ordered_packing import cheapest_cuts, pack_in_order
from strata.llm.whitening import leading_eigenpairs, whitened


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(hashes):
    """All levels of a tree, from the leaves to the root."""
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, k):
    found = ""
    for level in levels[:-1]:
        run = level[k // 8 * 8 : k // 8 * 8 + 8]
        found += "".join(run[: k % 8] + run[k % 8 + 1 :])
        k //= 8
    return found


@pytest.mark.parametrize("sizes", [[1], [9], [600, 1, 8, 65], [2] * 10])
def test_manifest_matches_a_tree_built_in_memory(spark, sizes):
    rows = [(n * 7919 % 100_003, None if g == 1 else f"g{g}", sha(str(n), str(g))) for g, size in enumerate(sizes) for n in range(g * 1000, g * 1000 + size)]
    found = merkle_manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string"))
    found = found.withColumn("proof", proof_text(F.col("path"))).withColumn("again", folded(F.col("leaf"), F.col("path")))
    found = {r["doc_id"]: r for r in found.collect()}
    groups = {}
    for doc_id, group, leaf in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(group, []).append((doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, g))
    trees = {g: levels_of([leaf for _, leaf in groups[g]]) for g in order}
    top = levels_of([trees[g][-1][0] for g in order])
    assert len(found) == len(rows)
    for place, group in enumerate(order):
        for k, (doc_id, _) in enumerate(groups[group]):
            row = found[doc_id]
            assert (row["subroot"], row["root"]) == (trees[group][-1][0], top[-1][0])
            assert row["proof"] == siblings(trees[group], k) + siblings(top, place)
            assert row["again"] == row["root"]


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, lang string, leaf string, root_of string"
    rows = [(None, None, "a", "x"), (1, "", "b", None), (1, "", "b", None), (1, "", "a", None)]
    found = merkle_manifest(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["lang"] is None, r["leaf"], r["root_of"] or "") for r in found) == [(False, "a", ""), (False, "b", ""), (False, "b", ""), (True, "a", "x")]
    assert {r["subroot"] for r in found} == {"a", sha("a", "b", "b")} and {r["root"] for r in found} == {sha("a", sha("a", "b", "b"))}
    assert merkle_manifest(spark.createDataFrame([], schema)).count() == 0
    texts = spark.createDataFrame([(12, "é", None)], "n long, t string, u string")
    assert texts.select(row_digest([F.col("n"), F.col("t"), F.col("u")])).first()[0] == sha("2:12", "2:é", "-")


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_cuts_cost_no_more_than_the_best_of_all():
    rng = random.Random(4)
    for _ in range(60):
        places = np.array([0, *np.cumsum([rng.randint(1, 9) for _ in range(rng.randint(1, 25))])])
        prices = np.array([rng.choice([0, 1, 5]) for _ in places])
        best = [0.0]
        for end in range(1, len(places)):
            within = [s for s in range(end) if places[end] - places[s] <= 16]
            best.append(min(best[s] + padding(int(places[end] - places[s]), 16) for s in within) + prices[end] + 2)
        cuts = cheapest_cuts(places, prices, 16, 2, False)
        price = dict(zip(places.tolist(), prices.tolist()))
        assert cuts[-1] == places[-1]
        assert sum(padding(b - a, 16) + price[b] + 2 for a, b in zip([0, *cuts], cuts)) == best[-1]
        some = cheapest_cuts(places, prices, 16, 2, True)
        assert places[-1] - some[-1] < 16


@pytest.mark.parametrize("stretch", [300, 1 << 20])
def test_packing_in_order_keeps_every_id(spark, stretch):
    rng = random.Random(8)
    texts = [None, "", "One. Two! Three?", "x" * 3000, "no end " * 500] + [" ".join(rng.choices(["Ab.", "cde", "f,", "ghi?"], k=rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(k // 2, t, "here", 1) for k, t in enumerate(texts)], "doc_id long, text string, part string, start int").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_in_order(docs, path, capacity=128, stretch=stretch).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]]
    # Sequences in order, and pieces in order within each, give the documents back.
    rows.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    assert [i for r in rows for i in np.frombuffer(r["ids"], "<u4").tolist()] == expected
    lengths = {}
    for r in rows:
        assert r["offset"] == lengths.get(r["sequence_id"], 0) and r["length"] == len(r["ids"]) // 4
        lengths[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(lengths.values()) <= 128
    assert sum(padding(n, 128) for n in lengths.values()) < 0.06 * len(expected)
    starts = {}
    for r in rows:
        at = starts.get(r["doc_id"], 0)
        assert r["start"] in (at, 0)
        starts[r["doc_id"]] = r["start"] + r["length"]
    assert pack_in_order(docs.limit(0), path).count() == 0


def test_sequences_of_merged_partitions_stay_apart(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "'some words.' AS text").repartition(4).coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_in_order(docs, path).coalesce(1).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert ordered_packing.ends_sentence(path).any()


def test_eigenpairs_with_close_equal_and_zero_values():
    rng = np.random.default_rng(2)
    for values in ([5, 4, 3, 2, 1], [3, 3, 3, 1, 0], [1] * 6, [1, 1 - 1e-9, 1 - 2e-9, 0.5], [7], [0, 0], [1e6, 1e-3, 1e-4]):
        q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        matrix = q @ np.diag(np.array(values, float)) @ q.T
        found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 4)
        expected = [v for v in values if v > 0][:4]
        assert np.allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values))
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
        assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-9 * max(1, max(values)))


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((200, 6)) * [5, 3, 2, 1, 1, 0.5]
    data = [(k, [float(c) for c in r], 0) for k, r in enumerate([*rows, *rows[:50]])]
    odd = [(900, None, 0), (901, [1.0, None, 0.0], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0), (904, [], 0), (905, [1.0, 2.0], 0), (906, [3.0, 1.0], 0)]
    schema = "vec_id long, embedding array<double>, n int"
    found = {r["vec_id"]: r for r in whitened(spark.createDataFrame(data + odd, schema), components=4, shift=1000).collect()}
    assert set(found) == {*range(250), 905, 906}
    x = np.floor(64 * rows).astype(int) + 1000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[k]["whitened"] for k in range(200)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum())
    assert [found[k]["deviation"] for k in range(200)] == ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == 200 and found[220]["whitened"] == found[20]["whitened"]
    # Two vectors of another length span one dimension.
    assert found[905]["n"] == 2 and np.allclose(np.abs(found[905]["whitened"]), [1.0])
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame(data[:1], schema)).first()["whitened"] == []
