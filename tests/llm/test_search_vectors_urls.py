"""Ranked search, whitening and URL rules against SQL and brute force."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from quayside.llm import queries, sql
from quayside.llm.ranked_search import ranked_documents, sharing_graph
from quayside.llm.singular import right_singular
from quayside.llm.url_rules import with_verdicts
from quayside.llm.whitening import whitened


def _table_rows(folder: str, names: list[str], statement: str) -> list[tuple]:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(statement).fetchall()


def _sorted(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    ranked = queries.ranked_benchmark_documents(spark, folder).collect()
    assert _sorted(ranked) == _sorted(_table_rows(folder, ["documents", "benchmark"], sql.RANKED_DOCUMENTS_SQL))
    judged = queries.page_url_verdicts(spark, folder).collect()
    assert _sorted(judged) == _sorted(_table_rows(folder, ["pages"], sql.URL_VERDICTS_SQL))


# ---- ranked search ----------------------------------------------------------------------

def _words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _brute_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    split = [(doc, _words(text)) for doc, text in docs]
    split = [(doc, Counter(words), len(words)) for doc, words in split if words]
    length = sum(n for _, _, n in split)
    out = []
    for item in dict.fromkeys(item for item, _ in items):
        asked = {w for i, text in items if i == item for w in _words(text)}
        scores = []
        for doc, counts, n in split:
            norm = 50 + 50 * n * len(split) // length
            score = sum(math.floor(1000 * math.log((2 * len(split) + 2) / (2 * sum(w in c for _, c, _ in split) + 1)))
                        * (1_000_000_000 * counts[w] // (1000 * counts[w] + 20 * norm)) for w in asked if counts[w])
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_ranking_equals_brute_force(spark):
    docs = [(i, " ".join(f"w{(i * j) % 7}" for j in range(i % 9))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "--- !"), (43, "Ähre w1 Ähre"), (44, "w1,W2;w3"), (45, "w1,W2;w3"), (None, "w1 w2"), (46, "w5 " * 30_000)]
    items = [(1, "w1 w2 w3"), (2, "W1 w2 w3 w4!"), (3, "w3 w2 Ähre"), (4, None), (5, "zzz"), (None, "w5"), (6, "w1 w2"), (6, "w3"), (7, "...")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    for top, block in [(3, 1000), (50, 2)]:
        got = ranked_documents(rows, asked, top, block)
        assert _sorted(got.collect()) == _sorted(_brute_ranking(docs, items, top))
    assert ranked_documents(rows.limit(0), asked).count() == 0
    assert ranked_documents(rows, asked.limit(0)).count() == 0


def test_shared_sums_add_up_to_each_query():
    rng = np.random.default_rng(3)
    asked = [set(rng.choice(60, rng.integers(1, 30), replace=False).tolist()) for _ in range(40)] + [{1, 2, 3}] * 3
    graph = sharing_graph(asked, 60)
    values = rng.integers(0, 1000, 60)
    sums = np.zeros(graph.sums, np.int64)
    np.add.at(sums, graph.set_of[sorted(set().union(*asked))], values[sorted(set().union(*asked))])
    end = graph.sets
    for left, right in graph.joins:
        sums[end:end + len(left)] = sums[left] + sums[right]
        end += len(left)
    assert np.add.reduceat(sums[graph.parts], graph.starts[:-1]).tolist() == [sum(values[list(q)]) for q in asked]
    assert len(graph.parts) + 2 * (graph.sums - graph.sets) < sum(map(len, asked))


# ---- whitening --------------------------------------------------------------------------

@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.zeros((3, 3)), np.eye(1), np.triu(np.ones((9, 9))),
    np.diag(np.arange(-10.0, 11)) + np.diag(np.ones(20), 1),
    np.random.default_rng(5).normal(size=(40, 40)) * np.logspace(0, -9, 40)])
def test_singular_vectors(matrix):
    squares, vectors = right_singular(matrix, len(matrix))
    top = max(np.linalg.norm(matrix, 2), 1e-9)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(matrix, compute_uv=False), rtol=1e-13, atol=1e-13 * top + 1e-15)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() <= 1e-13 * top ** 2 + 1e-25


def _brute_whitening(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-values)
    gaps = len(fit) * x - fit.sum(axis=0)
    return (gaps ** 2).sum(axis=1), (x - fit.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype("float32").tolist()
    vectors += vectors[:30] + [vectors[0]] * 50
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0]]
    rows = spark.createDataFrame([(i, v, "a") for i, v in enumerate(vectors + odd)], "vec_id int, embedding array<float>, x string").repartition(40)
    got = whitened(rows).collect()
    spread, expected, explained = _brute_whitening(vectors)
    assert len(got) == 16 * len(vectors) and {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-9
    table = np.zeros((len(vectors), 16))
    for r in got:
        assert r.deviation == spread[r.vec_id] and math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        table[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((table * expected[:, :16]).sum(axis=0))
    assert np.allclose(table * signs, expected[:, :16], atol=1e-8)


# ---- URL rules --------------------------------------------------------------------------

def test_longest_rule_decides(spark):
    rules = [("example.org", "/", "block"), ("example.org", "/a", "allow"), ("b.example.org", "/a/b/", "block"), ("org", "/a/b/c/d/e/f/g", "allow"),
             ("com", "", "block"), ("com", "", "allow"), (None, "/", "block")]
    urls = ["http://example.org/x", "HTTPS://B.Example.ORG/abc?x=/a/b/", "http://b.example.org/a/b/c", "http://b.example.org/a/b",
            "http://notexample.org/x", "http://example.org", "http://example.org?q", "http://x.org/a/b/c/d/e/f/gh", None, "", "example.org/x",
            "http://a.com#f", "http://example.org:80/x", "a://b://c/d", "http://b.example.org/A", "http://" + "a." * 5000 + "com/" + "b/" * 5000]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")

    def brute(host: str, path: str) -> tuple:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and path.startswith(p) and (host == h or host.endswith("." + h))]
        longest = [(rule, verdict) for size, rule, verdict in fits if size == max(fits)[0]]
        return min(longest, default=(None, "other"))

    for block in (100, 2):
        got = with_verdicts(frame, listed, "other", block).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == [brute(r.host, r.path) for r in got]
    assert [(r.host, r.path) for r in got][:2] == [("example.org", "/x"), ("b.example.org", "/abc")]
    assert [(r.host, r.path) for r in got][8:12] == [("", "")] * 3 + [("a.com", "")]
    assert with_verdicts(frame, listed.limit(0)).where("verdict <> 'allow' or rule is not null").count() == 0
