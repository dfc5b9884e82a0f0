"""Exact dedup, ranked search, whitening and line runs on small tables, against plain versions."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import search
from hourcast.llm.buckets import joined_in_place
from hourcast.llm.exactdedup import DigestIndex, dedup_exact
from hourcast.llm.linededup import LineRuns, hash_lines
from hourcast.llm.mixing import mix_sources
from hourcast.llm.search import rank_documents
from hourcast.llm.simhash import drop_near_duplicates
from hourcast.llm.text import row_id
from hourcast.llm.whitening import fit_whitening, on_grid, spectrum, whiten

from . import plain

# Texts made up for the tests: copies that differ in white space, nulls, empty and long texts, repeated ids.
LONG = "very long " * 30_000
TEXTS = [
    (5, "one two"), (4, "onetwo"), (3, "one\n two"), (2, "one  two"), (6, "One two"), (7, None), (8, ""), (9, " \t"), (9, " \t"),
    (None, "one two\n\n\n"), (10, "é a"), (11, "éa"), (12, LONG), (13, LONG), (None, "only once"), (14, "copy"), (14, "copy"),
]


@pytest.mark.parametrize("batches", [1, 3, 20])
def test_exact_duplicates(spark, make_docs, folder, batches):
    got = dedup_exact(make_docs(TEXTS), folder, batches=batches).collect()
    want = Counter(plain.exact_duplicates(TEXTS))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"]).hex()) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert len(kept) == len({bytes(r["digest"]) for r in kept}) == len({w[3] for w in want})


def test_new_documents_are_held_against_the_index(spark, make_docs, folder):
    dedup_exact(make_docs([(1, "first"), (2, "second")]), folder)
    # A run that stopped after it had added its digests.
    index = DigestIndex(spark, folder)
    index.start("stopped")
    index.table.append(spark.createDataFrame([(bytes.fromhex(plain.sha256("third")), 9, 0, "stopped")], index.table.read().schema))
    got = dedup_exact(make_docs([(3, "sec  ond"), (4, "third"), (5, "third")]), folder)
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in got.collect()} == {(3, 2, False), (4, 4, True), (5, 4, False)}
    assert json.loads(spark.read.text(f"{folder}/unfinished.json").first()[0]) == ["stopped"]
    assert dedup_exact(make_docs([]), folder).count() == 0


def test_runs_are_merged_where_they_lie(spark, make_docs, folder):
    runs = LineRuns(spark, folder, fanout=3)
    for i in range(4):
        runs.add(hash_lines(make_docs([(i, f"a line that all share\nline number {i} of many")])))
    assert [len(level) for level in runs.levels] == [1, 1]
    with joined_in_place(spark, runs.buckets):
        new = runs.unseen(hash_lines(make_docs([(9, "a line that all share\nan unseen line")])))
        plan = new._jdf.queryExecution().executedPlan().toString()
        # Only the new lines are shuffled and sorted.
        assert plan.count("Exchange ") == plan.count("Sort [") == 1 and plan.count("Bucketed: true") == 2
        assert new.count() == 1


def test_search_finds_the_best_documents(spark, make_docs, folder, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 4)
    draws = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "été", "Über-Maß"]
    text = lambda n: " ".join(draws.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(draws.randint(1, 60))) for i in range(3000)]
    docs += [(5000 + i, "W1, w2; w3 rare") for i in range(2000)] + [(None, "rare rare"), (1, None), (2, ""), (3, " .,"), (4, text(50_000))]
    items = [(i, text(12)) for i in range(6)] + [(6, "rare w3"), (7, None), (8, "nowhere"), (None, "w1 É"), (1, "another text w9"), (6, "rare w3")]
    got = [tuple(r) for r in rank_documents(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"), folder).collect()]
    assert Counter(got) == Counter(plain.ranked_documents(docs, set(items)))


def test_search_of_empty_tables(spark, make_docs, folder):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(make_docs([]), items, f"{folder}/a").count() == 0
    assert rank_documents(make_docs([(1, "a")]), items.limit(0), f"{folder}/b").count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_spectrum_against_a_plain_solver(size):
    draws = np.random.default_rng(size)
    x = draws.standard_normal((3 * size, size)) * np.geomspace(1, 1e-2, size)
    for a in (x.T @ x, np.eye(size), np.diag(np.repeat([3.0, 1.0], size)[:size]), np.zeros((size, size))):
        values, vectors = spectrum(a)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-12 * (1 + np.linalg.norm(a)))
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * (1 + np.linalg.norm(a)))


def test_whitening(spark, folder):
    draws = np.random.default_rng(1)
    vectors = (draws.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.3, 0]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(200)]
    rows += [(1, None), (2, []), (3, [1.0] * 5), (4, [float("nan")] + [0.0] * 5), (5, [float("inf")] + [0.0] * 5), (6, [None] + [0.0] * 5)]
    grid = on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = fit_whitening(grid, folder, most=4)
    got = whiten(grid, model).toPandas()
    assert len(got) == 500
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.stack(got.sort_values("vec_id")["whitened"])[:300]
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert got.sort_values("vec_id")["deviation"].tolist()[:300] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert len(fit_whitening(grid, f"{folder}/all").values) == 5  # the last entry never varies


def test_whitening_of_few_vectors(spark, folder):
    frame = lambda rows: on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert fit_whitening(frame([]), f"{folder}/none") is None
    one = frame([(1, [1e30, 2.0]), (None, [1e30, 2.0])])
    model = fit_whitening(one, f"{folder}/one")
    assert [(r["deviation"], r["whitened"]) for r in whiten(one, model).collect()] == [(0, []), (0, [])]


def test_rows_with_the_same_values_in_other_columns_are_told_apart(spark, folder):
    # Three texts without words have one fingerprint each only if their rows are told apart.
    docs = spark.createDataFrame(
        [(None, "a b c", "x", None), (None, "a b c", None, "x"), (None, "d e f", "x", None), (None, "d e f", None, "x")],
        "doc_id long, text string, lang string, source string",
    )
    assert docs.select(row_id(docs)).distinct().count() == 4
    assert drop_near_duplicates(docs, f"{folder}/a").count() == 2
    units = docs.select(row_id(docs).alias("unit"), "source", F.lit(3).alias("size"))
    assert mix_sources(units, f"{folder}/b").count() == 4
