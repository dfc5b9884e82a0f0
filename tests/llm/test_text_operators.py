"""Text operators on small tables, against plain versions of the same rules."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.llm.decontaminate import drop_contaminated, find_matches
from hourcast.llm.linededup import LineRuns, dedup_lines, hash_lines
from hourcast.llm.quality import judge_quality, text_features
from hourcast.llm.simhash import build_tree, drop_near_duplicates, fingerprint, link_side, near_duplicates, route

from . import plain

# Texts made up for the tests: nulls, empty and long texts, repeated rows and ids, odd white space.
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ODD = [
    (1, "The same first line here\nanother line of text\nshort"),
    (2, "  THE SAME FIRST LINE HERE \t\nÉcole du même texte\nshort"),
    (2, "  THE SAME FIRST LINE HERE \t\nÉcole du même texte\nshort"),
    (3, "école du même texte\nÉcole du même texte\n\n\nanother line of text"),
    (4, None),
    (5, ""),
    (6, " \n\t\n "),
    (7, LONG),
    (8, LONG + " more"),
    (None, "The same first line here\nonly in a document without id"),
    (None, "only in a document without id"),
]


def rows(df, *columns):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_lines_of_earlier_documents_go(spark, make_docs, folder, batches):
    kept = dedup_lines(make_docs(ODD), folder, batches=batches)
    got = rows(kept.withColumn("text", F.coalesce("text", F.lit(""))), "doc_id", "n_lines", "n_dropped", "text")
    assert got == Counter(plain.deduplicated_lines(ODD))


def test_line_runs_go_on_in_a_later_session_and_are_merged(spark, make_docs, folder):
    for i in range(7):
        lines = hash_lines(make_docs([(i, f"a line that all share\nline number {i} of many")]))
        removed = LineRuns(spark, folder, fanout=3).add(lines)
        assert removed.count() == (i > 0)
    runs = LineRuns(spark, folder, fanout=3)
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sum(runs.read(r).count() for level in runs.levels for r in level) == 8


def test_empty_tables(spark, make_docs, folder):
    none = make_docs([])
    assert dedup_lines(none, f"{folder}/a").count() == 0
    assert find_matches(none, spark.createDataFrame([(1, "some text")], "item_id long, text string"), f"{folder}/b").count() == 0
    assert near_duplicates(none, f"{folder}/c").count() == 0
    assert judge_quality(none, none.select("doc_id")).count() == 0


def test_benchmark_windows_are_found(spark, make_docs, folder):
    item = "One two three, four five six seven eight nine ten eleven É twelve"
    items = [(1, item), (2, "short item"), (3, None), (4, " .,"), (5, "the the the the the the the the the the the"), (6, item)]
    docs = [
        (1, f"Before it. {item.upper()} after it."),
        (2, "one two three four five six seven eight nine TEN, and no more"),
        (3, "one two three four five six seven eight nine and no more"),
        (4, "a SHORT-item and short, item"),
        (5, "the " * 25),
        (6, None),
        (7, ""),
        (7, "short item"),
        (None, "short item"),
        (8, "...short item"),
        (9, "one two three four six five seven eight nine ten eleven"),
        (10, LONG + " short item"),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_matches(make_docs(docs), table, f"{folder}/a")
    found = found.select("doc_id", "n_words", F.array_sort("hits"), F.array_sort("item_ids"))
    want = Counter((d, n, tuple(hit), tuple(ids)) for d, n, hit, ids in plain.benchmark_matches(docs, items))
    assert rows(found, "*") == want
    left = drop_contaminated(make_docs(docs), table, f"{folder}/b")
    assert Counter(r[0] for r in left.select("doc_id").collect()) == Counter([3, 6, 7, 9])


def test_benchmark_rows_may_repeat_and_lack_ids(spark, make_docs, folder):
    texts = [" ".join(f"{name}{i}" for i in range(12)) for name in ("red", "blue", "green", "grey")]
    items = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, "short item"), (3, "short item")]
    docs = [(i, f"before {text} after") for i, text in enumerate(texts)] + [(4, "a short item"), (5, "none of them")]
    docs.append((6, texts[3].replace("grey5", "grey6 grey5")))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in find_matches(make_docs(docs), table, f"{folder}/a").collect()}
    assert {d: set(r["item_ids"]) for d, r in found.items()} == {0: {1}, 1: {2}, 2: {2}, 3: {None}, 4: {None, 3}, 5: set(), 6: set()}
    assert [len(found[d]["hits"]) for d in range(6)] == [12, 12, 12, 12, 2, 0]
    assert found[6]["near_item_ids"] == [None]
    left = drop_contaminated(make_docs(docs), table, f"{folder}/b")
    assert sorted(r["doc_id"] for r in left.collect()) == [5, 6]


def test_near_matches_are_reported_apart(spark, make_docs, folder):
    item = "common common common rareone common common common raretwo common common"
    docs = make_docs([(1, "common " * 50), (2, "common rareone common common common common raretwo common"), (3, "rareone")])
    found = find_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string"), folder)
    assert {r["doc_id"]: (r["item_ids"], r["near_item_ids"]) for r in found.collect()} == {1: ([], []), 2: ([], [7]), 3: ([], [])}


def test_near_copies_with_a_replaced_word_are_reported(spark, make_docs, folder):
    items = spark.createDataFrame([(1, "seven grey owls sat quietly on the old barn"), (2, "unseen owls"), (3, "missing")], "item_id long, text string")
    docs = make_docs([(1, "then seven grey owls sat silently on the old barn"), (2, "owls everywhere")])
    found = {r["doc_id"]: (r["hits"], r["item_ids"], r["near_item_ids"]) for r in find_matches(docs, items, folder).collect()}
    assert found == {1: ([], [], [1]), 2: ([], [], [])}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab É\n\t#*|<\x1f\xa0", max_size=60))
def test_quality_counts(text):
    assert text_features(text.encode(), None)[:5] == plain.quality_counts(text)


def test_quality_keeps_clean_texts_and_rejects_noise(spark, make_docs):
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("aeilnorst"), 6)) for _ in range(300)]
    clean = [(i, " ".join(rng.choice(vocabulary, 120))) for i in range(80)]
    # Made-up noise: the same words with symbols attached.
    noise = [(100 + i, " ".join(w + rng.choice(["###", "%%%", "$$$"]) for w in rng.choice(vocabulary, 120))) for i in range(20)]
    odd = [(200, None), (201, ""), (202, "too short"), (203, "again and again " * 40)]
    docs = make_docs(clean + noise + odd).withColumn("quality", F.lit("a column of the same name"))
    trusted = spark.range(0, 40).toDF("doc_id")
    verdict = {r["doc_id"]: r["quality"] for r in judge_quality(docs, trusted).collect()}
    assert all(verdict[d]["kept"] for d, _ in clean)
    assert not any(verdict[d]["kept"] for d, _ in noise)
    assert all(verdict[d]["base_failed"] and not verdict[d]["kept"] for d, _ in odd)


def test_quality_judges_texts_of_rare_and_unknown_languages(spark, make_docs):
    rng = np.random.default_rng(6)
    vocabulary = ["".join(rng.choice(list("aeilnorst"), 6)) for _ in range(60)]
    words = lambda: rng.choice(vocabulary, 120)
    # Made-up noise: the same words with symbols attached.
    noisy = lambda: " ".join(w + rng.choice(["###", "%%%", "$$$"]) for w in words())
    docs = make_docs([(i, " ".join(words())) for i in range(60)])
    for start, lang in ((100, None), (200, "xx")):
        docs = docs.union(make_docs([(start + i, " ".join(words()) if i < 10 else noisy()) for i in range(20)], lang))
    # With 30 trusted texts English has a model of its own; with 10 no language has.
    for n in (30, 10):
        verdict = {r["doc_id"]: r["quality"] for r in judge_quality(docs, spark.range(n).toDF("doc_id")).collect()}
        assert all(q["score"] is not None for q in verdict.values())
        assert {d for d, q in verdict.items() if not q["kept"]} == {s + i for s in (100, 200) for i in range(10, 20)}


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="aB É\n\t", max_size=60))
def test_fingerprint(text):
    assert fingerprint(text.encode(), 3) % 2**64 == plain.fingerprint(text)


def test_near_duplicate_groups(spark, make_docs, folder):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(5000)]
    docs = list(ODD)
    for g in range(40):
        base = list(rng.choice(words, 300))
        for copy in range(g % 4):
            docs.append((100 + 10 * g + copy, " ".join([*base, *(["x"] * copy)])))
    found = near_duplicates(make_docs(docs), f"{folder}/a")
    prints = [plain.fingerprint(t) for _, t in docs]
    want = Counter(zip([d for d, _ in docs], prints, plain.components([d for d, _ in docs], prints), strict=True))
    got = Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found.collect())
    assert got == want
    kept = drop_near_duplicates(make_docs(docs), f"{folder}/b")
    groups = found.select("group", "component_id").distinct().collect()
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(r["component_id"] for r in groups)


@pytest.mark.parametrize("leaves", [1, 8, 64])
def test_trees_meet_every_close_pair(leaves):
    rng = np.random.default_rng(leaves)
    values = rng.integers(0, 2**32, 3000, dtype=np.uint64).astype(np.uint32)
    values = np.concatenate([values, values[:1500] ^ (np.uint32(1) << rng.integers(0, 32, 1500).astype(np.uint32))])
    index, leaf, home = route(build_tree(values[:1000], leaves), values, reach=1)
    assert sorted(index[home]) == list(range(len(values)))
    visits = set(zip(index.tolist(), leaf.tolist(), strict=True))
    lives = dict(zip(index[home].tolist(), leaf[home].tolist(), strict=True))
    assert all((a, lives[a + 3000]) in visits or (a + 3000, lives[a]) in visits for a in range(1500))


def test_links_connect_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6))]))
    links = link_side(values, values, 3)
    parent = {int(v): int(v) for v in values.view(np.int64)}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links.itertuples(index=False):
        parent[root(int(a))] = root(int(b))
    groups = plain.components(list(range(len(values))), [int(v) for v in values])
    ours = [root(int(v)) for v in values.view(np.int64)]
    assert len(set(zip(groups, ours, strict=True))) == len(set(groups)) == len(set(ours))
    assert len(links) <= 2 * len(values)


def test_tokenizer_folder_is_named():
    assert os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
