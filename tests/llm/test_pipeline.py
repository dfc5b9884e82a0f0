"""Which documents every stage of the corpus pipeline keeps, and odd tables."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourcast.llm.text import table

from . import plain

STAGES = dict(corpus_pipeline.STAGES)
FIRST_COPY, PASSAGE, NOISE, NULL = 800_000, 800_100, 800_200, 800_300


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, data):
    """The generated documents, and some made up for the test: copies, a benchmark passage inside a good text, noise and a null text."""
    docs = table(spark, data, "documents")
    good = docs.join(table(spark, data, "labels").where("quality = 1").select("doc_id"), "doc_id").where("lang = 'en'").orderBy("doc_id").limit(2).collect()
    item = table(spark, data, "benchmark").where("size(split(text, ' ')) >= 12").orderBy("item_id").first()["text"]
    added = [(FIRST_COPY + i, good[0]["text"], "en", "made up") for i in range(5)]
    added += [(PASSAGE, f"{good[1]['text']} {item}", "en", "made up"), (NOISE, "buy now " * 100, "en", "made up"), (NULL, None, None, None)]
    return docs.unionByName(spark.createDataFrame(added, "doc_id long, text string, lang string, source string"), allowMissingColumns=True)


def test_which_documents_stay(spark, data, documents, tmp_path):
    held = {"documents": documents.collect()}
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        held[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in rows} for name, rows in held.items()}

    clean = {r["doc_id"] for r in table(spark, data, "labels").where("quality = 1 and toxic = 0").collect()}
    # Texts under 50 words go, however good they are.
    long_enough = {r["doc_id"] for r in held["documents"] if plain.quality_counts(r["text"])[0] >= 50}
    assert clean & long_enough <= ids["quality"] and not {NOISE, NULL} & ids["quality"]
    assert FIRST_COPY in ids["quality"] and PASSAGE in ids["quality"]

    good = held["quality"]
    groups = plain.components([r["doc_id"] for r in good], [plain.fingerprint(r["text"]) for r in good])
    group_of = {r["doc_id"]: g for r, g in zip(good, groups, strict=True)}
    assert Counter(group_of[d] for d in ids["near_duplicates"]) == Counter(set(groups)) and len(held["near_duplicates"]) == len(set(groups))

    items = [tuple(r) for r in table(spark, data, "benchmark").select("item_id", "text").collect()]
    matches = plain.benchmark_matches([(r["doc_id"], r["text"]) for r in held["near_duplicates"]], items)
    assert ids["decontamination"] == {d for d, _, hits, _ in matches if not hits}
    assert PASSAGE not in ids["decontamination"]

    copies = Counter(r["doc_id"] for r in held["mixing"])
    assert set(copies) <= ids["decontamination"] and max(copies.values()) <= 3
    words = lambda rows: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in rows)
    assert words(held["mixing"]) == pytest.approx(words(held["decontamination"]), rel=0.1)

    shards = defaultdict(list)
    for r in held["sharding"]:
        shards[r["shard"]].append(r["slot"])
    assert Counter(r["doc_id"] for r in held["sharding"]) == copies
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


@pytest.mark.parametrize("name", STAGES)
def test_empty_tables_and_clashing_columns(spark, data, documents, name):
    added = [] if name != "sharding" else ["shard", "slot"]
    none = STAGES[name](spark, documents.limit(0), data)
    assert none.columns == [*documents.columns, *added] and none.count() == 0

    clashing = documents.withColumns({
        c: F.lit(7) for c in ("doc", "quality", "unit", "size", "copies", "copy_no", "fingerprint", "component_id", "n", "h", "hits", "item_ids", "a.b")
    })
    got = STAGES[name](spark, clashing, data)
    assert got.columns == [*clashing.columns, *added]
    assert abs(got.count() - STAGES[name](spark, documents, data).count()) <= (20 if name == "mixing" else 0)
    assert got.where("size != 7 or quality != 7 or `a.b` != 7").count() == 0
