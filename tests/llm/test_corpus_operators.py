"""Mixing, sharding, token files, secrets, archives and url filters on small tables."""

import base64
import gzip
import hashlib
import os
import random
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from hourcast.llm.hosts import Rule, judge_urls
from hourcast.llm.mixing import mix_sources, round_pairwise, source_targets, take_copies
from hourcast.llm.secrets import find_secrets, randomness
from hourcast.llm.sharding import interleave
from hourcast.llm.text import count_words, row_id
from hourcast.llm.tokens import PartEncoder, add_starts, read_tokens, write_tokens
from hourcast.llm.warc import archive_files, find_captures, index_captures, read_records, write_archives

from . import plain

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_targets_share_everything_and_respect_the_limit():
    sizes = {"b": 100, "a": 10, None: 1000, "c": 0}
    targets = source_targets(sizes, (1, 2, 3), 3)
    assert sum(targets.values()) == pytest.approx(1110)
    assert targets["a"] == 30 and targets["b"] == 300 and targets["c"] == 0
    assert source_targets({"a": 0}, (1, 2, 3), 3) == {"a": 0}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 5000), min_size=1, max_size=60), st.floats(0.01, 0.99), st.integers(0, 2**32 - 1))
def test_trades_keep_the_expected_words(sizes, rate, seed):
    size, p = np.array(sizes, float), np.full(len(sizes), rate)
    held = round_pairwise(p, size, np.random.default_rng(seed).random(len(sizes)))
    assert float((size * p).sum()) == pytest.approx(rate * size.sum())
    assert all(x in (0, 1) for i, x in enumerate(p) if i != held)


def test_trades_keep_each_probability():
    draws = np.random.default_rng(3)
    taken = np.zeros(5)
    for _ in range(4000):
        p = np.full(5, 0.3)
        held = round_pairwise(p, np.array([9.0, 7, 5, 3, 1]), draws.random(5))
        if held >= 0:
            p[held] = draws.random() < p[held]
        taken += p
    assert np.abs(taken / 4000 - 0.3).max() < 0.04


def test_mixture_comes_near_its_targets(spark, make_docs, folder):
    draws = random.Random(1)
    rows = [(i, "w " * draws.choice([0, 1, 20, 400]), draws.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = make_docs([*rows, (7, "the same row", "b"), (7, "the same row", "b"), (None, None, None)])
    units = docs.withColumns({"unit": row_id(docs), "size": count_words(F.col("text"))})
    copies = mix_sources(units, f"{folder}/a", group_rows=100)
    mixed = take_copies(docs, copies)
    assert mixed.columns == docs.columns
    words = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(count_words(F.col("text")))).collect()}
    for r in copies.select("source", "target").distinct().collect():
        assert abs(words[r["source"]] - r["target"]) <= 200  # half of the largest document
    assert mixed.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 6
    again = mix_sources(units.repartition(5), f"{folder}/b", group_rows=100)
    assert again.exceptAll(copies).count() == 0
    assert mix_sources(units.limit(0), f"{folder}/c").count() == 0


def test_shards_hold_the_same_mixture(spark, make_docs):
    sources = ["a"] * 900 + ["b"] * 301 + [None] * 77 + ["c"] * 3
    docs = make_docs([(i % 1000, None if i % 50 == 0 else f"text {i % 1000}", s) for i, s in enumerate(sources)])
    docs = docs.withColumn("shard", F.lit("a column of the same name"))
    got = interleave(docs, shards=8, bucket_rows=100).collect()
    assert len(got) == len(sources)
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(8)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(sources).items():
        in_shard = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(in_shard[k] - n / 8) <= 2 for k in range(8))
    assert interleave(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\tst'é.,!9\x85\xa0²ªº×漢"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_parts_give_the_ids_of_whole_texts(text):
    encoder = _encoder()
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole


def _encoder(cache=[]):
    if not cache:
        cache.append(PartEncoder(Path(TOKENIZER).read_text(encoding="utf-8")))
    return cache[0]


@pytest.mark.parametrize("dictionary", [False, True])
def test_token_files_hold_every_text_in_order(spark, make_docs, folder, dictionary):
    docs = [(9, "Last text."), (1, None), (2, ""), (3, "one <|endoftext|> two"), (3, "The third"), (5, "long text " * 20_000), (None, "no id")]
    write_tokens(make_docs(docs).repartition(3), folder, TOKENIZER, dictionary=dictionary)
    got = add_starts(read_tokens(spark, folder), folder).orderBy("start").collect()
    tokenizer, start = _encoder().tokenizer, 0
    texts = Counter()
    for r in got:
        assert r["start"] == start and r["n_tokens"] == len(r["tokens"]) and r["tokens"][-1] == 0
        start += r["n_tokens"]
        texts[r["doc_id"], tuple(r["tokens"][:-1])] += 1
    assert texts == Counter((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t in docs)
    ids = [r["doc_id"] for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_token_files_are_encoded_as_asked(spark, make_docs, folder):
    import pyarrow.parquet as pq

    write_tokens(make_docs([(i, f"text number {i}") for i in range(50)]), folder, TOKENIZER)
    file = next(Path(f"{folder}/tokens").glob("*.parquet"))
    column = pq.ParquetFile(file).metadata.row_group(0).column(2)
    assert "DELTA_BINARY_PACKED" in column.encodings and column.has_offset_index


def test_secrets(spark, make_docs, folder):
    draws = random.Random(4)
    random_token = lambda alphabet, n: "".join(draws.choice(alphabet) for _ in range(n))
    # All credentials here are made up for the test.
    texts = [
        'é password = "abcdef" and Token:xyz then API_KEY=0123456789abcdef0123456789abcdef',
        "AKIA" + "A1" * 8 + " AKIASHORT " + "0123456789abcdef" * 2,
        "token=token:abcdefg ſecret=notasecret",
        None,
        "",
        *[f"the value {random_token(string.ascii_letters + string.digits, 40)} is here" for _ in range(30)],
        *[f"see section-{i}-of-chapter-{i}-in-the-long-book for more" for i in range(200)],
    ]
    got = {r["doc_id"]: r["spans"] for r in find_secrets(make_docs(list(enumerate(texts))), folder).collect()}
    for i, text in enumerate(texts):
        known = [(s["start"], s["kind"], s["end"]) for s in got[i] if s["kind"] != "random"]
        assert known == [(start, kind, end) for start, _, kind, end in plain.known_secrets(text)]
    flagged = [i for i in got if any(s["kind"] == "random" for s in got[i])]
    assert sum(5 <= i < 35 for i in flagged) >= 28
    assert not [i for i in flagged if i >= 35]


def test_short_and_letters_only_secrets(spark, make_docs, folder):
    draws = random.Random(7)
    # All credentials here are made up for the test.
    texts = [f"use {''.join(draws.choices(string.ascii_letters + string.digits, k=16))} here" for _ in range(30)]
    texts += [f"use {''.join(draws.choices(string.ascii_letters, k=24))} here" for _ in range(30)]
    texts += ["their responsibilities are the internationalisations of it"] * 200
    got = {r["doc_id"]: r["spans"] for r in find_secrets(make_docs(list(enumerate(texts))), folder).collect()}
    flagged = [i for i in got if got[i]]
    assert sum(i < 30 for i in flagged) >= 27
    assert sum(30 <= i < 60 for i in flagged) >= 27
    assert not [i for i in flagged if i >= 60]


def test_random_tokens_pass_the_tests():
    draws = random.Random(9)
    for alphabet in (string.digits + "abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"):
        passed = sum(randomness("".join(draws.choice(alphabet) for _ in range(40))) > 0.01 for _ in range(500))
        assert passed > 470
    assert randomness("internationalisation2024conference") < 0.05


def test_archives_round_trip(spark, folder):
    pages = [
        (5, "http://www.Example.com/a", "same"),
        (3, "http://b.example.com/b?x#y", "same"),
        (4, None, None),
        (6, "http://b.example.com/b?x#y", ""),
        (7, "no scheme", "é\r\n\r\nWARC/1.1\r\n"),
        (8, "http://x.org/long", "<p>" * 200_000),
        (None, "http://x.org/\r\nnull", "same"),
    ]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=300)
    index_captures(spark, folder)
    urls = spark.createDataFrame([(u,) for _, u, _ in pages], "url string")
    got = {r["page_id"]: r for r in read_records(find_captures(urls, folder), folder).collect()}
    assert set(got) == {p for p, _, _ in pages}
    assert {p: r["refers_to"] for p, r in got.items()} == {5: 3, 3: None, 4: None, 6: 4, 7: None, 8: None, None: 3}
    for page, _, html in pages:
        assert got[page]["payload_bytes"] == len((html or "").encode())
        if got[page]["record_type"] == "response":
            assert bytes(got[page]["payload"]) == (html or "").encode()
    whole = b"".join(gzip.decompress(bytes(r["content"])) for r in archive_files(spark, folder).collect())
    assert whole.count(b"WARC-Type: ") == len(pages)
    one = find_captures(urls.where("url like '%Example%'"), folder).collect()
    assert [(r["key"], r["page_id"]) for r in one] == [("com,example,www)/a", 5)]


def test_archives_follow_the_standard(spark, folder):
    pages = [(i, f"http://x.org/{i} é", "same" if i % 3 == 0 else f"<p>{i}é</p>") for i in range(20)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(frame.coalesce(1), folder, file_bytes=1000, date="2024-01-31T00:00:00Z")
    files = [bytes(r["content"]) for r in archive_files(spark, folder).collect()]
    assert len(files) > 3 and max(map(len, files)) < 1600
    data, seen = b"".join(gzip.decompress(f) for f in files), []
    while data:
        # Version line, named fields, empty line, block of Content-Length bytes, two line ends.
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(re.fullmatch(r"([!#-'*+.^-z|~0-9A-Z-]+): ?(.*)", line).groups() for line in lines)
        size = int(fields["Content-Length"])
        block, data = rest[:size], rest[size + 4 :]
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "WARC-Target-URI"} <= fields.keys()
        assert fields["WARC-Date"] == "2024-01-31T00:00:00Z" and " " not in fields["WARC-Target-URI"]
        assert fields["Content-Type"].startswith("application/http")
        http, _, payload = block.partition(b"\r\n\r\n")
        assert http.startswith(b"HTTP/1.1 200 OK\r\n")
        page = int(fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">"))
        seen.append(page)
        html = pages[page][2].encode()
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode()
        if fields["WARC-Type"] == "revisit":
            assert page % 3 == 0 and fields["WARC-Refers-To"] == "<urn:page:0>" and fields["WARC-Profile"].endswith("identical-payload-digest")
            assert payload == b""
        else:
            assert payload == html
    assert sorted(seen) == list(range(20))


def test_empty_archive(spark, folder):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    index_captures(spark, folder)
    assert read_records(find_captures(spark.createDataFrame([("http://a.b/",)], "url string"), folder), folder).count() == 0


def test_url_rules_and_trust(spark, folder):
    link = lambda host: f'<a href="http://{host}/">link</a>'
    pages = [
        (1, "http://good.org/x", link("friend.net")),
        (2, "http://friend.net/", link("other.net")),
        (3, "http://fan.net/", link("bad.com") * 3),
        (4, "http://bad.com/de/x", None),
        (5, "http://other.net/?a://b", ""),
        (6, None, "text"),
        (7, "no scheme", None),
        (8, "HTTP://WWW.GOOD.ORG", None),
        (8, "http://sub.bad.com/fr/", None),
    ]
    rules = [Rule("org", "/", True), Rule("com", "/de/", False), Rule("com", "/fr/", True), Rule("bad.com", "/fr/", False)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules, folder)
    found = {(r["page_id"], r["host"]): (r["rule"], r["allowed"]) for r in got.collect()}
    assert found == {
        (1, "good.org"): ("org/", True),
        (2, "friend.net"): (None, True),
        (3, "fan.net"): (None, False),
        (4, "bad.com"): ("com/de/", False),
        (5, "other.net"): (None, True),
        (6, ""): (None, True),
        (7, ""): (None, True),
        (8, "www.good.org"): (None, True),
        (8, "sub.bad.com"): ("bad.com/fr/", False),
    }


def test_distrust_reaches_the_end_of_a_long_chain(spark, folder):
    # Each host links to the next; the last one is blocked.
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">next</a>') for i in range(30)] + [(30, "http://h30.net/bad", None)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule("net", "/bad", False)], folder)
    assert [r["page_id"] for r in got.where("allowed").collect()] == []


def test_words_are_no_secrets(spark, make_docs, folder):
    draws = random.Random(3)
    texts = [f"{draws.choice(['withantionanes', 'Thanesenheonsted', 'ERANWHTIONTHLY', '12345678901234'])} and more" for _ in range(50)]
    got = find_secrets(make_docs(list(enumerate(texts))), folder)
    assert got.where("size(spans) > 0").count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data)
        assert out.columns == (columns if name != "sharding" else [*columns, "shard", "slot"])
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.count() > 0
