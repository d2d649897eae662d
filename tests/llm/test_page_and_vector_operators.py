"""Web pages, archives, URLs, license notices and vectors on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import re

import numpy as np
import pytest

from vigia.llm import license_notices, page_text, url_filter, vector_search, web_archive
from vigia.llm.page_layouts import training_pages


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.fit_trees(spark, training_pages(300))


def test_main_text_of_a_page(spark, trees):
    page = ('<html><head><title>No</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li><a href=/>Menu</a></li></ul></nav>'
            '<div class="cookie-notice">We use cookies, as everyone does.</div><article><h1>A  title &amp; more</h1><p>First <b>bo</b>ld.'
            '<p>Second\n line.<div class="ad">Buy now, it is cheap.</div></article><div class="comments"><div class="comment"><p>I disagree.</p></div></div>'
            "<footer>&copy; us</footer></body></html>")
    rows = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<<<p", ""), (5, "<p>" * 3000, "")],
                                 "page_id int, html string, text string")
    found = [r.text for r in page_text.extract_text(rows, trees).orderBy("page_id").collect()]
    assert found[0] == "A title & more First bold. Second line."
    assert found[1] == found[2] == ""


def test_odd_tags_of_a_page():
    nodes = page_text.parse_page('<p title="a > b">First<a name=x>anchor</p><p class=\'x>\'>Second <a ' + "<a " * 200_000)
    assert [n.tag for n in nodes] == ["html", "p", "p"] and nodes[1].linked == 0
    assert ["".join(t for _, t in n.pieces)[:9] for n in nodes[1:]] == ["Firstanch", "Second <a"]
    assert page_text.parse_page("<p>text<!-- a > b")[1].pieces == [(1, "text")]


def test_main_text_of_unseen_layouts(spark, trees):
    right = total = 0
    for page in training_pages(60, seed=99):
        nodes = page_text.parse_page(page)
        wanted = ["data-main" in n.attributes for n in nodes]
        for node in nodes:
            node.attributes = node.attributes.replace("data-main", "")
        kept = page_text.choose_nodes(nodes, trees.log_odds(page_text.node_features(nodes)))
        assert all(kept[n.parent] for n, k in zip(nodes, kept) if k and n.parent >= 0)
        for node, want, keep in zip(nodes, wanted, kept):
            size = sum(len(t) for _, t in node.pieces)
            right, total = right + size * (want == keep), total + size
    assert right / total > 0.9


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "same", None, "", "same", "same" * 50_000]
    rows = [(i, None if i == 3 else f"http://a/{i} \n", b) for i, b in enumerate(bodies)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    records = web_archive.read_records(spark, str(tmp_path / "warc"))
    captures = {int(r.metadata.fields["page-id"]): r for r in web_archive.assemble_captures(records).collect()}
    assert sorted(captures) == list(range(6))
    for page, body in enumerate(bodies):
        payload = (body or "").encode()
        assert captures[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if captures[page].record_type == "response":
            assert bytes(captures[page].payload) == payload
    assert {p for p, r in captures.items() if r.record_type == "revisit"} == {3, 4}
    assert captures[4].refers_to == captures[1].record_id and captures[4].request is not None


def test_archive_of_repeated_pages_and_missing_ids(spark, tmp_path):
    rows = [(1, "a", "x")] * 3 + [(1, "a", "y"), (2, "b", "x"), (2, "b", "x"), (None, "c", "x"), (None, "d", "z"), (None, "d", "w"), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = web_archive.archive_pages(spark, str(tmp_path)).collect()
    digests = {base64.b32encode(hashlib.sha1(b.encode()).digest()).decode(): b for b in ("x", "y", "z", "w", "")}
    found = sorted((r.page_id or 0, digests[r.payload_digest], r.record_type, r.refers_to, r.payload_bytes) for r in got)
    assert found == sorted([(1, "x", "response", None, 1)] * 3 + [(1, "y", "response", None, 1)] + [(2, "x", "revisit", 1, 1)] * 2
                           + [(0, "x", "revisit", 1, 1), (0, "z", "response", None, 1), (0, "w", "response", None, 1), (3, "", "response", None, 0)])
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert web_archive.archive_pages(spark, str(tmp_path / "none")).count() == 0


def test_url_parts_rules_and_classifier(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/1?x", "http://example.net", "http://example.net/fr", "https://badnet/x",
            "ftp://x.ORG/fr/a#b", "http://y.example.com?q=/de/", "http://mega-casino.example.com/slots", "http://school.example.com/en/4"]
    labelled = spark.createDataFrame([(f"https://{u}", "block") for u in url_filter.BLOCKED_URLS]
                                     + [(f"https://{u}", "allow") for u in url_filter.ORDINARY_URLS], "url string, verdict string")
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = url_filter.filter_urls(table, labelled).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:8]] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "", None),
        ("example.net", "/fr", "net/"), ("badnet", "/x", None), ("x.org", "/fr/a", "org/fr/"), ("y.example.com", "", None)]
    assert [r.verdict for r in rows[8:]] == ["block", "allow"]
    one_sided = url_filter.filter_urls(table, labelled.where("verdict = 'block'")).where("rule is null")
    assert {r.verdict for r in one_sided.collect()} == {"block"}


def test_license_phrases_and_notices(spark):
    texts = ["Used Under THE-MIT license. under the mit license", None, "", "cc by nc cc by nc", "é cc by-nc",
             "text\nThis work is licensed, under the GNU General Public License version 3\nmore", "commit license", "a " * 50_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = license_notices.license_labels(table).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (9, 2, 1, 5, "mit"), (0, 0, None, None, ""), (0, 0, None, None, ""), (6, 2, 0, 3, "cc-by-nc"), (4, 1, 1, 1, "cc-by-nc"),
        (14, 0, None, None, ""), (2, 0, None, None, ""), (50_000, 0, None, None, "")]
    assert rows[5].labels == "gpl-3" and rows[0].labels == "mit" and rows[6].labels == ""


def test_notices_wrapped_over_lines(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
        // of this software and associated documentation files (the "Software"), to deal
        // in the Software without restriction, including without limitation the rights"""
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:"""
    filler = "some other words\n" * 9
    scattered = "\n".join(word + " and so on" * 20 for word in bsd.split())
    texts = [mit, filler + mit, bsd, filler * 3 + bsd + filler, scattered, "\n", filler, "Licensed under\nCC BY-NC\n4.0"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = license_notices.license_labels(table).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "mit", "bsd", "bsd", "", "", "", "cc-by-nc"]
    assert rows[0].score == rows[2].score == 1


def test_notice_join_equals_brute_force(spark):
    words = "licensed under the apache license version 2 0 gnu mit by cc work is this released".split()
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(400)]
    found = license_notices.matching_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    names = {"mit": {"mit"}, "apache-2": {"apache"}, "cc-by-nc": {"cc", "nc"}, "gpl-3": {"gnu"}, "bsd": set()}
    want = set()
    for at, text in enumerate(texts):
        held = text.split()
        for n, (label, notice) in enumerate(license_notices.NOTICES):
            own = re.findall("[a-z0-9]+", notice.lower())
            size = math.ceil(len(own) / 0.8)
            windows = [set(held[i : i + size]) & set(own) for i in range(max(len(held) - size, 0) + 1)]
            if any(len(w) >= 0.8 * len(set(own)) and (len(set(own)) > 12 or names[label] <= w) for w in windows):
                want.add((at, n))
    assert want and {(r.doc_id, r.notice) for r in found.collect()} == want


def test_ordinary_sentences_are_no_notices(spark):
    texts = ["The film was released in 1990 under a new license by the studio", "Released under the GPL license",
             "Released under the MIT License.", "x released under a license, the film came later from MIT"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.labels for r in license_notices.license_labels(table).orderBy("doc_id").collect()] == ["", "", "mit", ""]


def test_phrase_places_equal_a_plain_scan(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["under", "the", "mit", "license", "The-MIT", "é"], 40)) for _ in range(200)]
    rows = license_notices.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in rows:
        held = texts[row.doc_id].lower().replace("-", " ").split()
        places = [i for i in range(len(held)) if held[i : i + 4] == "under the mit license".split()]
        assert (row.n_base, row.first_word, row.last_word) == (len(places), min(places, default=None), max(places, default=None))


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32).tolist()
    vectors[100:1100] = [vectors[100]] * 1000  # one vector fills a third of the table
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>")
    rows = vector_search.search(table, table.where("vec_id % 50 = 0 or vec_id >= 3000")).collect()
    points = np.array(vectors, np.float64)
    hits = 0
    for query in range(0, 3000, 50):
        scores = (points * points[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(score == pytest.approx(scores[v], abs=1e-12) for _, v, score in own)
        hits += len({v for _, v, _ in own} & set(order))
        if query in (100, 500):
            assert [v for _, v, _ in own] == order
    few = vector_search.search(table.limit(12), table.where("vec_id < 3")).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(q, v) for q in range(3) for v in range(12) if v != q]
    assert hits / (60 * 20) >= 0.9
    assert {r.query_id for r in rows} == set(range(0, 3000, 50))
    assert vector_search.search(table.limit(0), table.limit(0)).count() == 0


def test_vector_search_compares_few_vectors_of_a_clustered_table(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 12_000)] + 0.05 * rng.normal(size=(12_000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    rows = vector_search.search(table, table.where("vec_id % 200 = 0")).toPandas()
    hits = 0
    for query, own in rows.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores)[:20]))
    assert len(rows) == 60 * 20 and hits / len(rows) >= 0.9
    assert rows["compared"].mean() < 0.25 * len(points)
