"""Language, toxicity, near-duplicates, benchmark passages and tokens on small made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigia.llm import benchmark_overlap, bpe, language_id, near_duplicates, toxicity
from vigia.llm.arrow_columns import text_chunks
from vigia.llm.text_bytes import Tally, slices
from vigia.operators.components import connected_components

ODD_TEXTS = [None, "", "  \n", "!!! 123", "x", "É é", "word " * 30_000]


def prose(seed: int, count: int, letters: str = "aeiounrstlmd") -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(letters) for _ in range(rnd.randint(2, 9))) for _ in range(count)]


def docs(spark, texts, **more):
    """Documents with ids from 0; ``more`` are columns that clash with an operator's own."""
    names = ["doc_id", "text", *more]
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = {"score": "string", "toxic": "int", "lang": "string", "id": "string"}
    return spark.createDataFrame(rows, ", ".join(f"{n} {kinds.get(n, 'long' if n == 'doc_id' else 'string')}" for n in names))


def test_language_of_held_out_texts_and_odd_rows(spark):
    one, two = "abcdefgh", "qrstuvwxyz"
    train = docs(spark, [" ".join(prose(i, 60, (one, two)[i % 2])) for i in range(40)], lang=["aa", "bb"] * 20)
    profiles = language_id.fit_profiles(train)
    assert profiles.languages == ["aa", "bb"]
    texts = [" ".join(prose(100 + i, 30, (one, two)[i % 2])) for i in range(20)] + ODD_TEXTS
    rows = language_id.identify(docs(spark, texts, score=["old"] * len(texts)), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:20]] == ["aa", "bb"] * 10
    assert [r.lang_pred for r in rows[20:24]] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in rows)


def test_no_language_without_training_rows(spark):
    profiles = language_id.fit_profiles(docs(spark, ["some text"], lang=[None]))
    assert language_id.identify(docs(spark, ["some text"]), profiles).first().lang_pred == "und"


def test_texts_in_no_known_language_go(spark, small):
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    short = known.selectExpr("doc_id + 1000000 AS doc_id", "array_join(slice(split(text, ' '), 5, 6), ' ') AS text", "lang")
    short = short.where("length(regexp_replace(text, '[^a-z]', '')) > 12")
    rnd = random.Random(2)
    # made up for the test: other languages, hexadecimal digits and random keys
    strange = ["Сегодня хорошая погода, и мы решили пойти гулять в парк вместе с друзьями.",
               "Σήμερα ο καιρός είναι καλός και αποφασίσαμε να πάμε μια βόλτα στο πάρκο.",
               "今天天气很好，我们决定和朋友们一起去公园散步，因为明天会下雨。",
               "Tänään on kaunis ilma ja päätimme lähteä kävelylle puistoon ystävien kanssa, koska huomenna sataa.",
               " ".join(f"{rnd.getrandbits(128):032x}" for _ in range(8)),
               " ".join("".join(rnd.choices("asdfghjklqwertyuiop", k=7)) for _ in range(25))]
    table = known.union(short.withColumn("lang", F.lit(None))).union(
        docs(spark, strange, lang=[None] * 6).selectExpr("-1 - doc_id", "text", "lang"))
    kept = {r.doc_id for r in language_id.keep_identified(table).select("doc_id").collect()}
    assert {r.doc_id for r in table.select("doc_id").collect()} - kept == set(range(-6, 0))


def test_every_labelled_text_shows_how_near_texts_are(spark):
    words = ("zu und der nicht mit auf".split(), "the and with not from this".split())
    few = docs(spark, [" ".join(prose(i, 4, words[i % 2])) for i in range(20)], lang=["de", "en"] * 10)
    many = few.crossJoin(spark.range(2_000).select()).repartition(4)
    profiles = language_id.fit_profiles(few)
    wanted = language_id.least_nearness(few, profiles)
    assert language_id.least_nearness(many, profiles) == [(name, size, pytest.approx(least)) for name, size, least in wanted]


def test_toxicity_learns_marked_expressions(spark):
    # "zorgbat" is a made-up insult
    texts = [" ".join(prose(i, 40) + (["zorgbat" + "xyz"[i % 3]] if i % 4 == 0 else []) + prose(500 + i, 40)) for i in range(200)]
    table = docs(spark, texts, toxic=[int(i % 4 == 0) for i in range(200)])
    model = toxicity.fit_toxicity(table)
    unseen = [" ".join(prose(900 + i, 300) + (["zorgbats"] if i % 2 else [])) for i in range(20)] + ODD_TEXTS
    scores = [r.score for r in toxicity.score_toxicity(docs(spark, unseen), model).orderBy("doc_id").collect()]
    assert min(scores[1:20:2]) >= toxicity.TOXIC_SCORE > max(scores[0:20:2])
    assert max(scores[20:]) < toxicity.TOXIC_SCORE


def test_every_expression_keeps_its_own_ratio(spark):
    rows = spark.range(400_000).selectExpr("id * 7919 AS key", "double(id) AS ratio", "1L AS n")
    table = toxicity._share_ratios(rows).shared
    keys = np.arange(400_000, dtype=np.uint64) * np.uint64(7919)
    assert (table.find(keys) == np.arange(400_000)).all()
    assert np.isnan(table.find(keys + np.uint64(1))).all()


def test_toxicity_is_the_same_when_rare_ratios_are_joined(spark, monkeypatch):
    # "zorgbat" is a made-up insult
    texts = [" ".join(prose(i, 40) + ["zorgbat"] * (i % 4 == 0)) for i in range(80)] + ODD_TEXTS[:-1]
    table = docs(spark, texts, toxic=[int(i % 4 == 0) for i in range(len(texts))])
    scores = []
    for limit in (toxicity.SHARED_RATIOS, 1000, 0):
        monkeypatch.setattr(toxicity, "SHARED_RATIOS", limit)
        model = toxicity.fit_toxicity(table)
        assert (model.ratios.rest is None) == (limit > 1000)
        scores.append([r.score for r in toxicity.score_toxicity(table, model).orderBy("doc_id").collect()])
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_toxicity_needs_both_classes(spark):
    assert toxicity.fit_toxicity(docs(spark, ["a b"], toxic=[0])) is None
    assert toxicity.score_toxicity(docs(spark, ["a b"]), None).first().score == 0


def shingle_similarity(a: str, b: str) -> float:
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_near_duplicates_match_brute_force(spark):
    texts, rnd = [], random.Random(3)
    for group in range(30):
        words = prose(group, 150)
        texts.append(" ".join(words))
        for edits in (1, 2, 12, 0):
            copy = list(words)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += ODD_TEXTS + ["one two", "one two", "same " * 20]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(spark, texts, id=["x"] * len(texts))).collect()}
    assert len(found) == len(texts)
    parent = list(range(150))
    for a in range(150):
        for b in range(a):
            if shingle_similarity(texts[a], texts[b]) >= 0.8:
                parent = [min(parent[a], parent[b]) if p in (parent[a], parent[b]) else p for p in parent]
    assert [found[i] for i in range(150)] == parent
    assert len({found[i] for i in range(150, 154) if i != 153}) == 1  # texts without words are equal
    assert found[158] == found[157]


def test_links_inside_a_crowded_bucket(spark):
    """Texts around one long passage share buckets whose first and last texts resemble none of the others."""
    passage = prose(1, 120)
    texts = [" ".join(passage + prose(100 + i, 40)) for i in range(40)]
    texts[1:1] = [texts[20] + " more", texts[30] + " more"]
    classes = near_duplicates.near_duplicate_classes(docs(spark, texts))
    found = {r.doc_id: r.class_id for r in classes.collect()}
    assert found == {i: {22: 1, 32: 2}.get(i, i) for i in range(42)}


def test_rarest_shingles_find_all_similar_texts(spark):
    rnd, texts = random.Random(5), []
    for i in range(60):
        words = prose(9, 100)
        for _ in range(rnd.randrange(1, 5)):
            words[rnd.randrange(100)] = f"edit{i}"
        texts.append(" ".join(words[: rnd.randrange(85, 101)]))
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, class long, text string")
    rarest = near_duplicates._rarest_shingles(rows, 0.8)
    found = {(r.a, r.b) for r in near_duplicates._pairs_between_classes(rarest, 0.8).collect()}
    similar = {(a, b) for b in range(60) for a in range(b) if shingle_similarity(texts[a], texts[b]) >= 0.8}
    assert similar and similar <= found


def test_all_near_duplicates_among_very_short_texts(spark):
    texts = []
    for i in range(600):
        words = prose(i, 9)
        texts += [" ".join(words[:8]), " ".join(words)]
    classes = near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - i % 2 for i in range(1200)}


def test_rows_without_an_id_and_repeated_rows(spark):
    one, two = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    rows = [(None, one), (None, two), (1, one), (1, one), (2, one), (3, two), (3, two), (4, "else"), (5, None), (5, None)]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, one), (None, two), (1, one), (3, two), (4, "else"), (5, None)], key=str)


def test_reordered_text_is_no_near_duplicate(spark):
    words = prose(1, 200)
    texts = [" ".join(words), " ".join(words[100:] + words[:100])]
    classes = near_duplicates.near_duplicate_classes(docs(spark, texts))
    assert classes.select("class_id").distinct().count() == 2


def test_scattered_edits_and_texts_without_spaces(spark):
    words, rnd = prose(1, 200), random.Random(4)
    edited = [f"new{i}" if i % 40 == 7 else w for i, w in enumerate(words)]
    chinese = "".join(chr(0x4E00 + rnd.randrange(3000)) for _ in range(600))
    thai = "".join(chr(0x0E01 + rnd.randrange(40)) for _ in range(300))
    texts = [" ".join(words), " ".join(edited), chinese, chinese[:300] + "一" + chinese[301:], thai, thai[:-1] + "x"]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert connected_components(links.where("a > 1000")).count() == 0


def edit(text: str, count: int, seed: int) -> str:
    rnd, letters = random.Random(seed), list(text)
    for at in rnd.sample(range(len(letters)), count):
        letters[at] = rnd.choice(["", "q", letters[at] + "j"])
    return "".join(letters)


def test_benchmark_passages_with_edits(spark):
    items = [" ".join(prose(i, 30)) for i in range(8)]
    inserted = [items[0], items[1].upper().replace(" ", ",  "), edit(items[2], 8, 1), edit(items[3], 60, 2), items[4] + " " + items[4]]
    texts = [" ".join(prose(50 + i, 80)) + "\n" + t + ". " + " ".join(prose(90 + i, 80)) for i, t in enumerate(inserted)] + ODD_TEXTS
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (97, "short")], "item_id long, text string")
    rows = benchmark_overlap.find_passages(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (2, 2), (4, 4), (4, 4)]
    whole = next(r for r in rows if r.doc_id == 0)
    assert texts[0].encode()[whole.start_byte : whole.end_byte].decode() == items[0]
    assert 0 < next(r for r in rows if r.doc_id == 2).edits <= 16
    assert benchmark_overlap.find_passages(docs(spark, texts), bench.limit(0)).count() == 0


def test_passages_and_documents_without_ids(spark):
    item = " ".join(prose(1, 30))
    rows = [(None, "x " + item), (None, "clean text"), (1, item), (2, "clean"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item), (None, None)], "item_id long, text string")
    assert [tuple(r)[:2] for r in benchmark_overlap.find_passages(documents.where("doc_id = 1"), benchmark).collect()] == [(1, None)]
    kept = benchmark_overlap.drop_contaminated(documents, benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_encoder_keeps_nothing_after_a_task(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = bpe.WordEndTokenizer(file.read())
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 50_000)
    for k in range(30):
        list(encoder.encode([" ".join(prose(k, 60))]))
        assert len(encoder.memory) + len(encoder.earlier) < 500
    encoder.forget()
    assert not encoder.memory and not encoder.earlier


def traced_peak(work) -> float:
    """MB that Python and numpy hold at most while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_long_columns_need_little_memory():
    texts = pa.array([" ".join(prose(k, 500)) for k in range(2000)])
    assert texts.nbytes > 6_000_000

    def count_grams():
        tally = Tally()
        for piece in slices(texts):
            tally.add(language_id._grams(piece).ravel())

    def make_shingles():
        for piece in slices(texts):
            for _ in near_duplicates._shingles(piece):
                pass

    assert traced_peak(count_grams) < 40
    assert traced_peak(make_shingles) < 40


def test_encoder_needs_little_memory(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = bpe.WordEndTokenizer(file.read())
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(prose(k, 500)) for k in range(600)]})

    def encode():
        for part in text_chunks(batch, "text", bpe.TOGETHER_BYTES):
            for _ in encoder.encode(part.column(0).to_pylist()):
                pass

    assert traced_peak(encode) < 60


def test_merged_counts_are_handed_on_when_many_are_left():
    tally = Tally(limit=100)
    for _ in range(50):
        tally.add(np.arange(40))
    assert not tally.full and tally.take()[1].tolist() == [50] * 40
    tally.add(np.arange(120))
    assert tally.full and len(tally.take()[0]) == 120
    assert not tally.full and len(tally.take()[0]) == 0


def test_short_benchmark_passages(spark):
    items = ["水在多少度沸腾？", "日本の首都はどこですか", "你好吗", "What is 2+2?", "Who am I", "", "?!", None]
    texts = ["前面的话。水在多少度沸腾？后面的话", "x 日本の首都はどこですか。", "他说你好吗然后走了", "so, what is 2 2", "what is 2+23",
             "Who am", "I see; who  am I? Who am I", None, "", "Who", "am I", "dwho am i"]
    rows = benchmark_overlap.find_passages(docs(spark, texts), docs(spark, items).withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 0), (1, 1), (2, 2), (3, 3), (6, 4), (6, 4)]
    assert {texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode() for r in rows if r.item_id > 1} == {
        "你好吗", "what is 2 2", "who  am I", "Who am I"}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = ODD_TEXTS[:-1] + ["Hello, World!! it's  I'LL 12 ½ ΟΔΥΣΣΕΥΣ İstanbul é 中文 <|endoftext|>x a\x1cb ​﻿",
                              "aaaaaaaaaaaaa aaa 😀😀", " ".join(prose(4, 3000))]
    rows = bpe.encode_texts(docs(spark, texts), tokenizer).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_of_any_length_merge_alike():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.WordEndTokenizer(file.read())
    words = ["a" * n for n in range(1, 60)] + ["==" * n for n in range(1, 30)] + prose(3, 500) + prose(4, 500, "aaab")
    wanted = [encoder._merge_by_places([w])[0] for w in words]
    assert encoder.encode_words(words) == wanted
