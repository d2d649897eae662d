"""Text counts against plain Python, and verdicts on labelled and odd rows."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from vigia.llm.text_quality import COUNTS, judge_texts, language_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen: dict[tuple[str, ...], int] = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_ones(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n\t", "a", " x y", "é# ß|\r\né# ß|", "word " * 9, "w " * 3000, "a b c d e f g h a b c d e f g h",
             " x\ny\n\nx \n x", "one|two||"]
    texts += ["".join(rnd.choice(["a", "b", "é", "🙂", "#"]) + rnd.choice([" ", " ", "\n", "\t ", ""]) for _ in range(rnd.randint(5, 90)))
              for _ in range(150)]
    table = spark.createDataFrame([(i // 2, t, "old", "x") for i, t in enumerate(texts)],
                                  "id long, text string, words string, n_words string").coalesce(1)
    rows = judge_texts(table.withColumn("at", F.monotonically_increasing_id()), [], language=None).orderBy("at").collect()
    assert [tuple(r[c] for c in COUNTS) for r in rows] == [plain_counts(t) for t in texts]
    assert rows[0].words == "old" and not any(r.kept for r in rows[:9])
    assert all(r.kept != r.base_failed for r in rows)


def test_verdicts_follow_quality_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    references = language_references(documents)
    assert [r.language for r in references] == ["de", "en", "es", "fr"]
    assert all(abs(sum(r.word_shares) - 1) < 1e-9 and abs(sum(r.class_shares) - 1) < 1e-9 for r in references)
    assert "the" in references[1].words and len(references[1].word_shares) == len(references[1].words) + 1
    judged = judge_texts(documents, references).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = {(r.quality, r.kept): r["count"] for r in judged.where("NOT base_failed").groupBy("quality", "kept").count().collect()}
    assert found[1, True] >= 0.99 * (found[1, True] + found.get((1, False), 0))
    assert found[0, False] >= 0.7 * (found[0, False] + found.get((0, True), 0))
    unnamed = judge_texts(documents.where("lang = 'en' AND n_chars > 2000").withColumn("lang", F.lit(None).cast("string")), references)
    known = judge_texts(documents.where("lang = 'en' AND n_chars > 2000"), references)
    assert abs(unnamed.where("kept").count() - known.where("kept").count()) <= 2


def test_no_references_without_labelled_languages(spark):
    table = spark.createDataFrame([("some text", None), ("more", "en")], "text string, lang string")
    assert language_references(table) == language_references(table.limit(0)) == []
    assert judge_texts(table.limit(0), []).count() == 0
