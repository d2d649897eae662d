"""Conversation repair and the dataset manifest against plain searches and hashes over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from vigia.llm.conversation_repair import Repair, repair_summaries, repaired_turns
from vigia.llm.dataset_manifest import folded_root, manifest, path_hash, row_hash

NAMES = {"u": "user", "a": "assistant"}


def cheapest_edits(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Try every way to edit a few turns: cost, letters and repaired lines of the best."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    for edits in product(["D", "K", "Ru", "Ra"], repeat=len(rows)):
        for inserts in product(gaps, repeat=len(rows) + 1):
            cost, audit, initials, lines = 0, "", "", []
            for place, inserted in enumerate(inserts):
                cost += 3 * len(inserted)
                audit += "I" * len(inserted)
                initials += inserted
                lines += [f"{NAMES[i]}:" for i in inserted]
                if place == len(rows):
                    break
                (role, text, fault), edit = rows[place], edits[place]
                audit += edit[0]
                if edit == "D":
                    cost += 4
                    continue
                cost += (edit != "K") * 3 + (fault == "truncated") * 3 + (fault in ("blank", "duplicate")) * 1000
                role = NAMES[edit[1]] if edit != "K" else role
                initials += role[:1] or "?"
                lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(lines)
    return best


def repaired(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    repair = Repair()
    turns = [t for row in rows for t in repair.add(*row)]
    cost, rest = repair.finish()
    turns += rest
    return cost, "".join(t.edit for t in turns), "\n".join(f"{t.role}:{t.text}" for t in turns if t.edit != "D")


def random_turns(rnd: random.Random, count: int) -> list[tuple[str, str, str | None]]:
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    return [(rnd.choice(["user", "assistant", "system", "tool", ""]), f"t{i}", rnd.choice(faults)) for i in range(count)]


def test_repair_is_the_cheapest_of_all_edits():
    rnd = random.Random(4)
    for count in (0, 1, 1, *[2] * 60, *[3] * 6):
        rows = random_turns(rnd, count)
        assert repaired(rows) == cheapest_edits(rows), rows


def test_long_ties_are_settled_by_all_their_letters():
    """Whole strings per state give the same edits as the shared tree, also where nothing is settled for long."""
    rnd = random.Random(5)
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    for case in range(80):
        rows = random_turns(rnd, 60) if case % 2 else [("tool", "x", None)] * (60 + case)
        states = {"": (0, "")}
        for role, _, fault in rows:
            for _ in range(2):
                for state, (cost, letters) in list(states.items()):
                    after = follow[state][-1]
                    states[after] = min(states.get(after, (10**9, "")), (cost + 3, letters + "I"))
            new = {}
            for state, (cost, letters) in states.items():
                offers = [(state, cost + 4, "D")]
                if fault not in ("blank", "duplicate"):
                    extra = 3 if fault else 0
                    offers.append((follow[state][-1], cost + 3 + extra, "R"))
                    if role and role[0] in follow[state]:
                        offers.append((role[0], cost + extra, "K"))
                for reached, paid, letter in offers:
                    new[reached] = min(new.get(reached, (10**9, "")), (paid, letters + letter))
            states = new
        ends = {"": "", "s": "II", "u": "I", "a": ""}
        assert repaired(rows)[:2] == min((c + 3 * len(ends[s]), t + ends[s]) for s, (c, t) in states.items())


def test_settled_turns_leave_memory():
    repair, settled = Repair(), 0
    for i in range(1000):
        settled += len(repair.add(("user", "assistant")[i % 2], "Text.", None))
        assert settled >= i - 1
    assert len(repair.survivors) == 1 and not repair.root.after


def test_summaries_count_faults_and_digest_the_repaired_lines(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "and then"),
            (2, None, None, None), (3, 5, "assistant", "Hi.  "), (None, 1, "user", "A?"), (None, 2, "assistant", "B.\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("copy", F.lit("x"))
    found = {r.conv_id: r for r in repair_summaries(turns).collect()}
    assert len(found) == 4
    assert found[1][1:8] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hello?\nassistant:Yes.").hexdigest()
    assert found[2][1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3][1:8] == (0, 0, 0, 1, 0, 4, "D")
    assert found[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    lines = repaired_turns(turns).where("conv_id = 1").orderBy("position").collect()
    assert [(r.position, r.role, r.edit) for r in lines] == [(0, "user", "K"), (1, "assistant", "K")]
    assert repair_summaries(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def plain_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node above some nodes, and for each of them the hashes before and after it at each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            path.append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        nodes = [plain_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 8, "de": 9, "en": 75, "fr": 64, "ß": 2, "z": 1, "é": 3, "y": 1, "x": 1}
    rows = [(i * 7 % 1000, lang, None if i % 5 else "Té xt", "x") for i, lang in
            enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    found = manifest(table.withColumn("leaf", row_hash("doc_id", "lang", "text")), "leaf", "lang", ["doc_id"]).collect()

    def leaf(row):
        return plain_hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in sizes}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf(r) for r in groups[lang]]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    want = {r[0]: (leaf(r), trees[lang][0], root, trees[lang][1][i] + upper[order.index(lang)])
            for lang in order for i, r in enumerate(groups[lang])}
    assert len(found) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(level) for level in r.path]) for r in found} == want


def test_changed_rows_miss_the_root(spark):
    table = spark.range(20).select("id", F.lit("a").alias("lang"), row_hash("id").alias("leaf"))
    found = manifest(table.union(table.limit(3)), "leaf", "lang", ["id"])
    same, changed = found.select(folded_root("leaf") == F.col("root"), folded_root(row_hash(F.col("id") + 1)) == F.col("root")) \
        .toPandas().T.values.tolist()
    assert len(same) == 23 and all(same) and not any(changed)
    single = manifest(table.limit(1), "leaf", "lang", ["id"]).select("leaf", "root", path_hash().alias("proof")).first()
    assert single.leaf == single.root and single.proof == plain_hash("")
    assert manifest(table.limit(0), "leaf", "lang", ["id"]).count() == 0
