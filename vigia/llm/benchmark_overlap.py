"""Find benchmark passages in documents, edited ones included.

The filter rests on the q-gram lemma: a passage of m bytes with at most e edits keeps
at least m - q + 1 - e*q of its q-grams, and each lies within e diagonals of its
place.  Shared q-grams are counted in overlapping bands of diagonals; regions that
reach the bound are verified by an edit-distance alignment within the band.

Very short passages are ordinary phrases once edited, so they are only found where
their whole word sequence stands unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import text_chunks
from vigia.llm.text_bytes import SPACE, TextSlice, mix, slices

Q = 8
#: Edits allowed, as a share of a passage's bytes.
EDIT_SHARE = 0.1
#: Passages whose index is sent to the tasks at once; more are searched block after block.
BLOCK_ITEMS = 20_000
#: Bytes of text searched together for up to 2,000 passages, fewer for more.
SEARCHED_BYTES = 1 << 20
#: Items shorter than this (folded, in bytes) must stand unchanged, as whole words.
SHORTEST_ITEM = 3 * Q

_FILTER_BITS = 21
_RESULT = "id long, item_id long, start_byte long, end_byte long, edits long, similarity double"


@dataclass
class PassageIndex:
    """Passages as folded bytes, and the places of their q-grams in ascending code order."""

    ids: list[int | None]
    texts: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    #: The q-grams of each passage in order.
    grams: list[np.ndarray]
    #: Ascending codes of the rarest q-grams that don't overlap, one more for each passage than the edits it may
    #: have, and their passages.  An edit breaks one of them at most, so every region holds at least one.
    seeds: np.ndarray
    seed_items: np.ndarray
    present: np.ndarray
    #: By length: hashes of the short passages in ascending order, their bytes as numbers, and the passages.
    short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _single_spaced(piece: TextSlice) -> np.ndarray:
    """Positions of a slice that remain when runs of spaces become one, the leading ones dropped."""
    space = piece.data == SPACE
    before = np.concatenate(([True], space[:-1]))
    before[piece.starts[:-1]] = True
    return np.flatnonzero(~(space & before))


def _q_grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each position, the last q - 1 positions left out."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _first_bytes(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` bytes (fewer than ``SHORTEST_ITEM``) from each place on: a hash, and the bytes as three numbers."""
    codes = np.ndarray(len(data) + SHORTEST_ITEM - Q + 1, ">u8", np.concatenate((data, np.zeros(SHORTEST_ITEM, np.uint8))),
                       strides=(1,))
    numbers, hashes = np.zeros((len(at), SHORTEST_ITEM // Q), np.uint64), np.zeros(len(at), np.uint64)
    for k in range(-(-size // Q)):
        numbers[:, k] = codes[at + k * Q].astype(np.uint64) >> np.uint64(8 * max((k + 1) * Q - size, 0))
        hashes = mix(hashes + numbers[:, k])
    return hashes, numbers


def _word_edges(data: np.ndarray) -> np.ndarray:
    """For each place, and the end, whether a word may begin or end before it.

    Chinese and Japanese have no spaces between words, so each character may be one.
    """
    space, character = data == SPACE, (data >= 0xE3) & (data <= 0xE9)
    edges = np.ones(len(data) + 1, bool)
    edges[:-1] = space | character
    edges[1:] |= space
    edges[3:] |= character[:-2]
    edges[0] = True
    return edges


def index_passages(ids: list[int], texts: list[str | None]) -> PassageIndex:
    """Index of the passages that have words."""
    kept, folded = [], []
    for piece in slices(pa.array(texts, pa.string())):
        used = _single_spaced(piece)
        for row, (a, b) in enumerate(zip(*[np.searchsorted(used, s) for s in (piece.starts[:-1], piece.starts[1:])])):
            own = piece.data[used[a:b]]
            own = own[: len(own) - (len(own) > 0 and own[-1] == SPACE)]
            if len(own):
                kept.append(ids[piece.first + row])
                folded.append(own)
    sizes = np.array([len(t) for t in folded], np.int64)
    budgets = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q) // Q)
    short = {}
    for size in np.unique(sizes[sizes < SHORTEST_ITEM]).tolist():
        items = np.flatnonzero(sizes == size)
        hashes, numbers = _first_bytes(np.concatenate([folded[i] for i in items]), np.arange(len(items)) * size, size)
        order = np.argsort(hashes)
        short[size] = hashes[order], numbers[order], items[order]
    codes = [_q_grams(t if len(t) >= SHORTEST_ITEM else t[:0]) for t in folded]
    known, counts = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]), return_counts=True)
    seeds = []
    for own, budget in zip(codes, budgets.tolist()):
        apart = own[::Q]
        seeds.append(apart[np.argsort(counts[np.searchsorted(known, apart)], kind="stable")[: budget + 1]])
    items = np.repeat(np.arange(len(folded)), [len(s) for s in seeds])
    seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
    order = np.argsort(seeds, kind="stable")
    return PassageIndex(kept, folded, budgets, sizes - Q + 1 - budgets * Q, codes, seeds[order], items[order],
                        _present(seeds), short)


def _present(codes: np.ndarray) -> np.ndarray:
    """Which slots of the filter the codes fall into."""
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[_slots(codes)] = True
    return present


def _equal_entries(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of places at which ``codes`` and the ascending ``known`` are equal."""
    first = np.searchsorted(known, codes)
    count = np.searchsorted(known, codes, side="right") - first
    before = np.cumsum(count) - count
    return np.repeat(np.arange(len(codes)), count), np.repeat(first - before, count) + np.arange(count.sum())


def _short_places(data: np.ndarray, index: PassageIndex) -> Iterator[tuple[int, int]]:
    """Place and passage of every short passage that stands unchanged."""
    if not index.short:
        return
    edges = _word_edges(data)
    begins = np.flatnonzero(edges[:-1] & (data != SPACE))
    for size, (known, numbers, items) in index.short.items():
        at = begins[begins + size <= len(data)]
        at = at[edges[at + size]]
        hashes, own = _first_bytes(data, at, size)
        found, entry = _equal_entries(hashes, known)
        same = (own[found] == numbers[entry]).all(axis=1)
        yield from zip(at[found[same]].tolist(), items[entry[same]].tolist())


def _shared_grams(data: np.ndarray, index: PassageIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every q-gram shared with a passage that has a seed here: its place in the documents, the passage and the place there."""
    codes = _q_grams(data)
    slots = _slots(codes)
    _, entry = _equal_entries(codes[index.present[slots]], index.seeds)
    near = np.unique(index.seed_items[entry])
    grams = [index.grams[i] for i in near]
    known = np.concatenate([*grams, np.zeros(0, np.uint64)])
    items = np.repeat(near, [len(g) for g in grams])
    places = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
    order = np.argsort(known, kind="stable")
    at = np.flatnonzero(_present(known)[slots])
    found, entry = _equal_entries(codes[at], known[order])
    return at[found], items[order][entry], places[order][entry]


def banded_edits(passages: list[np.ndarray], regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its region, and the diagonal it ends on.

    Row r of ``regions`` holds the text from the band's first diagonal on; the band has
    as many diagonals as regions are longer than the longest passage, plus one.  All
    alignments advance together, one passage byte at a time.
    """
    longest = max(len(p) for p in passages)
    width = regions.shape[1] - longest + 1
    padded = np.zeros((len(passages), longest), np.uint8)
    for row, passage in enumerate(passages):
        padded[row, : len(passage)] = passage
    sizes = np.array([len(p) for p in passages])
    diagonals = np.arange(width)
    cost = np.zeros((len(passages), width), np.int64)
    best, ends = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for i in range(longest):
        replaced = cost + (regions[:, i : i + width] != padded[:, i : i + 1])
        dropped = np.concatenate((cost[:, 1:] + 1, np.full((len(cost), 1), longest)), axis=1)
        cost = np.minimum(replaced, dropped)
        cost = np.minimum.accumulate(cost - diagonals, axis=1) + diagonals
        done = np.flatnonzero(sizes == i + 1)
        if len(done):
            ends[done] = cost[done].argmin(axis=1)
            best[done] = cost[done].min(axis=1)
    return best, ends


def _regions(piece: TextSlice, index: PassageIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, passage, first and last byte and edits of every verified region of a slice."""
    used = _single_spaced(piece)
    data = piece.data[used]
    bounds = np.searchsorted(used, piece.starts)
    for first, found in _short_places(data, index):
        own, last = int(np.searchsorted(bounds, first, side="right")) - 1, first + len(index.texts[found]) - 1
        if last < bounds[own + 1]:
            yield own, found, int(used[first] - piece.starts[own]), int(used[last] - piece.starts[own]) + 1, 0
    at, item, place = _shared_grams(data, index)
    row = np.searchsorted(bounds, at, side="right") - 1
    inside = at + Q <= bounds[row + 1]
    at, item, place, row = at[inside], item[inside], place[inside], row[inside]
    step = index.budgets[item] + 1
    # every diagonal lies in two bands of 2 * step diagonals that overlap by half
    diagonal = at - place + (1 << 31)
    band = diagonal // step
    keys = np.concatenate((band, band - 1)).astype(np.uint64) << np.uint64(24) | np.tile(item, 2).astype(np.uint64)
    rows = np.tile(row, 2)
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool),
                                         (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))))
    counts = np.diff(new, append=len(keys))
    items = (keys[new] & np.uint64(0xFFFFFF)).astype(np.int64)
    enough = counts >= index.needed[items]
    new, items = new[enough], items[enough]
    if not len(new):
        return
    rows = rows[new]
    steps = index.budgets[items] + 1
    begins = (keys[new] >> np.uint64(24)).astype(np.int64) * steps - (1 << 31)
    for size in np.unique(steps):  # alignments of equal band width go together
        group = np.flatnonzero(steps == size)
        passages = [index.texts[i] for i in items[group]]
        longest = max(map(len, passages))
        places = begins[group][:, None] + np.arange(longest + 2 * size - 1)
        own = (places >= bounds[rows[group]][:, None]) & (places < bounds[rows[group] + 1][:, None])
        texts = np.where(own, data[np.clip(places, 0, len(data) - 1)], 0)
        edits, ends = banded_edits(passages, texts)
        for k, g in enumerate(group):
            if edits[k] <= index.budgets[items[g]]:
                last = min(begins[g] + int(ends[k]) + len(passages[k]), int(bounds[rows[g] + 1])) - 1
                first = max(last - len(passages[k]) + 1, int(bounds[rows[g]]))
                start = piece.starts[rows[g]]
                yield int(rows[g]), int(items[g]), int(used[first] - start), int(used[last] - start) + 1, int(edits[k])


def _search_block(documents: DataFrame, index: PassageIndex) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_chunks(batch, "text"):
                keys, found = part.column(0), {}
                # more passages have seeds in a longer slice, and each counts all its q-grams there
                for piece in slices(part.column(1), max(SEARCHED_BYTES * 2000 // max(len(known.ids), 2000), 1 << 15)):
                    for row, item, start, end, edits in _regions(piece, known):
                        size = len(known.texts[item])
                        # overlapping bands find a region twice
                        spot = (piece.first + row, item, start // size)
                        near = [s for s in ((*spot[:2], spot[2] + d) for d in (-1, 0, 1))
                                if s in found and abs(found[s][0] - start) < size // 2]
                        if near and found[near[0]][2] <= edits:
                            continue
                        for s in near:
                            del found[s]
                        found[spot] = (start, end, edits, 1 - edits / size)
                rows = [(keys[r].as_py(), known.ids[i], *v) for (r, i, _), v in found.items()]
                columns = list(zip(*rows)) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.float64() if k == 5 else pa.int64()) for k, c in enumerate(columns)],
                    names=["id", "item_id", "start_byte", "end_byte", "edits", "similarity"])

    return documents.mapInArrow(run, _RESULT)


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", passage: str = "text") -> DataFrame:
    """One row per occurrence of a benchmark passage: document, passage, bytes of the UTF-8 text, edits.

    Case, punctuation and spacing don't count.  Null and empty texts on either side
    match nothing.  Passages shorter than ``SHORTEST_ITEM`` must stand unchanged, as whole
    words.  Passages are searched in blocks of about ``BLOCK_ITEMS``, each against all documents.
    """
    plain = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(passage).alias("passage")).where(
        F.col("passage").isNotNull()).distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = None
    for block in range(max(blocks, 1)):
        rows = items.where(F.pmod(F.xxhash64("passage"), F.lit(max(blocks, 1))) == block).collect()
        part = _search_block(plain, index_passages([r.item for r in rows], [r.passage for r in rows]))
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", key)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a benchmark passage in the documents."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, those without an id included."""
    leaks = find_passages(documents, benchmark).select("doc_id").distinct()
    kept = documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
    unnamed = documents.where("doc_id IS NULL")
    if unnamed.isEmpty():
        return kept
    unnamed = unnamed.withColumn("__digest", F.xxhash64("text"))
    leaks = find_passages(unnamed, benchmark, key="__digest").select("__digest").distinct()
    return kept.where("doc_id IS NOT NULL").union(unnamed.join(leaks, "__digest", "left_anti").select(*documents.columns))
