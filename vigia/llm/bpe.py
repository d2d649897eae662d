"""Byte-pair encoding of whole texts with a tokenizer file that marks word ends.

Words repeat, so a task encodes each new word of a chunk once.  All new words are
merged together, in rounds: each word merges its pair of the lowest rank.  Long words
would take many rounds; for them an index maps every adjacent pair to its places.
Encodings of frequent words stay in a bounded memory of the task.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import with_arrow_columns

#: Bytes of encodings that a task remembers, about; those not met since the last so many
#: go first, so up to twice as many are held.  Nothing stays when the task ends.
REMEMBERED_BYTES = 16 << 20
#: What Python adds to the letters of one remembered chunk, its ids and its decoded text.
ENTRY_BYTES = 330
#: Bytes of text encoded together: as Python strings they take many times that.
TOGETHER_BYTES = 1 << 19

#: Bytes of the longest word that is merged in rounds.
SHORT_WORD = 48
#: Stands after every rank for two neighbours that don't merge.
NO_PAIR = np.iinfo(np.int64).max

#: Control characters that Python splits at and the tokenizer doesn't.
_RARE_SPACES = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where printable, else the next free one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class WordEndTokenizer:
    """Encoder and decoder of one tokenizer file (BPE with a word-end suffix, lower-casing, spaces dropped)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        ids = self.vocabulary
        prefix = model["continuing_subword_prefix"] or ""
        # pairs and their results as single numbers: left and right token, rank and merged token
        self.merges = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b.removeprefix(prefix)]
                       for rank, (a, b) in enumerate(model["merges"], 1)}
        self.letters = _byte_letters()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.memory: dict[str, tuple[str, str] | None] = {}
        self.earlier: dict[str, tuple[str, str] | None] = {}
        self.remembered = 0
        self.units = {chr(b): ids[u] for b, u in enumerate(self.letters)}
        self.last_units = {chr(b): ids[u + self.suffix] for b, u in enumerate(self.letters)}
        self.unit_ids, self.last_ids = (np.array(list(u.values()), np.int64) for u in (self.units, self.last_units))
        pairs = np.array([(-1, NO_PAIR), *sorted(self.merges.items())], np.int64)
        self.pairs, self.ranks = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.numerals = {i: str(i) for i in self.tokens}

    def normalize(self, text: str) -> str:
        """Composed characters, lower case one by one (a final sigma is no exception)."""
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of each word."""
        words = list(words)
        coded = [word.encode() for word in words]
        encoded = self._merge_in_rounds([c if len(c) <= SHORT_WORD else b"" for c in coded])
        long = [i for i, c in enumerate(coded) if len(c) > SHORT_WORD]
        for i, ids in zip(long, self._merge_by_places([words[i] for i in long])):
            encoded[i] = ids
        return encoded

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and result of the pairs that begin at the places ``at``, ``NO_PAIR`` where none merges."""
        following = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[following]
        row = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merges = (self.pairs[row] == pair) & (word[at] == word[following]) & (at < following)
        return np.where(merges, self.ranks[row], NO_PAIR)

    def _merge_in_rounds(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word: in every round all words merge their pair of the lowest rank."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols, word = self.unit_ids[data], np.repeat(np.arange(len(words)), lengths)
        symbols[ends] = self.last_ids[data[ends]]
        found = self._ranks(symbols, word, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(found, starts), np.diff(starts, append=len(word)))
            active = lowest < NO_PAIR
            finished.append((word[~active], symbols[~active]))
            symbols, word, found, lowest = symbols[active], word[active], found[active], lowest[active]
            at = np.flatnonzero(found == lowest)
            # of pairs that overlap, as in three equal letters, every other one merges
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - run) % 2 == 0]
            symbols[at] = found[at] & 0xFFFFFFFF
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, word, found = symbols[kept], word[kept], found[kept]
            changed = np.concatenate((at, at[at > 0] - 1))
            found[changed] = self._ranks(symbols, word, changed)
        owner, ids = (np.concatenate([f[k] for f in finished] or [np.zeros(0, np.int64)]) for k in (0, 1))
        ids = ids[np.argsort(owner, kind="stable")].tolist()
        bounds = [0, *np.cumsum(np.bincount(owner, minlength=len(words))).tolist()]
        return [ids[first:last] for first, last in zip(bounds, bounds[1:])]

    def _merge_by_places(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, all words merged through one index of pair places."""
        symbols: list[int] = []
        before: list[int] = []
        after: list[int] = []
        starts = []
        merges, units, last_units = self.merges, self.units, self.last_units
        for word in words:
            letters = word.encode().decode("latin-1")
            first = len(symbols)
            starts.append(first)
            symbols += [units[u] for u in letters]
            symbols[-1] = last_units[letters[-1]]
            before += range(first - 1, len(symbols) - 1)
            after += range(first + 1, len(symbols) + 1)
            before[first] = after[-1] = -1
        places: dict[int, list[int]] = {}
        for at, following in enumerate(after):
            if following >= 0 and (found := merges.get(symbols[at] << 32 | symbols[following])):
                if found in places:
                    places[found].append(at)
                else:
                    places[found] = [at]
        active = list(places)
        heapify(active)
        while active:
            pair = heappop(active)
            merged = pair & 0xFFFFFFFF
            for at in sorted(places.pop(pair)):
                following = after[at]
                if following < 0 or merges.get(symbols[at] << 32 | symbols[following]) != pair:
                    continue  # a neighbour has changed since
                symbols[at], symbols[following] = merged, -1
                after[at] = beyond = after[following]
                after[following] = -1
                if beyond >= 0:
                    before[beyond] = at
                    found = merges.get(merged << 32 | symbols[beyond])
                    if found:
                        if found not in places:
                            places[found] = []
                            heappush(active, found)
                        places[found].append(at)
                left = before[at]
                if left >= 0:
                    found = merges.get(symbols[left] << 32 | merged)
                    if found:
                        if found not in places:
                            places[found] = []
                            heappush(active, found)
                        places[found].append(left)
        encoded = []
        for at in starts:
            own = []
            while at >= 0:
                own.append(symbols[at])
                at = after[at]
            encoded.append(own)
        return encoded

    def _split(self, text: str) -> list[str]:
        """Words of a text in order; special tokens stand for themselves."""
        if text.isalpha():
            lower = self.normalize(text)
            return [lower] if lower.isalpha() else self.pieces.findall(lower)
        if not self.special or not self.specials.search(text):
            return self.pieces.findall(self.normalize(text))
        words, last = [], 0
        for match in self.specials.finditer(text):
            words += self.pieces.findall(self.normalize(text[last : match.start()])) + [match.group()]
            last = match.end()
        return words + self.pieces.findall(self.normalize(text[last:]))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by a space, and the text that they decode to.

        No word spans white space, so what stands between is looked up as a whole.
        """
        split = [[t] if t and _RARE_SPACES.search(t) else (t or "").split() for t in texts]
        if self.remembered > REMEMBERED_BYTES:
            self.memory, self.earlier, self.remembered = {}, self.memory, 0
        absent = {c for chunks in split for c in chunks} - self.memory.keys()
        known = absent & self.earlier.keys()
        self.memory |= {c: self.earlier[c] for c in known}
        new = {c: self._split(c) for c in absent - known}
        words = list({w for found in new.values() for w in found if w not in self.special})
        encoded = {w: (" ".join([self.numerals[i] for i in ids]), self.decode(ids))
                   for w, ids in zip(words, self.encode_words(words))}
        encoded |= {w: (str(i), w) for w, i in self.special.items()}
        for chunk, found in new.items():
            if len(found) == 1:
                self.memory[chunk] = encoded[found[0]]
            elif found:
                self.memory[chunk] = tuple(" ".join([encoded[w][k] for w in found]) for k in (0, 1))
            else:
                self.memory[chunk] = None
        for chunk in absent:
            self.remembered += ENTRY_BYTES + len(chunk) + sum(map(len, self.memory[chunk] or ()))
        for chunks in split:
            found = [f for c in chunks if (f := self.memory[c])]
            yield " ".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def forget(self) -> None:
        """Give back the memory of what was encoded so far."""
        self.memory, self.earlier, self.remembered = {}, {}, 0

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, joined by a space: the file names no decoder that would do more."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> WordEndTokenizer:
    """One tokenizer per Python worker.

    Its memory holds millions of strings and no cycles, so the search for cycles would
    only cost time: it leaves out what exists and runs rarely.
    """
    tokenizer = WordEndTokenizer(content)
    gc.freeze()
    gc.set_threshold(1_000_000, 50, 1000)
    return tokenizer


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``token_ids`` (decimal, joined by a space) and ``decoded`` for each whole text.

    ``tokenizer`` is the path of a tokenizer file on the driver.  Null and empty texts
    have no ids and decode to an empty text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, decoded = zip(*_tokenizer(shared.value).encode(texts.to_pylist()))
        counts = [i.count(" ") + 1 if i else 0 for i in ids]
        return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

    return with_arrow_columns(df, text, "n_tokens long, token_ids string, decoded string", compute,
                              TOGETHER_BYTES, finish=lambda: _tokenizer(shared.value).forget())


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for each document."""
    encoded = encode_texts(documents.select("doc_id", "text"), tokenizer)
    return encoded.select("doc_id", "n_tokens",
                          F.sha2(F.col("token_ids").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    """The word-end tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document.

    ``tokenizer`` is a path and defaults to ``default_tokenizer()``.
    """
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer or default_tokenizer())
