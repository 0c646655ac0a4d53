"""Byte-level BPE encoding and decoding of whole texts.

The words that a corpus repeats most are counted over all of it and encoded
once each, by Spark higher-order functions that fold ranked merges over the
bytes of a word with the ranks as a literal map.  The documents are then read
in place: most of their words are looked up in that bounded dictionary, and
the others are merged by the same ranks where they stand.  Texts never move
between tasks.  Decoding concatenates the binary pieces of the ids.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from marketlens.llm.frames import pick
from marketlens.session import save_table, settings

# How text is split into words before merging; white space and letters are those of Unicode.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SLOTS = 1 << 13
_REMEMBERED = 1 << 16
_NEVER = 1 << 60


class Vocabulary(dict):
    """The pieces of a vocabulary with their ranks, which are the ids; its merges and decoder are made once."""

    @cached_property
    def merges(self) -> Merges:
        return Merges(dict(self))

    @cached_property
    def pieces(self) -> np.ndarray:
        """The piece of each id."""
        pieces = np.full(max(self.values()) + 1, None, dtype=object)
        for piece, rank in self.items():
            pieces[rank] = piece
        return pieces

    @cached_property
    def decode(self):
        """A column function that turns an array of ids back into bytes; null for null, empty for no ids."""
        pieces = self.pieces

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series([None if row is None else b"".join(pieces[row.astype(np.int64)].tolist()) for row in ids], dtype=object)

        return decode


@lru_cache(maxsize=4)
def read_ranks(path: str) -> Vocabulary:
    """The vocabulary in a file with the base64 of a piece and its rank on each line; a file is read once."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def rank_map(ranks: Mapping[bytes, int]) -> Column:
    """The ranks as a literal: slots of small maps, found by a piece's hash, so that a look-up takes constant time."""
    slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
    for piece, rank in ranks.items():
        slots[xxhash.xxh64_intdigest(piece, 42) % _SLOTS][piece.hex().upper()] = rank
    return F.from_json(F.lit(json.dumps(slots, separators=(",", ":"))), "array<map<string,int>>")


def rank_of(piece: Column, ranks: Column) -> Column:
    """The rank of a binary piece, null if it has none."""
    return F.try_element_at(F.get(ranks, F.pmod(F.xxhash64(piece), F.lit(_SLOTS)).cast("int")), F.hex(piece))


def word_ids(word: Column, ranks: Column) -> Column:
    """The ids of a non-empty binary word: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    # As a lambda's variable, the large literal stands in the plan only once.
    return F.transform(F.array(ranks), lambda ranks: _merged(word, ranks))[0]


def _merged(word: Column, ranks: Column) -> Column:
    def merge(state: Column, _: Column) -> Column:
        pieces, pairs = state["pieces"], state["pairs"]

        def at_lowest(at: Column) -> Column:
            joined = F.concat(F.get(pieces, at - 1), F.get(pieces, at))
            before = F.slice(F.array(rank_of(F.concat(F.get(pieces, at - 2), joined), ranks)), F.lit(1),
                             F.when(at > 1, 1).otherwise(0))
            after = F.slice(F.array(rank_of(F.concat(joined, F.get(pieces, at + 1)), ranks)), F.lit(1),
                            F.when(at < F.size(pairs), 1).otherwise(0))
            return F.when(at.isNull(), state).otherwise(F.struct(
                F.concat(F.slice(pieces, F.lit(1), at - 1), F.array(joined),
                         F.slice(pieces, at + 2, F.size(pieces))).alias("pieces"),
                F.concat(F.slice(pairs, F.lit(1), F.greatest(at - 2, F.lit(0))), before, after,
                         F.slice(pairs, at + 2, F.size(pairs))).alias("pairs")))

        return F.transform(F.array(F.array_position(pairs, F.array_min(pairs)).cast("int")), at_lowest)[0]

    n = F.octet_length(word)
    letters = F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(word, i, F.lit(1)))
    neighbours = F.transform(F.slice(F.sequence(F.lit(1), n), F.lit(1), n - 1),
                             lambda i: rank_of(F.substring(word, i, F.lit(2)), ranks))
    merged = F.aggregate(F.sequence(F.lit(1), n), F.struct(letters.alias("pieces"), neighbours.alias("pairs")), merge,
                         lambda state: F.transform(state["pieces"], lambda p: rank_of(p, ranks)))
    whole = rank_of(word, ranks)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(merged)


def frequent_words(texts: DataFrame, ranks: Mapping[bytes, int], most: int) -> dict[str, Sequence[int]]:
    """The ids of the most frequent words of letters in a column ``text``, counted over all rows; at most ``most``.

    Words are chosen by how often they occur, in steps of a few percent, so no task needs to sort them all.
    """
    step = F.floor(F.log2("n") * 16)
    words = save_table(texts.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
                       .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("octet_length(word) <= 64")
                       .select("word", step.alias("step")), "byte_bpe")
    room, lowest = most, None
    for row in words.groupBy("step").count().orderBy(F.desc("step")).collect():  # 16 rows per doubling of the corpus
        room -= row["count"]
        if room < 0:
            break
        lowest = row["step"]
    if lowest is None:
        return {}
    chosen = words.where(F.col("step") >= lowest).repartition(4 * texts.sparkSession.sparkContext.defaultParallelism)
    # Spark keeps the texts of past plans, and the literal would fill them.
    with settings(texts.sparkSession, {"spark.sql.maxPlanStringLength": "10000"}):
        encoded = chosen.select("word", word_ids(F.encode("word", "UTF-8"), rank_map(ranks)).alias("ids")).toPandas()
    return {word: list(map(int, ids)) for word, ids in zip(encoded["word"], encoded["ids"])}


class Merges:
    """Ranked merges of many distinct words at once."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.base = max(ranks.values()) + 1
        pairs = {ranks[piece[:i]] * self.base + ranks[piece[i:]]: rank for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks}
        self.pairs = np.array([*sorted(pairs), _NEVER], dtype=np.int64)
        self.merged = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), _NEVER], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.base + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place], _NEVER)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has.

        Words of equal length merge in step: one pair each, until none of theirs has a rank.
        """
        merged: list[tuple[np.ndarray, np.ndarray]] = []  # numbers of words, and their ids as rows
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            raw = word.encode("utf-8", "surrogatepass")
            if raw in self.ranks:
                merged.append((np.array([i]), np.array([[self.ranks[raw]]])))
            elif len(raw) > 64:
                merged.append((np.array([i]), np.array([merge_long_word(raw, self.ranks)])))
            else:
                by_length[len(raw)].append((i, raw))
        for length, group in by_length.items():
            number = np.array([i for i, _ in group])
            pieces = self.letters[np.frombuffer(b"".join([raw for _, raw in group]), dtype=np.uint8)].reshape(-1, length)
            ranks = self._rank(pieces[:, :-1], pieces[:, 1:])
            while ranks.size:
                at = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(at)), at]
                if (done := lowest == _NEVER).any():
                    merged.append((number[done], pieces[done]))
                    number, pieces, ranks, at, lowest = (x[~done] for x in (number, pieces, ranks, at, lowest))
                row, width = np.arange(len(number)), pieces.shape[1] - 1
                pieces[row, at] = lowest
                pieces = pieces[np.arange(width + 1) != at[:, None] + 1].reshape(len(number), width)
                ranks = ranks[np.arange(width) != at[:, None]].reshape(len(number), width - 1)
                for first in (at - 1, at):  # the pairs that the merged piece now forms
                    inside = (first >= 0) & (first < width - 1)
                    r, c = row[inside], first[inside]
                    ranks[r, c] = self._rank(pieces[r, c], pieces[r, c + 1])
            merged.append((number, pieces))
        sizes = np.zeros(len(words), dtype=np.int64)
        for number, pieces in merged:
            sizes[number] = pieces.shape[1]
        starts = np.cumsum(sizes) - sizes
        ids = np.empty(sizes.sum(), dtype=np.int32)
        for number, pieces in merged:
            ids[starts[number][:, None] + np.arange(pieces.shape[1])] = pieces
        return ids, sizes


class WordNumbers(dict):
    """Numbers of words in the order in which they were first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Encoder:
    """Encodes texts with a dictionary of words that grows up to a bound and then starts anew."""

    def __init__(self, merges: Merges, frequent: Mapping[str, Sequence[int]]):
        self.merges, self.split, self.frequent = merges, regex.compile(SPLIT), frequent
        self._start()

    def _start(self) -> None:
        self.numbers = WordNumbers(zip(self.frequent, range(len(self.frequent))))
        self.sizes = np.fromiter(map(len, self.frequent.values()), dtype=np.int64, count=len(self.frequent))
        self.ids = np.fromiter(chain.from_iterable(self.frequent.values()), dtype=np.int32)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > len(self.frequent) + _REMEMBERED:
            self._start()
        words = [self.split.findall(text or "") for text in texts]
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        ids, sizes = self.merges.encode(list(islice(self.numbers, known, None)))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        size = self.sizes[number]
        end = np.cumsum(size)
        first = (np.cumsum(self.sizes) - self.sizes)[number]
        flat = self.ids[np.repeat(first - end + size, size) + np.arange(size.sum())]
        last_word = np.cumsum([len(w) for w in words])[:-1]
        return np.split(flat, np.concatenate([[0], end])[last_word])


def merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """The ids of one word by a queue of pairs, in time hardly above proportion to its length."""
    pieces: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue = [(ranks[word[i:i + 2]], i, word[i:i + 2]) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i] if pieces[i] is not None else len(word)
        if j >= len(word) or pieces[i] + pieces[j] != pair:
            continue  # one of the two has been merged otherwise meanwhile
        pieces[i], pieces[j] = pair, None
        after[i] = after[j]
        if after[i] < len(word):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(word) and (joined := pieces[left] + pieces[right]) in ranks:
                heapq.heappush(queue, (ranks[joined], left, joined))
    return tuple(ranks[p] for p in pieces if p is not None)


def encode(docs: DataFrame, vocabulary: Vocabulary, frequent: int = 1 << 16,
           text: str = "text", doc_id: str = "doc_id", also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``also``, the token ``ids`` of its whole text, without special tokens, and
    the bytes ``decoded`` from the ids.

    A task decodes what it has just encoded: another pass over the ids would take Python processes of its own.
    ``frequent`` bounds the dictionary that is sent to the tasks.  Null and
    empty texts have no ids.  Each row is encoded by itself.
    """
    rows = pick(docs, doc_id, *also, text).toDF("doc_id", *also, "text")
    known, merges, pieces = frequent_words(rows, vocabulary, frequent), vocabulary.merges, vocabulary.pieces

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(merges, known)
        for batch in batches:
            for start in range(0, len(batch), 300):
                part = batch.iloc[start:start + 300]
                ids = encoder.encode(part["text"])
                yield part.drop(columns="text").assign(ids=ids, decoded=[b"".join(pieces[i].tolist()) for i in ids])

    return rows.mapInPandas(read, StructType([*rows.drop("text").schema, StructField("ids", ArrayType(IntegerType())),
                                              StructField("decoded", BinaryType())]))
