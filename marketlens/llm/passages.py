"""Remove passages that stand earlier in the corpus, byte for byte, by sorting suffixes.

A suffix array over every byte of a corpus would be many times its size, so
suffixes start only at anchors: places that the text around them chooses, a
few dozen bytes apart.  Every string of ``length`` bytes has an anchor well
inside it, and equal strings have it at the same place.  A suffix is sorted
by two leading tokens, hashes of the bytes next to its anchor and of all
bytes that the anchor stands for.  Sampled splitters deal the suffixes over
buckets by those tokens, so that even one passage on every page is spread
over many; each bucket is sorted by a multikey quicksort and neighbours are compared.

* Suffixes with both tokens equal to an earlier one are repeats.
* Suffixes that share only the first token with a neighbour, or may share it with
  one beyond the edge of their bucket, are undecided: there a repeated passage begins or ends,
  or a common phrase stands in different surroundings.  They are halved and sorted again, by twice as
  much text next to the anchor, which leaves out most of the common phrases.
* What is still undecided is sorted by a suffix for every byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

_GRAM = 8
# Bytes on each side of an anchor's own that every string it stands for holds as well.
_MARGIN = 12
# Bytes of text whose anchors are found at once; places within them take 24 bits.
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
# Suffixes in a bucket, about, and documents whose suffixes choose the splitters.
_BUCKET = 300_000
_SAMPLE = 5_000
_SUFFIX = "first long, second long, doc_id long, text_hash long, start long, n long"
# Rows that a task hands on at once.
_ROWS = 200_000
_PLACE_COLUMNS = ["doc_id", "text_hash", "start"]
_ORDER = ["first", "second", *_PLACE_COLUMNS]


def anchors(data: bytes, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in ``data``, where its anchor is: the gram inside it with the least hash."""
    grams = np.ndarray(len(data) - _GRAM + 1, dtype="<u8", buffer=data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    wanted, width = length - 2 * _MARGIN - _GRAM + 1, 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    return (least[_MARGIN:len(data) - length + 1 + _MARGIN] & _PLACE).astype(np.int64)


def _tokens(pieces: Iterator[bytes]) -> np.ndarray:
    return np.array(list(map(xxhash.xxh3_64_intdigest, pieces)), dtype=np.uint64).view(np.int64)


def anchored_suffixes(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The suffixes of one text: both tokens, the first string that the anchor stands for, the number of strings, and
    how far behind the first string's start the anchor lies."""
    for start in range(0, len(data) - length + 1, _BLOCK - length + 1):
        block = data[start:start + _BLOCK]
        anchor = anchors(block, length)
        new = np.flatnonzero(np.diff(anchor)) + 1
        low, end = np.r_[0, new], np.r_[new, len(anchor)]
        at = anchor[low]
        near = _tokens(block[a - _MARGIN:a + _GRAM + _MARGIN] for a in at.tolist())
        whole = _tokens(block[a:b] for a, b in zip(low.tolist(), (end + length - 1).tolist()))
        yield near, whole, low + start, end - low, at - low


def halves(data: bytes, n: int, lead: int, length: int) -> Iterator[tuple[bytes, int, bytes]]:
    """Part the ``n`` strings of an anchor, ``lead`` bytes into ``data``, by whether it lies in their second or first half.

    Yields the text around the anchor that all strings of a half hold, whatever their number; where the half starts; and its text.
    """
    middle = length // 2 - _GRAM // 2
    early = min(n, max(0, lead - middle + 1))  # strings whose anchor lies behind their middle
    if early:
        yield data[lead - middle:lead + _GRAM + _MARGIN], 0, data[:early + length - 1]
    if early < n:
        yield data[lead - _MARGIN:lead - middle + 1 + length], early, data[early:n + length - 1]


def multikey_quicksort(tokens: Sequence[np.ndarray]) -> np.ndarray:
    """The order of rows by their tokens: quicksort by the first one, and only rows that tie go on to the next."""
    order = np.argsort(tokens[0])
    tied = np.zeros(len(order), dtype=np.int64)  # rows with the same number tie so far
    places = np.arange(len(order))
    for token, following in zip(tokens, tokens[1:]):
        rows = order[places]
        new = np.r_[True, (tied[1:] != tied[:-1]) | (token[rows][1:] != token[rows][:-1])] if len(rows) else np.zeros(0, bool)
        tied = np.cumsum(new)
        several = np.bincount(tied)[tied] > 1
        places, tied, rows = places[several], tied[several], rows[several]
        order[places] = rows[np.lexsort((following[rows], tied))]
    return order


def _packed(frame: pd.DataFrame) -> np.ndarray:
    """The sort columns as byte strings that sort in the same way."""
    shifted = frame[_ORDER].to_numpy(np.int64) ^ np.int64(-1 << 63)
    return np.ascontiguousarray(shifted.astype(">i8")).view(f"S{8 * len(_ORDER)}").ravel()


def _sorted_bucket(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return None
    bucket = pd.concat(parts, ignore_index=True)
    return bucket.iloc[multikey_quicksort([bucket[c].to_numpy() for c in _ORDER])]


def _groups(*columns: pd.Series) -> np.ndarray:
    """The row at which each row's group of equal neighbours begins."""
    new = np.zeros(len(columns[0]), dtype=bool)
    for values in map(pd.Series.to_numpy, columns):
        new |= np.r_[True, values[1:] != values[:-1]]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _repeats(bucket: pd.DataFrame) -> np.ndarray:
    """Which rows share both tokens with an earlier one; a row delivered twice doesn't repeat itself."""
    leader = _groups(bucket["first"], bucket["second"])
    return np.any([bucket[c].to_numpy()[leader] != bucket[c].to_numpy() for c in _PLACE_COLUMNS], axis=0)


def compare_anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes of a bucket that repeat an earlier one, and those left undecided; only these keep their ``detail``."""
    bucket = _sorted_bucket(batches)
    if bucket is None:
        return
    repeated, near, same = _repeats(bucket), _groups(bucket["first"]), _groups(bucket["first"], bucket["second"])
    several = np.zeros(len(bucket), dtype=bool)
    several[near[same != near]] = True  # the first token goes on with different second ones
    open_ended = (near == 0) | (near == near[-1])  # the next bucket may go on with it
    found = bucket.assign(repeated=repeated)[repeated | several[near] | open_ended]
    yield found.assign(detail=found["detail"].where(~found["repeated"], None))[[*_PLACE_COLUMNS, "n", "detail", "repeated"]]


def compare_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of a bucket that repeat an earlier one; its first and last go along, to be compared across the edges."""
    bucket = _sorted_bucket(batches)
    if bucket is None:
        return
    yield bucket.assign(edge="")[_repeats(bucket)]
    yield bucket.iloc[:1].assign(edge="first")
    yield bucket.iloc[-1:].assign(edge="last")


Rows = Iterator[tuple]


def _deal(source: DataFrame, read: Callable[[pd.DataFrame], Rows], splitters: np.ndarray, detail: str = "") -> DataFrame:
    """The suffixes that ``read`` makes of each batch of rows, moved to the bucket between two splitters."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _frames(batches, read, detail):
            yield frame.assign(bucket=np.searchsorted(splitters, _packed(frame), side="right").astype(np.int32))

    return (source.mapInPandas(number, f"{_SUFFIX}{detail}, bucket int").repartitionById(len(splitters) + 1, F.col("bucket"))
            .drop("bucket"))


def _frames(batches: Iterator[pd.DataFrame], read: Callable[[pd.DataFrame], Rows], detail: str) -> Iterator[pd.DataFrame]:
    """Gather the columns that ``read`` yields piece by piece into frames of many rows."""
    names = [column.split()[0] for column in (_SUFFIX + detail).split(", ")]

    def frame() -> pd.DataFrame:
        columns = [np.concatenate(parts) for parts in zip(*waiting)]
        return pd.DataFrame(dict(zip(names, columns)))

    waiting, rows = [], 0
    for batch in batches:
        for first, second, doc_id, text_hash, *others in read(batch):
            size = len(first)
            waiting.append((first, second, np.full(size, doc_id), np.full(size, text_hash), *others))
            rows += size
            if rows >= _ROWS:
                yield frame()
                waiting, rows = [], 0
    if waiting:
        yield frame()


def _sample(source: DataFrame, read: Callable[[pd.DataFrame], Rows], share: float, detail: str = "") -> np.ndarray:
    """Splitters that part the suffixes of a table into buckets of about equal size, from those of a bounded sample.

    ``source`` holds the sample, ``share`` of all rows, and one in eight of its suffixes counts.
    """
    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _frames(batches, read, detail):
            yield frame[(frame["start"] * 0x9E3779B1 + frame["text_hash"]) % 8 == 0][[c.split()[0] for c in _SUFFIX.split(", ")]]

    packed = np.sort(_packed(source.mapInPandas(thin, _SUFFIX).toPandas()))
    buckets = max(1, round(8 * len(packed) / share / _BUCKET))
    return packed[[len(packed) * i // buckets for i in range(1, buckets)]]


def _read_texts(length: int) -> Callable[[pd.DataFrame], Rows]:
    """The anchored suffixes of whole texts; their detail is the anchor's distance from the first string's start."""
    def read(batch: pd.DataFrame) -> Rows:
        for doc_id, text_hash, data in zip(batch["doc_id"], batch["text_hash"], batch["data"]):
            for first, second, start, n, lead in anchored_suffixes(data, length):
                yield first, second, doc_id, text_hash, start, n, lead

    return read


def _read_halves(length: int) -> Callable[[pd.DataFrame], Rows]:
    """The halves of undecided suffixes; their detail is their text."""
    def read(batch: pd.DataFrame) -> Rows:
        for doc_id, text_hash, data, starts, ns, leads in zip(*[batch[c] for c in ("doc_id", "text_hash", "data", "start", "n", "lead")]):
            found = [(near, text, start + skipped) for start, n, lead in zip(starts.tolist(), ns.tolist(), leads.tolist())
                     for near, skipped, text in halves(data[start:start + n + length - 1], n, lead, length)]
            near, texts, start = zip(*found)
            yield (_tokens(near), _tokens(texts), doc_id, text_hash, np.array(start), np.array([len(t) + 1 - length for t in texts]),
                   np.array([*texts, None], dtype=object)[:-1])

    return read


def _read_strings(length: int) -> Callable[[pd.DataFrame], Rows]:
    """A suffix for each string of undecided halves."""
    def read(batch: pd.DataFrame) -> Rows:
        for doc_id, text_hash, start, n, data in zip(*[batch[c] for c in ("doc_id", "text_hash", "start", "n", "detail")]):
            digests = b"".join([xxhash.xxh3_128_digest(data[i:i + length]) for i in range(n)])
            tokens = np.frombuffer(digests, dtype="<i8").reshape(-1, 2)
            yield tokens[:, 0], tokens[:, 1], doc_id, text_hash, np.arange(start, start + n), np.ones(n, dtype=np.int64)

    return read


def without_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, list[dict]]:
    """The bytes outside all spans, and the spans merged where they touch."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    merged = list(zip(starts[new].tolist(), ends[np.r_[new[1:], True]].tolist()))
    kept = [data[a:b] for a, b in zip([0, *(end for _, end in merged)], [*(start for start, _ in merged), len(data)])]
    return b"".join(kept), [{"start": a, "end": b} for a, b in merged]


def _cut(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(data, []) if start is None else without_spans(data, start, start + n + (length - 1))
                     for data, start, n in zip(batch["data"], batch["start"], batch["n"])]
            yield pd.DataFrame({"doc_id": batch["own_id"], "n_bytes": batch["data"].map(len), "kept": [k for k, _ in found],
                                "removed": [r for _, r in found]})

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 100, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes and the
    ``removed`` spans in bytes.  Texts are compared as UTF-8, so a cut may
    part a character.  Null texts are empty.  Ids are integers.  A row without an id
    comes before all others; of different texts under one id, either may come first.
    Rows that repeat an id and its text are one document, and each gets the same result.
    """
    if length < 2 * _MARGIN + _GRAM:
        raise ValueError(f"length must be at least {2 * _MARGIN + _GRAM}")
    rows = pick(docs, doc_id, text).toDF("own_id", "data")
    texts = rows.select("own_id", F.coalesce(F.col("own_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                        F.encode(F.coalesce("data", F.lit("")), "UTF-8").alias("data")).withColumn("text_hash", F.xxhash64("data"))
    place = ["doc_id", "text_hash"]
    long_enough = texts.where(F.octet_length("data") >= length).select(*place, "data")
    found = "doc_id long, text_hash long, start long, n long, detail {}, repeated boolean"

    every = max(1, docs.count() // _SAMPLE)
    read, detail = _read_texts(length), ", detail long"
    splitters = _sample(long_enough.where(F.pmod("text_hash", F.lit(every)) == 0), read, 1 / every, detail)
    anchored = save_table(_deal(long_enough, read, splitters, detail).mapInPandas(compare_anchored, found.format("long")), "passages")

    undecided = _by_text(anchored.where("not repeated").withColumnRenamed("detail", "lead"), "start", "n", "lead")
    read, detail = _read_halves(length), ", detail binary"
    runs = long_enough.join(undecided, place)
    splitters = _sample(runs.where(F.pmod("text_hash", F.lit(every)) == 0), read, 1 / every, detail)
    halved = save_table(_deal(runs, read, splitters, detail).mapInPandas(compare_anchored, found.format("binary")), "passages")

    read, left = _read_strings(length), halved.where("not repeated")
    share = min(1.0, 100_000 / max(1, left.count()))
    compared = save_table(_deal(left, read, _sample(left.sample(share, 7), read, share))
                          .mapInPandas(compare_strings, _SUFFIX + ", edge string"), "passages")
    # A string that begins a bucket is a repeat if an earlier bucket ends with it.
    last = compared.where("edge = 'last'").groupBy("first", "second").agg(F.min(F.struct(*place, "start")).alias("earlier"))
    across = compared.where("edge = 'first'").join(last, ["first", "second"]).where(F.col("earlier") < F.struct(*place, "start"))

    repeated = [part.select(*place, "start", "n") for part in (
        anchored.where("repeated"), halved.where("repeated"), compared.where("edge = ''"), across)]
    spans = _by_text(reduce(DataFrame.unionByName, repeated), "start", "n")
    kind = rows.schema["own_id"].dataType.simpleString()
    return texts.join(spans, place, "left").select("own_id", "data", "start", "n").mapInPandas(
        _cut(length), f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start long, end long>>")


def _by_text(runs: DataFrame, *columns: str) -> DataFrame:
    """One row per text, with an array of each column."""
    gathered = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return gathered.select("doc_id", "text_hash", *[F.col(f"runs.{name}").alias(name) for name in columns])
