"""Find licence phrases and notices in texts with a positional rare-token index.

The notices' words are indexed with their positions.  A first pass counts in
how many files each of these words occurs.  The second looks up, for every
notice a file could hold, the rarest of its words there: where two or more
stand at the same distance as in the notice, that stretch of the file is
compared with it, and it counts if the notice's mandatory phrases are there.
The index is as small as the list of notices; the files are read in place,
without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.llm.license_templates import NOTICES, PHRASES

Notice = tuple[str, str, Sequence[str]]

# A-Z become a-z; other ASCII characters that are no letter or digit separate words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def phrase_places(words: Sequence[bytes], phrase: bytes) -> list[int]:
    """The word numbers at which the words of ``phrase`` stand consecutively."""
    line, places, word, counted = b" ".join(words) + b" ", [], 0, 0
    at = line.find(phrase + b" ")
    while at >= 0:
        if at == 0 or line[at - 1] == 32:
            word += line.count(b" ", counted, at)
            counted = at
            places.append(word)
        at = line.find(phrase + b" ", at + 1)
    return places


class NoticeIndex:
    """The notices' words with their positions, and how rare each word is among the files."""

    def __init__(self, notices: Sequence[Notice], files_with: Mapping[bytes, int], rare_words: int, least: float):
        self.notices = [(label, text.encode().split(), [p.encode() for p in phrases]) for label, text, phrases in notices]
        self.required = [{w for p in phrases for w in p.split()} for _, _, phrases in self.notices]
        self.postings = []
        for _, text, _ in self.notices:
            places = defaultdict(list)
            for i, w in enumerate(text):
                places[w].append(i)
            self.postings.append(dict(sorted(places.items(), key=lambda x: (files_with.get(x[0], 0), x[0]))))
        self.rare_words, self.least = rare_words, least

    def find(self, words: Sequence[bytes], distinct: set[bytes]) -> list[dict]:
        """The notices in a file: ``label``, first ``word`` and the share of the notice's words in place."""
        found = []
        for (label, text, phrases), required, postings in zip(self.notices, self.required, self.postings):
            if not required <= distinct:
                continue
            rare = [w for w in postings if w in distinct][:self.rare_words]
            looked_up = set(rare)
            votes = defaultdict(set)
            for i, w in enumerate(words):
                if w in looked_up:
                    for place in postings[w]:
                        votes[i - place].add(w)
            best = None
            for start, agreeing in votes.items():
                if len(agreeing) < min(2, len(rare)):
                    continue
                share = sum(words[start + j] == w for j, w in enumerate(text) if 0 <= start + j < len(words)) / len(text)
                if share >= self.least and (best is None or (-share, start) < best):
                    stretch = words[max(0, start - len(text)):max(0, start) + 2 * len(text)]
                    if all(phrase_places(stretch, p) for p in phrases):
                        best = (-share, start)
            if best:
                found.append({"label": label, "word": max(0, best[1]), "share": -best[0]})
        return found


def files_with_words(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """In how many of all texts each of the ``wanted`` words occurs; no more rows than words come back."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                for w in wanted.intersection(words_of(text)):
                    files[w] += 1
        yield pd.DataFrame({"word": list(files), "files": list(files.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, files long").groupBy("word").agg(F.sum("files"))
    return {bytes(word): files for word, files in counted.collect()}


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  rare_words: int = 6, least: float = 0.6, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licence phrases and notices per document.

    Returns ``doc_id``, ``n_words``, ``phrases`` (every place: label and word
    number from 0, in order) and ``notices`` (per notice its best place, with
    the share of its words that stand there, at least ``least``).  A null text
    has no words.  Each row is read by itself, so repeated rows get equal results.
    """
    rows = pick(docs, doc_id, text).toDF("doc_id", "text")
    files_with = files_with_words(rows, {w.encode() for _, t, _ in notices for w in t.split()})
    index = NoticeIndex(notices, files_with, rare_words, least)
    wanted = [(phrase.encode(), set(phrase.encode().split()), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, places, matches = [], [], []
            for t in batch["text"]:
                words = words_of(t)
                distinct = set(words)
                counts.append(len(words))
                places.append(sorted(({"label": label, "word": i} for phrase, needed, label in wanted
                                      if needed <= distinct for i in phrase_places(words, phrase)),
                                     key=lambda x: (x["word"], x["label"])))
                matches.append(index.find(words, distinct))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counts, "phrases": places, "notices": matches})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(scan, f"doc_id {kind}, n_words long, phrases array<struct<label string, word long>>, "
                                  "notices array<struct<label string, word long, share double>>")
