"""Repair the role structure of conversations with the cheapest audit of edits.

A sound conversation is empty, or user and assistant take turns after at most
one system message.  A dynamic programme reads a conversation turn by turn and
keeps the cheapest audit, a string of edits, for each place in that structure.
Audits share their beginnings: each is a linked node that names its last edit
and the node before it.  Nodes know their ancestors at distances of powers of
two and a rolling hash of the whole audit, so two audits of equal cost are
compared by searching for the end of their common prefix, in logarithmic
time.  Texts take no part: a task holds a few hundred bytes for each turn of
the conversation at hand, and the texts meet the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import store_numbered
from marketlens.session import save_table

DELETE, INSERT, KEEP, REROLE = "DIKR"
# Places in the structure: nothing yet, after the system message, after a user's turn, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
# The role that an inserted or reassigned turn gets is the only one of user and assistant that fits.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """The last edit of an audit, linked to the audit before it."""

    __slots__ = ("edit", "place", "row", "length", "hash", "up")

    def __init__(self, edit: str, before: Audit | None, place: int, row: int | None = None):
        self.edit, self.place, self.row = edit, place, row
        if before is None:
            self.length, self.hash, self.up = 0, 0, ()
            return
        self.length, self.hash = before.length + 1, (before.hash * _BASE + ord(edit)) % _PRIME
        up, k = [before], 0  # the ancestors 1, 2, 4, ... edits back
        while k < len(up[k].up):
            up.append(up[k].up[k])
            k += 1
        self.up = tuple(up)

    def back(self, steps: int) -> Audit:
        """The audit without its last ``steps`` edits."""
        node = self
        while steps:
            k = steps.bit_length() - 1
            node, steps = node.up[k], steps - (1 << k)
        return node

    def edits(self) -> list[Audit]:
        """All edits in order."""
        nodes, node = [], self
        while node.up:
            nodes.append(node)
            node = node.up[0]
        return nodes[::-1]

    def __str__(self) -> str:
        return "".join(node.edit for node in self.edits())

    def __lt__(self, other: Audit) -> bool:
        shortest = min(self.length, other.length)
        a, b = self.back(self.length - shortest), other.back(other.length - shortest)
        if a.hash == b.hash:
            return self.length < other.length if a is b else str(self) < str(other)
        for k in reversed(range(len(a.up))):  # up to the first edits that differ
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        # Equal beginnings are the same node; others that share a hash have collided.
        return a.edit < b.edit if a.up[0] is b.up[0] else str(self) < str(other)


class Repair:
    """The cheapest audits of one conversation so far, one for each place in the structure."""

    def __init__(self):
        self.best: dict[int, tuple[int, Audit]] = {_START: (0, Audit("", None, _START))}
        self._insert(self.best)

    @staticmethod
    def _offer(best: dict, place: int, cost: int, edit: str, before: Audit, row: int | None) -> bool:
        known = best.get(place)
        if known and known[0] < cost:
            return False
        audit = Audit(edit, before, place, row)
        if known and known[0] == cost and not audit < known[1]:
            return False
        best[place] = (cost, audit)
        return True

    def _insert(self, best: dict) -> None:
        """Insert empty turns where that gives a place more cheaply."""
        waiting = sorted(best, key=lambda place: best[place][0])
        while waiting:
            place = waiting.pop(0)
            cost, audit = best[place]
            if self._offer(best, _NEXT[place], cost + 2, INSERT, audit, None):
                waiting.append(_NEXT[place])

    def read(self, initial: str, unusable: bool, truncated: bool, row: int) -> None:
        """Take the next turn: ``unusable`` ones must go, ``truncated`` ones cost 1 if they stay."""
        best: dict[int, tuple[int, Audit]] = {}
        for place, (cost, audit) in self.best.items():
            self._offer(best, place, cost + 3, DELETE, audit, row)
            if not unusable:
                if (place, initial) in _AFTER:
                    self._offer(best, _AFTER[place, initial], cost + truncated, KEEP, audit, row)
                self._offer(best, _NEXT[place], cost + 2 + truncated, REROLE, audit, row)
        self._insert(best)
        self.best = best

    def result(self) -> tuple[int, Audit]:
        """The cost and the audit that leave a sound conversation."""
        return min(self.best[place] for place in (_START, _ASSISTANT) if place in self.best)


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audit the conversations of a partition, sorted by conversation and turn: one row for each, and one for each edit."""
    def turns():
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    out: list[tuple] = []
    for number, found in groupby(turns(), key=lambda r: r[0]):
        repair, seen = Repair(), set()
        blank = duplicate = truncated = illegal = distinct = 0
        first = last = before = None
        for _, turn, role, text, is_blank, is_cut, row in found:
            if turn is not None and turn == turn and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            repeated = not is_blank and (role, text) in seen
            seen.add((role, text))
            cut = is_cut and not is_blank and not repeated
            blank, duplicate, truncated = blank + is_blank, duplicate + repeated, truncated + cut
            initial = role[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            repair.read(initial, is_blank or repeated, cut, row)
        cost, audit = repair.result()
        gaps = 0 if first is None else int(last - first) + 1 - distinct
        out.append((number, 0, str(audit), None, None, gaps, blank, duplicate, truncated, illegal, cost))
        for step, node in enumerate(audit.edits(), 1):
            role = _ROLES[node.place] if node.edit in (INSERT, REROLE) else None
            out.append((number, step, node.edit, role, node.row, *[None] * 6))
            if len(out) >= 20_000:
                yield _frame(out)
                out = []
    yield _frame(out)


_AUDIT = ("conversation binary, step long, audit string, role string, row long, gaps long, blank long, duplicate long, "
          "truncated long, illegal long, cost long")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[part.split()[0] for part in _AUDIT.split(", ")])
    return frame.astype({name: "Int64" for name in frame.columns[4:]})


class RepairedConversations:
    """The result of :func:`repair`.

    ``audits`` has one row per conversation: ``conv_id``, ``gaps`` in the
    turn numbers, the number of ``blank``, ``duplicate`` and ``truncated``
    turns (each turn's first fault counts), ``illegal`` pairs of neighbouring
    roles, ``cost`` and ``audit``.  ``turns`` has the repaired conversations:
    ``conv_id``, ``step`` (the place in the audit), ``role`` and ``text``.
    """

    def __init__(self, audits: DataFrame, turns: DataFrame):
        self.audits, self.turns = audits, turns


def repair(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> RepairedConversations:
    """Find each conversation's cheapest audit and apply it.

    Edits, by their initials: keep a turn (no cost), reassign its role to user
    or assistant (2), delete it (3) and insert an empty turn (2).  Blank turns
    and those that repeat a role and text from further up must be deleted;
    texts cut off before their end cost 1 if they stay.  Of audits that cost the same
    the first in ASCII order counts.

    Null roles and texts count as one space, turns without a number come
    first, and turns that share a number follow by role and text.  Rows
    without a conversation id form one conversation.
    """
    names = [conversations.columns.index(name) for name in (conv_id, turn, role, text)]
    rows = store_numbered(conversations, "repair").select(
        *[F.col(f"_{i}").alias(name) for i, name in zip(names, ("conv_id", "turn", "role", "text"))], "_row")
    rows = rows.withColumn("role", F.coalesce("role", F.lit(" "))).withColumn("text", F.coalesce("text", F.lit(" ")))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    # The digest of the id is the same for every type of id, and tells null from all others.
    marks = rows.select(_key("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"), "role",
                        F.unhex(F.md5("text")).alias("text"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"), "_row")
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text", "_row"]
    found = save_table(marks.repartition("conversation").sortWithinPartitions(*order).mapInPandas(_audit, _AUDIT), "repair")
    ids = rows.select("conv_id").distinct().withColumn("conversation", _key("conv_id"))
    audits = found.where("step = 0").join(ids, "conversation").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    kept = found.where("step > 0 and audit in ('K', 'R')").select("step", F.col("role").alias("new_role"), F.col("row").alias("_row"))
    inserted = (found.where("step > 0 and audit = 'I'").join(ids, "conversation")
                .select("conv_id", "step", "role", F.lit("").alias("text")))
    turns = (rows.join(kept, "_row").select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text")
             .unionByName(inserted))
    return RepairedConversations(audits, turns)


def _key(column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` a line; read turn by turn, never held as a whole."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest_so_far, out = None, None, []
        for batch in batches:
            for conversation, line in zip(batch["conversation"], batch["line"]):
                if conversation != now:
                    if now is not None:
                        out.append((now, digest_so_far.hexdigest()))
                    now, digest_so_far = conversation, hashlib.sha256()
                else:
                    digest_so_far.update(b"\n")
                digest_so_far.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(out, columns=["conversation", "sha256"])
            out = []
        if now is not None:
            yield pd.DataFrame([(now, digest_so_far.hexdigest())], columns=["conversation", "sha256"])

    lines = turns.select(_key("conv_id").alias("conversation"), "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = (lines.repartition("conversation").sortWithinPartitions("conversation", "step")
               .mapInPandas(digest, "conversation binary, sha256 string"))
    ids = turns.select("conv_id").distinct().withColumn("conversation", _key("conv_id"))
    return ids.join(digests, "conversation").select("conv_id", "sha256")
