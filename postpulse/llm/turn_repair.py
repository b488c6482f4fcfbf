"""Repair of the turn structure of conversations, with the cheapest audit.

A sound conversation has at most one system turn, at its start, and then user
and assistant turns by turns, the assistant last. Each damaged one is mended
by the cheapest list of edits: keep a turn, give it another role, delete it or
insert an empty one. Blank turns and repeated ones must go; a turn that breaks
off may stay at a price. Of equally cheap lists the one that reads first in
ASCII order (Delete, Insert, Keep, Rerole) counts.

The search goes through the turns once and keeps the best list of edits for
each role that the mended conversation may end with so far. Lists share their
beginnings: an edit is a node that links to the one before it, to the ones 2,
4, 8... before it, and holds a hash of all up to it. Where two lists cost the
same, jumps over equal hashes lead to their first difference, and the nodes
before it must be one and the same, or the lists are read edit by edit.

The turns of a conversation pass through one task in order, as the hash of the
mended text needs them so, but they aren't held: as soon as all lists agree on
their beginning, it is written out and forgotten.

Defined results: a null role or text counts as one space; turns that share a
number are ordered by role and text; turns without a number come first, those
without a conversation take no part; an empty table gives an empty result;
other columns are left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# The price of each edit, and of a turn that breaks off and stays.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF = 3
GAPS = "\t\n\x0b\x0c\r "
FOLLOWS = {"su", "ua", "au"}
# What a role given by an edit is after each last role; "" is the start.
NEXT_ROLE = {"": "user", "s": "user", "a": "user", "u": "assistant"}
SETTLE_EVERY = 1024
PRIME = 2**61 - 1

AUDITS = """conv_id bigint, turns bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint,
illegal bigint, cost bigint, audit string, repaired_sha256 string"""


class Edit:
    """The last edit of a list; ``back[i]`` is the one 2**i before it."""

    __slots__ = ("back", "depth", "hash", "name")

    def __init__(self, before: Edit | None, name: str) -> None:
        self.name = name
        self.back: list[Edit] = []
        if before is None:
            self.depth, self.hash = 0, 0
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * 257 + ord(name)) % PRIME
        far, i = before, 0
        while True:
            self.back.append(far)
            if i >= len(far.back):
                break
            far, i = far.back[i], i + 1

    def at(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node

    def since(self, depth: int) -> list[str]:
        """The names of the edits after the first ``depth``."""
        names, node = [], self
        while node.depth > depth:
            names.append(node.name)
            node = node.back[0]
        return names[::-1]


def reads_first(one: Edit, other: Edit) -> bool:
    """Whether the list that ends with ``one`` comes before the other's."""
    depth = min(one.depth, other.depth)
    a, b = one.at(depth), other.at(depth)
    if a is b:
        return one.depth < other.depth
    for i in reversed(range(len(a.back))):
        if i < len(a.back) and a.back[i].hash != b.back[i].hash:
            a, b = a.back[i], b.back[i]
    if a.hash != b.hash and a.back[0] is b.back[0]:
        return a.name < b.name
    return one.since(0) < other.since(0)


class Repair:
    """One conversation while its turns arrive."""

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, ""))}
        self.waiting: list[tuple[str, str]] = []
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.last_role = ""
        self.turns = self.illegal = self.numbers = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_number: int | None = None
        self.last_number: int | None = None
        self.initial: str | None = None

    def offer(self, best: dict[str, tuple[int, Edit]], role: str, cost: int, before: Edit, name: str) -> None:
        """Take the longer list if it is the best that ends with ``role``."""
        known = best.get(role)
        if known is None or cost <= known[0]:
            node = Edit(before, name)
            if known is None or cost < known[0] or reads_first(node, known[1]):
                best[role] = cost, node

    def insert(self) -> None:
        """Two turns inserted in a row are the most that can help."""
        for _ in range(2):
            for role, (cost, node) in list(self.best.items()):
                self.offer(self.best, NEXT_ROLE[role][0], cost + COST[INSERT], node, INSERT)

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        self.turns += 1
        if number is not None and number != self.last_number:
            self.numbers += 1
            self.last_number = number
            self.first_number = number if self.first_number is None else self.first_number
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in FOLLOWS
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.insert()
        after: dict[str, tuple[int, Edit]] = {}
        stays = BROKEN_OFF if fault == "truncated" else 0
        for last, (cost, node) in self.best.items():
            self.offer(after, last, cost + COST[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            due = NEXT_ROLE[last][0]
            self.offer(after, due, cost + stays + COST[REROLE], node, REROLE)
            if role[:1] == due or (role[:1] == "s" and last == ""):
                self.offer(after, role[:1], cost + stays + COST[KEEP], node, KEEP)
        self.best = after
        self.waiting.append((role, text))
        if self.turns % SETTLE_EVERY == 0:
            self.settle()

    def write(self, names: list[str]) -> None:
        """Carry out edits that no later turn can change."""
        turns = iter(self.waiting)
        for name in names:
            role, text = ("", "") if name == INSERT else next(turns)
            if name == DELETE:
                continue
            role = role if name == KEEP else NEXT_ROLE[self.last_role]
            self.digest.update(f"{chr(10) if self.last_role else ''}{role}:{text}".encode())
            self.last_role = role[:1]
        self.waiting = list(turns)
        self.audit += names

    def settle(self) -> None:
        """Write what all lists begin with, and link the rest anew."""
        ends = [node for _, node in self.best.values()]
        shared = min(node.depth for node in ends)
        while len({id(node.at(shared)) for node in ends}) > 1:
            shared -= 1
        if not shared:
            return
        self.write(ends[0].at(shared).since(0))
        anew = {id(ends[0].at(shared)): Edit(None, "")}
        for role, (cost, node) in self.best.items():
            rest = []
            while id(node) not in anew:
                rest.append(node)
                node = node.back[0]
            linked = anew[id(node)]
            for old in reversed(rest):
                linked = anew[id(old)] = Edit(linked, old.name)
            self.best[role] = cost, linked

    def result(self, conv_id: int) -> dict:
        self.insert()
        sound = [self.best[role] for role in ("", "a") if role in self.best]
        cost, node = sound[0]
        if len(sound) > 1 and (sound[1][0] < cost or (sound[1][0] == cost and reads_first(sound[1][1], node))):
            cost, node = sound[1]
        self.write(node.since(0))
        span = 0 if self.first_number is None else self.last_number - self.first_number + 1
        return {
            "conv_id": conv_id, "turns": self.turns, "gaps": span - self.numbers, **self.faults, "illegal": self.illegal,
            "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }


def repair_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mend conversations whose turns arrive together and in order."""
    current, repair = None, None
    for batch in batches:
        done = []
        numbers = batch.turn.astype(object).where(batch.turn.notna(), None)
        for conv_id, number, role, text, fault in zip(batch.conv_id, numbers, batch.role, batch.text, batch.fault):
            if repair is None or conv_id != current:
                if repair:
                    done.append(repair.result(current))
                current, repair = conv_id, Repair()
            repair.add(None if number is None else int(number), role, text, fault)
        if done:
            yield pd.DataFrame(done)
    if repair:
        yield pd.DataFrame([repair.result(current)])


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first fault of each: ``blank``, ``duplicate`` (role
    and text stood earlier in the conversation) or ``truncated`` (ends without
    a mark that closes a sentence)."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.rtrim(F.col("text"), F.lit(GAPS))
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return turns.withColumn("fault", fault)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and names of the edits that mend
    it, and the SHA-256 of its mended turns."""
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    turns = with_faults(rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), space("role"), space("text")).filter("conv_id IS NOT NULL"))
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return in_order.mapInPandas(repair_sorted, AUDITS)
