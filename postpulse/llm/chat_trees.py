"""Chat formatting on a prefix tree.

Conversations that begin with the same turns share them. Sorted by their
turns, the conversations are the leaves of a prefix tree in depth-first order,
so one pass that remembers only the current path builds the tree: a turn is
formatted and tokenised once, where it first appears. A tree is a sequence of
ids with, for each turn, the position ids it has in its conversations and the
intervals of the sequence it may attend to (its ancestors). Trees are closed
at ``TREE_IDS`` ids and the path is then written again, so neither a first
turn that a third of all conversations share nor one conversation said by
many needs a single task.

A turn reads ``<|role|>``, a line break, its text, ``<|end|>``, a line break.
Texts that hold ``<|`` get a backslash inside it, and one more where they have
some already, so that no text can open or close a turn and every text can be
read back.

Defined results: a null role or text counts as empty; turns that share a
number are ordered by role and text, repeats included; conversations of equal
turns share one leaf; an empty table gives no trees. The turns of one
conversation are held together; columns beyond the four are left alone.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import text_of
from postpulse.llm.tokens import text_from, token_ids, tokenizer_definition

TREE_IDS = 16_384
LEARNED_ROLE = "assistant"
END = "<|end|>\n"
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

TREES = """ids array<int>, position_ids array<int>, loss_mask array<boolean>,
turns array<struct<first: int, last: int, attends: array<struct<first: int, last: int>>>>,
conversations array<struct<conv_id: bigint, turn: int>>"""
READ_BACK = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def header(role: str) -> str:
    """The role as JSON text without bars, so that it ends where it should."""
    return "<|" + json.dumps(role)[1:-1].replace("|", "\\u007c") + "|>\n"


def role_of(written: str) -> str:
    return json.loads(f'"{written}"')


def conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation, its turns in order."""
    turn = F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text"))
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    return held.select(F.col("conv_id").cast("long"), path.alias("path"), F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))


class Tree:
    """One tree while it grows; ``path`` holds the turns from the root on."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.turns: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int]] = []
        self.size = 0

    def add(self, conv_id: int, turns: list[tuple[str, str]], definition: bytes) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parts = [token_ids(p, definition) for p in (header(role), escape(text), END)]
            start = self.path[-1][2] if self.path else 0
            length = sum(map(len, parts))
            attends: list[dict] = []
            if self.path:
                parent = self.turns[self.path[-1][1]]
                attends = [dict(a) for a in parent["attends"]]
                if attends and attends[-1]["last"] == parent["first"]:
                    attends[-1]["last"] = parent["last"]
                else:
                    attends.append({"first": parent["first"], "last": parent["last"]})
            self.ids += parts
            self.positions.append(np.arange(start, start + length, dtype="int32"))
            self.loss.append(np.repeat([False, role == LEARNED_ROLE, False], list(map(len, parts))))
            self.turns.append({"first": self.size, "last": self.size + length, "attends": attends})
            self.size += length
            self.path.append(((role, text), len(self.turns) - 1, start + length))
        self.leaves.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> dict:
        joined = lambda parts, kind: np.concatenate(parts).astype(kind)
        return {
            "ids": joined(self.ids, "int32"), "position_ids": joined(self.positions, "int32"), "loss_mask": joined(self.loss, bool),
            "turns": self.turns, "conversations": self.leaves,
        }


def grow(batches: Iterator[pd.DataFrame], definition: bytes, limit: int) -> Iterator[pd.DataFrame]:
    tree = Tree()
    for batch in batches:
        for conv_id, turns in zip(batch.conv_id, batch.turns):
            turns = [(t["role"], t["text"]) for t in turns]
            apart = tree.path and tree.path[0][0] != turns[0]
            if tree.leaves and (tree.size >= limit or len(tree.leaves) >= limit or (apart and tree.size >= limit // 4)):
                yield pd.DataFrame([tree.row()])
                tree = Tree()
            tree.add(conv_id, turns, definition)
    if tree.leaves:
        yield pd.DataFrame([tree.row()])


def format_trees(rows: DataFrame, definition: bytes, limit: int = TREE_IDS) -> DataFrame:
    """Trees of the conversations in ``rows`` (conv_id, turn, role, text)."""
    ordered = conversations(rows).orderBy("path", "conv_id").drop("path")
    return ordered.mapInPandas(partial(grow, definition=definition, limit=limit), TREES)


def read(batches: Iterator[pd.DataFrame], definition: bytes) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in READ_BACK.split(", ")]
    for batch in batches:
        for tree in batch.itertuples():
            known: dict[int, tuple] = {}
            rows = []
            for leaf in tree.conversations:
                at = leaf["turn"]
                if at not in known:
                    own = tree.turns[at]
                    spans = [(a["first"], a["last"]) for a in own["attends"]] + [(own["first"], own["last"])]
                    ids = np.concatenate([tree.ids[a:b] for a, b in spans])
                    loss = np.concatenate([tree.loss_mask[a:b] for a, b in spans]).astype("int8")
                    edges = np.flatnonzero(np.diff(loss, prepend=0, append=0)).reshape(-1, 2)
                    formatted = text_from(ids, definition)
                    turns = [(role_of(r), unescape(t)) for r, t in TURN.findall(formatted)]
                    learned = "".join(unescape(text_from(ids[a:b], definition)) for a, b in edges)
                    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
                    known[at] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(formatted))
                rows.append((leaf["conv_id"], *known[at]))
            yield pd.DataFrame(rows, columns=columns)


def read_back(trees: DataFrame, definition: bytes) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss
    mask, both taken from the trees alone."""
    return trees.mapInPandas(partial(read, definition=definition), READ_BACK)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations as trees and read each one back."""
    definition = tokenizer_definition()
    return read_back(format_trees(rows, definition), definition)
