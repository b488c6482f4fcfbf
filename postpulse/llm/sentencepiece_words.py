"""SentencePiece encoding and decoding with a shared-prefix Viterbi pass.

A text is marked (spaces become U+2581) and split where a word starts. The
distinct marked words of a batch are sorted, which lays them out as a trie
walked depth first, and the forward pass keeps one state for each character
of the current path. A word takes over the states of the prefix it shares
with the word before it and works out only the rest.

The forward state of a prefix is the last piece of its best segmentation.
For a BPE vocabulary, where the best segmentation is the one the merges
give, a piece can follow another exactly when merging the two together gives
them back; the state is the only piece that fits in this way. The ids are
therefore those of the sentencepiece library.

For BPE models that normalise nothing and put a space before the text.
Defined results: a null or empty text has no ids; characters without a piece
become their UTF-8 bytes; repeated rows are encoded alike; decoding gives the
text back, but for marks it holds itself, which come back as spaces.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import table, text_of

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
KEPT_WORDS = 500_000
SCHEMA = "doc_id bigint, ids array<int>, n_ids bigint, restored boolean"


class Vocabulary:
    """Pieces, scores and ids of a model, and the words encoded so far."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # Lengths, longest first, to try after three given characters.
        lengths = defaultdict(lambda: {2, 1})
        for piece in self.ids:
            if len(piece) > 2:
                lengths[piece[-3:]].add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that run across the start of a word")
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Work out whether ``piece`` can follow ``before`` ("" at the start)."""
        if len(self.follows) > 2 * KEPT_WORDS:
            self.follows.clear()
        fits = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.follows[before, piece] = fits
        return fits

    def learn(self, words: set[str]) -> None:
        """Encode new words along the trie of all of them."""
        path, states = "", [""]
        lengths, known, follows = self.lengths.get, self.ids, self.follows
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths(word[max(0, end - 3) : end], (2, 1)):
                    if length > end:
                        continue
                    piece, before = word[end - length : end], states[end - length]
                    if length == 1 or piece in known:
                        fits = follows.get((before, piece))
                        if self.fits(before, piece) if fits is None else fits:
                            states.append(piece)
                            break
            path, end, ids = word, len(word), []
            while end:
                piece = states[end]
                i = self.ids.get(piece)
                if i is not None:
                    ids.append(i)
                else:
                    ids += [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.words[word] = ids[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        self.learn(set().union(*split).difference(self.words))
        return [[i for word in words for i in self.words[word]] for words in split]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(MARK, " ")[1:]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_batches(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    vocab = vocabulary(model)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at : at + 1000]
            ids = vocab.encode(list(part.text))
            same = [vocab.decode(i) == t for i, t in zip(ids, part.text)]
            yield pd.DataFrame({"doc_id": part.doc_id, "ids": ids, "n_ids": list(map(len, ids)), "restored": same})


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every text of ``docs``, and whether decoding them restored it."""
    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInPandas(partial(encode_batches, model=model), SCHEMA)


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode(table(spark, folder, "documents"), model_bytes())
