"""SentencePiece encoding by an Aho-Corasick automaton and a single Viterbi pass, and decoding."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from lintab.llm.tables import map_columns

#: A character without a piece scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Bytes of stretches and their ids that a task remembers, about.
REMEMBERED_BYTES = 128 << 20
#: Pieces hold blanks at their start only and no line ends, so no piece reaches across these cuts.
_STRETCH = re.compile(r"\n| *[^ \n]+| +")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Memory(dict):
    """The ids of stretches, forgotten all at once when they take more than ``REMEMBERED_BYTES``."""

    held = 0

    def add(self, stretch: str, ids: bytes) -> None:
        self[stretch] = ids
        # The objects themselves take about 200 bytes.
        self.held += 200 + 4 * len(stretch) + len(ids)

    def tidy(self) -> None:
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: texts with their scores and ids, the ids of single bytes, and the id of an unknown character."""

    scores: dict[str, tuple[int, float]]
    byte_ids: dict[int, int]
    unknown: int

    @classmethod
    def load(cls, path: str) -> "Pieces":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i).replace("▁", " "): (i, model.get_score(i)) for i in plain}
        return cls(scores, {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}, model.unk_id())

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton()
        for text, (piece, score) in self.scores.items():
            built.add_word(text, (len(text), piece, score))
        built.make_automaton()
        return built

    @cached_property
    def worst(self) -> float:
        return min((score for _, score in self.scores.values()), default=0.0) - UNKNOWN_PENALTY

    @cached_property
    def characters(self) -> frozenset[str]:
        """The characters that are pieces themselves."""
        return frozenset(text for text in self.scores if len(text) == 1)

    @cached_property
    def cuts(self) -> bool:
        """Whether texts can be cut before blanks and around line ends."""
        return not any(" " in text.lstrip(" ") or "\n" in text for text in self.scores)

    def segment(self, text: str) -> list[int]:
        """The ids of the best-scoring sequence of pieces.

        The automaton reports, at each position, all pieces that end there, from
        the longest on along its output links; each may improve the position's
        best score.  A position is final once the automaton has passed it; only then
        may a character without a piece lead on from it.
        """
        best, back = [0.0] + [float("-inf")] * len(text), [(0, 0)] * (len(text) + 1)
        if self.characters.issuperset(text):
            for end, found in self.automaton.iter(text):
                size, _, score = found
                score += best[end + 1 - size]
                if score > best[end + 1]:
                    best[end + 1], back[end + 1] = score, found
            ids, end = [], len(text)
            while end:
                size, piece, _ = back[end]
                ids.append(piece)
                end -= size
            return ids[::-1]
        at = 0

        def pass_to(end: int) -> None:
            for i in range(at, end):
                if text[i] not in self.scores and best[i] + self.worst > best[i + 1]:
                    best[i + 1], back[i + 1] = best[i] + self.worst, (1, -1)

        for end, (size, piece, score) in self.automaton.iter(text) if self.scores else ():
            if at < end:
                pass_to(end)
                at = end
            score += best[end + 1 - size]
            if score > best[end + 1]:
                best[end + 1], back[end + 1] = score, (size, piece)
        pass_to(len(text))

        ids, end = [], len(text)
        while end:
            size, piece = back[end]
            ids.extend([piece] if piece >= 0 else [self.byte_ids.get(b, self.unknown) for b in reversed(text[end - 1].encode())])
            end -= size
        return ids[::-1]

    def encode(self, text: str, known: Memory) -> np.ndarray:
        """The ids of a whole text, after a blank put before it.  ``known`` remembers what stretches gave."""
        if not text:
            return np.zeros(0, np.int32)
        stretches = _STRETCH.findall(" " + text) if self.cuts else [" " + text]
        known.tidy()
        for stretch in stretches:
            if stretch not in known:
                known.add(stretch, np.array(self.segment(stretch), np.int32).tobytes())
        return np.frombuffer(b"".join(map(known.__getitem__, stretches)), np.int32)

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        single = {piece: bytes([b]) for b, piece in self.byte_ids.items()}
        return single | {piece: text.encode() for text, (piece, _) in self.scores.items()}

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding put before it.  Ids without a text give nothing."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode(errors="replace").removeprefix(" ")


def encode_documents(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, decodes`` of every row: its piece ids, and whether they decode to the very text.

    Null and empty texts have no ids.  Repeated rows are encoded one by one.
    With a vocabulary that has all single bytes every text decodes exactly.
    """
    known = Memory()

    def convert(read: dict[str, list]) -> dict:
        texts = [text or "" for text in read["text"]]
        ids = [pieces.encode(text, known) for text in texts]
        sizes = np.array([len(i) for i in ids], np.int64)
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        exact = [pieces.decode(i.tolist()) == text for i, text in zip(ids, texts)]
        return {"doc_id": read["doc_id"], "n_tokens": sizes, "ids": arrays, "decodes": exact}

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_columns(slim, convert, "doc_id long, n_tokens long, ids array<int>, decodes boolean")


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""

    def convert(read: dict[str, list]) -> dict:
        return {"doc_id": read["doc_id"], "text": [pieces.decode(ids or []) for ids in read["ids"]]}

    return map_columns(encoded.select("doc_id", "ids"), convert, "doc_id long, text string")
