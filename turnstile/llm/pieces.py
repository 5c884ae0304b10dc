"""SentencePiece encoding and decoding for merge-type (BPE) models.

A merge-type encoding is the one sequence of pieces in which no two neighbours
would have been merged differently. So it can be found without merging the text:
an Aho-Corasick automaton gives the longest piece at each position, a piece is
taken if it is compatible with the one before (re-merging the two gives the same
two pieces), and otherwise shorter pieces are tried or the last one is taken
back. A bitfield remembers positions from which no encoding continues.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from turnstile.llm.common import Memo, in_slices

SPACE = "▁"  # stands for a space in pieces
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def model_file(name: str, folder: str | None = None) -> bytes:
    """The model's bytes. The folder may be left to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceModel:
    """Encodes and decodes as the model's own library does, without sampling."""

    def __init__(self, definition: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.ids, self.scores, self._bytes = {}, {}, []
        self.byte_ids = [0] * 256
        for i, piece in enumerate(model.pieces):
            text = b""
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                text = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value] = i
                text = bytes([value])
            elif piece.type == kinds.UNKNOWN:
                text = model.trainer_spec.unk_surface.encode()
            self._bytes.append(text)
        self.crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.newline_alone = not any("\n" in p for p in self.ids)
        self._matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # other pieces never come out of merging
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        # For each prefix of a piece, the longest piece that it starts with.
        self._longest: dict[str, str] = {}
        for piece in self._matches:
            for n in range(1, len(piece) + 1):
                start = piece[:n]
                self._longest[start] = start if start in self._matches else self._longest[start[:-1]]
        self._shorter = {piece: self._longest.get(piece[:-1]) for piece in self._matches}
        self._width = max(map(len, self._longest), default=0)
        self._joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self._compatible = Memo(lambda pair: self.merged(pair[0] + pair[1]) == [*pair])
        alone = re.escape("".join(p for p in self.ids if len(p) == 1))
        self._known = re.compile(f"([{alone}]+)|([^{alone}]+)")
        packed = lambda text: array("I", self.chunk_ids(text)).tobytes()
        self._chunks = Memo(packed, 200_000)
        self._spaced = Memo(lambda word: (  # a mark after a letter that it never merges with is a chunk of its own
            self._spaced[word[:-1]] + self._chunks[word[-1]]
            if word[-2:-1].isalpha() and not word[-1].isalpha() and word[-2:] not in self._joined
            else packed(SPACE + word)), 1_000_000)

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by plain merging: best score first, then leftmost."""
        parts, n = list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        score = lambda i: self.scores.get(parts[i] + parts[after[i]])
        queue = [(-s, i, parts[i] + parts[i + 1]) for i in range(n - 1) if (s := score(i)) is not None]
        heapify(queue)
        while queue:
            _, i, whole = heappop(queue)
            if parts[i] is None or after[i] >= n or parts[i] + parts[after[i]] != whole:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = whole, None, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (s := score(k)) is not None:
                    heappush(queue, (-s, k, parts[k] + parts[after[k]]))
        return [p for p in parts if p is not None]

    def backtracked(self, text: str) -> list[str]:
        """The pieces of ``text``, all of whose characters are pieces themselves."""
        size, width = len(text), self._width
        ahead, longest, shorter, compatible = (
            self._matches.longest_prefix, self._longest, self._shorter, self._compatible)
        open_position = bytearray(b"\1") * (size + 1)
        first_choice: list[str | None] = [None] * size
        taken: list[str] = []
        last = None
        position, piece = 0, longest[text[:ahead(text[:width])]]
        while True:
            while piece:
                end = position + len(piece)
                if open_position[end] and (last is None or compatible[last, piece]):
                    break
                piece = shorter[piece]
            else:
                open_position[position] = 0
                piece = taken.pop()
                last = taken[-1] if taken else None
                position -= len(piece)
                piece = shorter[piece]
                continue
            taken.append(piece)
            if end == size:
                return taken
            last, position, piece = piece, end, first_choice[end]
            if piece is None:
                rest = text[end:end + width]
                piece = first_choice[end] = longest[rest[:ahead(rest)]]

    def chunk_ids(self, text: str) -> list[int]:
        """Ids of a text without a place where merging can't pass, but for unknown characters."""
        ids = []
        for known, unknown in self._known.findall(text):
            if known:
                # Pieces of spaces only share one score, so there merging decides by position.
                ids += map(self.ids.__getitem__,
                           self.merged(known) if SPACE * 2 in known else self.backtracked(known))
            else:
                ids += map(self.byte_ids.__getitem__, unknown.encode("utf-8", "replace"))
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        out = [np.array([self.begin], "<u4").tobytes()]
        if text:
            text = " " + text.replace(SPACE, " ")
            if self.crossing:
                out.append(self._chunks[text.replace(" ", SPACE)])
            else:
                for n, line in enumerate(text.split("\n") if self.newline_alone else [text]):
                    if n:
                        out.append(self._chunks["\n"])
                    if "  " in line or line.endswith(" "):
                        # A run of spaces belongs to the word after it.
                        chunks, run = [], 0
                        for k, word in enumerate(line.split(" ")):
                            run += k > 0
                            if word:
                                chunks.append(SPACE * run + word)
                                run = 0
                        out += map(self._chunks.__getitem__, [*chunks, SPACE * run] if run else chunks)
                    else:
                        first, *words = line.split(" ")
                        if first:
                            out.append(self._chunks[first])
                        out += map(self._spaced.__getitem__, words)
        out.append(np.array([self.end], "<u4").tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin, end and other control ids have none."""
        data = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.removeprefix(b" ").decode("utf-8", "each_byte")


@lru_cache(maxsize=1)
def piece_model(definition: bytes) -> PieceModel:
    """One model for each Python worker, kept between tasks."""
    return PieceModel(definition)


def encode_and_decode(docs: DataFrame, definition: bytes) -> DataFrame:
    """Encode every text and decode its ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers, with the
    begin and end ids) and ``decoded`` (text). A null text counts as empty, which
    gives the two ids alone. Decoding gives the text back, but that U+2581 comes
    out as a space. Rows are handled one by one, so repeated rows and ids are kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(definition)  # one file, about half a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model.value)
        for batch in in_slices(batches, 500):
            ids = [pieces.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([pieces.decode(i) for i in ids], pa.string())],
                ["doc_id", "ids", "decoded"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")
