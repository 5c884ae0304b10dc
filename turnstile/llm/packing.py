"""Vector bin packing of tokenised examples into training sequences.

A sequence has several limits at once: tokens, examples (segments) and tokens
that bear a loss. Examples are placed by the dot-product heuristic: the next one
is the one whose demands, weighted by what the sequence has left, are largest,
so that no limit runs out long before the others. Where no whole example fits,
one is cut, and every sequence but the last few of a task is filled to the end.
What a task has left over is cut into sequences of a power of two, which need no
padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import in_slices
from turnstile.llm.word_ids import word_encoder


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most. ``tokens`` is a power of two.

    By default, examples are as many as fit: fewer would leave room where they are short.
    """

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


class Packer:
    """Fills sequences one after another from a bounded pool of waiting examples.

    An example is (key, start, length, loss): ``length`` tokens from ``start`` on,
    the last ``loss`` of which bear a loss. Pieces come out as
    (key, start, length, sequence, offset).
    """

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.keys: list = []
        self.sizes = np.empty((0, 3), np.int64)  # start, length, loss

    def add(self, examples: list[tuple]) -> None:
        self.keys += [e[0] for e in examples]
        self.sizes = np.vstack([self.sizes, np.array([e[1:] for e in examples], np.int64).reshape(-1, 3)])

    def _fill(self, capacity: int) -> Iterator[tuple]:
        """One sequence of up to ``capacity`` tokens, out of the waiting examples."""
        limits = self.limits
        offset, segments, loss_left = 0, limits.segments, limits.loss_tokens
        start, length, loss = self.sizes.T
        waiting = length > 0
        while offset < capacity and segments and waiting.any():
            room = capacity - offset
            rest = np.array([room / limits.tokens, loss_left / limits.loss_tokens])
            score = rest[0] * length / limits.tokens + rest[1] * loss / limits.loss_tokens
            # With the last segment only an example that fills the room will do.
            fits = waiting & (length <= room) & (loss <= loss_left) & ((segments > 1) | (length == room))
            if fits.any():
                i = int(np.argmax(np.where(fits, score, -1.0)))
                take = int(length[i])
            else:
                # Tokens without a loss come first, so a cut takes all of them before the others.
                most = np.minimum(np.minimum(length, room), length - loss + loss_left)
                i = int(np.argmax(np.where(waiting, most, -1)))
                take = int(most[i])
                if take <= 0:
                    break
            yield self.keys[i], int(start[i]), take, self.sequence, offset
            borne = max(0, take - int(length[i] - loss[i]))
            start[i] += take
            length[i] -= take
            loss[i] -= borne
            waiting[i] = length[i] > 0
            offset, segments, loss_left = offset + take, segments - 1, loss_left - borne
        self.sequence += 1

    def _tidy(self) -> None:
        left = self.sizes[:, 1] > 0
        self.keys = [k for k, more in zip(self.keys, left) if more]
        self.sizes = self.sizes[left]

    def full(self, reserve: int = 0) -> Iterator[tuple]:
        """Sequences while more than ``reserve`` sequences' worth of tokens wait."""
        while self.sizes[:, 1].sum() >= (reserve + 1) * self.limits.tokens:
            yield from self._fill(self.limits.tokens)
        self._tidy()

    def rest(self) -> Iterator[tuple]:
        """All that waits: full sequences, then ever smaller powers of two."""
        yield from self.full()
        while left := int(self.sizes[:, 1].sum()):
            yield from self._fill(min(self.limits.tokens, 1 << (left.bit_length() - 1)))
            self._tidy()


def _pieces(packed: Iterator[tuple], ids: dict, prompts: bool) -> pa.RecordBatch:
    rows = list(packed)
    key, start, length, sequence, offset = zip(*rows) if rows else ((),) * 5
    parts = [ids[k][1][4 * s:4 * (s + n)] for k, s, n in zip(key, start, length)]
    loss = [max(0, s + n - max(s, ids[k][2])) for k, s, n in zip(key, start, length)]
    found = pa.RecordBatch.from_arrays(
        [pa.array([ids[k][0] for k in key], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(parts, pa.binary()), pa.array([len(ids[k][1]) // 4 for k in key], pa.int64()),
         pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(loss, pa.int64())],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "loss_tokens"])
    return found if prompts else found.select(found.schema.names[:-1])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   prompt: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is the definition of a lower-casing word-end BPE (see ``WordEncoder``). Each
    document is its ids followed by ``end_id``, all of which bear a loss. If ``prompt``
    names a column, the ids of its text come first and bear none. Returns
    for each piece ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (binary: little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence, without gaps); with prompts also
    ``loss_tokens`` (so many of the piece's last ids bear a loss).

    Every id is in exactly one piece. A null or empty text is its end id alone.
    Rows with a null or repeated id are packed like any other. Each task packs the
    rows that it reads, a bounded number at a time, so nothing is shuffled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one file of a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        last, ids, row = np.array([end_id], "<u4").tobytes(), {}, 0
        for batch in in_slices(batches, 256):
            added = []
            for doc, text, before in zip(*(column.to_pylist() for column in batch.columns)):
                asked = encoder.encode(before) if before else b""
                ids[row] = (doc, asked + encoder.encode(text) + last, len(asked) // 4)
                size = len(ids[row][1]) // 4
                added.append((row, 0, size, size - len(asked) // 4))
                row += 1
            packer.add(added)
            yield _pieces(packer.full(reserve=16), ids, prompt is not None)
            ids = {k: ids[k] for k in packer.keys}
        yield _pieces(packer.rest(), ids, prompt is not None)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       (F.lit(None) if prompt is None else F.col(prompt)).cast("string").alias("prompt"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long" + (", loss_tokens long" if prompt is not None else ""))
