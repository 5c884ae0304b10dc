"""A language model that mixes bit predictions, and the probability it gives each text.

Words are coded in bits, so that the model only ever predicts one bit:

* A dictionary of the most frequent words gets a Huffman code; a text's end and the sign for
  "another word" have codes in it, too. Other words are spelled out byte by byte.
* For each bit, several predictors look up how often it was 0 and 1 in training, each
  under another context: the words, or for spelled words the bytes, before it. A
  context hashes to a slot of a table of fixed size.
* The logits of these predictions are summed with weights, of which a gate picks a set by how
  often two of the contexts have been seen. The weights are learned online by logistic
  regression, block by block. A long text goes on refining its own copy of them.

A word outside the dictionary may still have occurred in training. Its probability
mixes its frequency there with that of its spelling, by absolute discounting.

Counts come from all training texts: those of words as a table that grows with the corpus,
those of bits as tables that every task fills for itself and that are then added up. The
weights come from all training texts, too: each half of them is predicted by the counts of the
other half, and what the tasks learn from their texts is averaged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.common import in_slices, stored

# Words with a code of their own. With their longest length, this bounds the model's size.
DICTIONARY, WORD_BYTES = 1 << 17, 100
# Hashed contexts of words and of spelled bytes; each has a table of 2**SLOT_BITS slots.
WORD_CONTEXTS, BYTE_CONTEXTS = 2, 3
TABLES, PREDICTORS = WORD_CONTEXTS + BYTE_CONTEXTS, BYTE_CONTEXTS + 1
SLOT_BITS = 20
# Dictionary words so frequent that the last of them tells what kind of text this is.
COMMON = 256
# Tokens after which a long text refines the weights, and of short texts scored together.
BLOCK, TOGETHER = 2048, 32_768
# How firmly the fitted weights hold against those of one text.
FIRMNESS = 300.0
COUNTED_BYTES = 40_000_000  # of distinct words that a task holds before it passes them on
PART = 1 << 16  # slots of a table that are added up together

END = b""  # a text's last token; no word is empty
_GATES = 32
_MIX = np.uint32(0x9E3779B1)


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, then the end."""
    return [*(text or b"").lower().split(), END]


def _huffman(counts: list[int]) -> list[str]:
    """The code of each symbol, as a string of 0 and 1."""
    heap = [(n, i) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    parents: list[tuple[int, str]] = [(0, "")] * (2 * len(counts) - 1)
    for joint in range(len(counts), len(parents)):
        (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
        parents[a], parents[b] = (joint, "0"), (joint, "1")
        heapq.heappush(heap, (n + m, joint))
    codes = [""] * len(parents)
    for node in range(len(parents) - 2, -1, -1):
        parent, bit = parents[node]
        codes[node] = codes[parent] + bit
    return codes[:len(counts)]


def _scatter(values: np.ndarray) -> np.ndarray:
    """Spread numbers over all 32 bits."""
    mixed = values.astype(np.uint32) * _MIX
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)


class Code:
    """Bit codes of the symbols: the spelling sign (0), the end, dictionary words, then 256 bytes."""

    def __init__(self, words: list[tuple[bytes, int]], other: int):
        """``words`` are the dictionary's words with their counts, the end first; ``other`` counts the rest."""
        self.numbers = {word: i + 1 for i, (word, _) in enumerate(words)}
        self.counts = np.array([0, *(n for _, n in words)], np.int64)
        codes = _huffman([other + 1, *(n + 1 for _, n in words)])
        self.first_byte = len(codes)
        codes += [format(byte, "08b") for byte in range(256)]
        self.length = np.array([len(c) for c in codes], np.int64)
        self.start = np.cumsum(self.length) - self.length
        # Each bit of a code, and above it the number of the place in the code tree where it is decided.
        bits = np.frombuffer("".join(codes).encode(), np.uint8) & 1
        place, before = np.empty(len(bits), np.uint32), np.zeros(len(codes), np.uint32)
        for d in range(int(self.length.max())):
            at = (self.start + d)[self.length > d]
            place[at] = before[self.length > d]
            before[self.length > d] = _scatter(before[self.length > d] * np.uint32(2) + bits[at] + np.uint32(d + 1))
        self.path = np.unique(place, return_inverse=True)[1].astype(np.uint32) * np.uint32(2) + bits

    def word_stream(self, texts: list[list[bytes]]) -> "Stream":
        """The words of the texts, under the last common word and under the last word."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.numbers.get, chain.from_iterable(texts), repeat(0)), np.int64, sizes.sum())
        at = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        last = _before(numbers, at, 1)
        # The place of the last common word up to each place, carried forward within the text.
        place = np.maximum.accumulate(np.where((last <= COMMON + 1) & (last != 1), np.arange(len(last)), 0))
        common = np.where(place >= np.arange(len(last)) - at, last[place], 0) if len(last) else last
        return Stream(numbers, sizes, [_scatter(common + 1), _scatter(last + 500_000_003)], 0)

    def byte_stream(self, words: list[bytes]) -> "Stream":
        """The bytes of words that are spelled out, under the one, two and four bytes before."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        letters = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        one, two, three, four = (_before(letters, at, i) for i in range(1, 5))
        pair = one * 257 + two
        return Stream(letters + self.first_byte, sizes,
                      [_scatter(one + 1), _scatter(pair + 70_000), _scatter(pair * 66_049 + three * 257 + four + 150_000)],
                      WORD_CONTEXTS)

    def streams(self, texts: list[list[bytes]]) -> "list[Stream]":
        words, flat = self.word_stream(texts), list(chain.from_iterable(texts))
        return [words, self.byte_stream([flat[i] for i in np.flatnonzero(words.symbols == 0).tolist()])]

    def bits(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """The bits of the symbols' codes, the place in the code tree of each, their slots in the
        table of each context, and where each symbol's bits begin."""
        length = self.length[symbols]
        begins = np.cumsum(length) - length
        path = self.path[np.arange(length.sum()) + np.repeat(self.start[symbols] - begins, length)]
        place = path >> np.uint32(1)
        slots = [((np.repeat(c, length) ^ place) * _MIX) >> np.uint32(32 - SLOT_BITS) for c in contexts]
        return path & np.uint32(1), place, slots, begins


@dataclass
class Stream:
    """Symbols to predict, how many belong to each text or word, and a hash of each context."""

    symbols: np.ndarray
    sizes: np.ndarray
    contexts: list[np.ndarray]
    table: int  # that of the first context

    def blocks(self, size: int) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        for begin in range(0, len(self.symbols), size):
            block = slice(begin, begin + size)
            yield block, self.symbols[block], [c[block] for c in self.contexts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes) if len(values) else np.zeros(len(self.sizes))


def _before(values: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
    """The value ``back`` places earlier in the same text or word, plus one; 0 before its start."""
    moved = np.zeros_like(values)
    moved[back:] = values[:-back] + 1
    return np.where(at >= back, moved, 0)


@dataclass
class Mixer:
    """Weights of the predictors for each gate, with the curvature that sets their step."""

    weights: np.ndarray
    curvature: np.ndarray
    settled: bool = False

    @classmethod
    def new(cls) -> "Mixer":
        return cls(np.full((PREDICTORS, _GATES), 0.4, np.float32), np.full((PREDICTORS, _GATES), 50.0))

    @classmethod
    def average(cls, learned: "list[Mixer]") -> "Mixer":
        """One mixer from those of several tasks, each weight by how much a task has learned about it."""
        start = cls.new()
        known = [m.curvature - start.curvature for m in learned]
        total = sum(known, start.curvature)
        moved = sum((k * (m.weights - start.weights) for k, m in zip(known, learned)), np.zeros_like(total))
        return cls((start.weights + moved / np.maximum(total - start.curvature, 1e-9)).astype(np.float32), total)

    def for_text(self) -> "Mixer":
        return Mixer(self.weights.copy(), np.minimum(self.curvature, FIRMNESS), settled=True)

    def log_likelihood(self, bits: np.ndarray, logits: list[np.ndarray], gates: np.ndarray, learn: bool) -> np.ndarray:
        """Natural logarithm of each bit's probability; the weights learn from the bits afterwards."""
        mixed = self.weights[0].take(gates, mode="clip") * logits[0]
        for k in range(1, len(logits)):
            mixed += self.weights[k].take(gates, mode="clip") * logits[k]
        np.clip(mixed, -14, 14, out=mixed)
        sign = bits.astype(np.float32) * 2 - 1
        wrong = np.exp(-sign * mixed)
        found = -np.log1p(wrong)
        if learn:
            wrong /= 1 + wrong
            error = sign * wrong
            for k, logit in enumerate(logits):
                if not self.settled:
                    self.curvature[k] += np.bincount(gates, wrong * (1 - wrong) * logit ** 2, _GATES)
                self.weights[k] += np.bincount(gates, error * logit, _GATES) / (len(logits) * self.curvature[k])
        return found


def _logit(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32)


def slot_values(counts: np.ndarray) -> np.ndarray:
    """One 16-bit number for how often each slot saw a 0 and a 1: the logit in steps of 1/64,
    and in the last two bits how much the slot has seen at all."""
    seen = counts.sum(axis=-1)
    level = (seen > 0).astype(np.int16) + (seen > 3) + (seen > 30)
    return np.clip(np.rint(_logit(counts[..., 0], counts[..., 1]) * 64), -1000, 1000).astype("<i2") * np.int16(4) + level


class Model:
    """What the bit counts of training texts predict, and the weights that mix it."""

    def __init__(self, code: Code, slots: np.ndarray, mixer: Mixer):
        """``slots`` holds the value of each slot of each table."""
        self.code, self.slots, self.mixer = code, slots, mixer
        # Without a context, the counts of dictionary words say how often each bit was 0 and 1.
        times = np.repeat(np.append(code.counts, np.zeros(256, np.int64)), code.length)
        plain = np.bincount(code.path, times, 2 * (int(code.path.max()) // 2 + 1)).reshape(-1, 2)
        self.plain = _logit(plain[:, 0], plain[:, 1])

    def log_likelihood(self, stream: Stream, mixer: Mixer, learn: bool = False, size: int = TOGETHER) -> np.ndarray:
        """log10 of each symbol's probability."""
        found = np.empty(len(stream.symbols))
        for block, symbols, contexts in stream.blocks(size):
            bits, place, slots, begins = self.code.bits(symbols, contexts)
            # All indices are within the tables; with "clip", take() needn't check them first.
            values = [self.slots[stream.table + k].take(slot, mode="clip") for k, slot in enumerate(slots)]
            logits = [self.plain.take(place, mode="clip"), *((v >> 2).astype(np.float32) / np.float32(64) for v in values)]
            gates = ((values[-1] & 3) * 4 + (values[-2] & 3) + (16 if stream.table else 0)).astype(np.intp)
            found[block] = np.add.reduceat(mixer.log_likelihood(bits, logits, gates, learn), begins)
        return found / math.log(10)

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray], list[list[tuple[bytes, float]]]]:
        """log10 of the probability of each text but for the words outside the dictionary,
        the numbers of its words, and each word outside with the log10 of its spelling's probability."""
        scores, numbers, rare = np.zeros(len(texts)), [np.empty(0, np.int64)] * len(texts), [[] for _ in texts]
        long = [i for i, text in enumerate(texts) if len(text) > BLOCK]
        for group in [*([i] for i in long), [i for i, text in enumerate(texts) if len(text) <= BLOCK]]:
            learn = len(texts[group[0]]) > BLOCK if group else False
            mixer, size = (self.mixer.for_text(), BLOCK) if learn else (self.mixer, TOGETHER)
            words = self.code.word_stream([texts[i] for i in group])
            scores[group] = words.sums(self.log_likelihood(words, mixer, learn, size))
            found = []
            for i, of_text in zip(group, np.split(words.symbols, np.cumsum(words.sizes)[:-1])):
                numbers[i] = of_text
                found += [(i, texts[i][at]) for at in np.flatnonzero(of_text == 0).tolist()]
            spelled = self.code.byte_stream([word for _, word in found])
            chances = spelled.sums(self.log_likelihood(spelled, mixer, learn, size))
            for (i, word), chance in zip(found, chances.tolist()):
                rare[i].append((word, chance))
        return scores, numbers, rare


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()),
                                           "n": pa.array(counts.values(), pa.int64())})
    counts: Counter = Counter()
    size = 0
    for batch in in_slices(batches, 100):
        known = len(counts)
        for text in _utf8(batch.column(0)):
            counts.update(tokens(text))
            size += len(text or b"") if len(counts) > known else 0
            known = len(counts)
        if size > COUNTED_BYTES:
            yield batch_of(counts)
            counts, size = Counter(), 0
    yield batch_of(counts)


def _utf8(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _count_bits(code):
    """(part, half, counts): how often each slot of a part of the tables saw a 0 and a 1 in half of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, TABLES, 2 << SLOT_BITS), np.uint32)
        for batch in in_slices(batches, 50):
            texts = [tokens(t) for t in _utf8(batch.column(0))]
            halves = batch.column(1).to_pylist()
            for half in (0, 1):
                for stream in code.value.streams([t for t, h in zip(texts, halves) if h == half]):
                    for _, symbols, contexts in stream.blocks(TOGETHER):
                        bits, _, slots, _ = code.value.bits(symbols, contexts)
                        for k, slot in enumerate(slots, stream.table):
                            np.add.at(counts[half, k], slot * np.uint32(2) + bits, np.uint32(1))
        for half, tables in enumerate(counts):
            for i, part in enumerate(tables.reshape(-1, 2 * PART)):
                if part.any():
                    # The low bytes of all counts, then the next ones: most are zero and compress to nothing.
                    planes = np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T)
                    yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "half": pa.array([half], pa.int32()),
                                                      "counts": pa.array([planes.tobytes()])})
    return count


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, first, second, everything): the values of the part's slots by each half of the texts and by all."""
    sums: dict[int, np.ndarray] = {}
    for batch in in_slices(batches, 1):
        part, half, planes = (column[0].as_py() for column in batch.columns)
        counts = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1, 2)
        sums.setdefault(part, np.zeros((2, PART, 2), np.int64))[half] += counts
    for part, (first, second) in sums.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), **{
            name: pa.array([slot_values(counts).tobytes()])
            for name, counts in (("first", first), ("second", second), ("everything", first + second))}})


def _fit(models):
    """What a task's texts teach about the weights. ``models`` are those that counted each half of the texts."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer.new()
        for batch in in_slices(batches, 50):
            texts, halves = [tokens(t) for t in _utf8(batch.column(0))], batch.column(1).to_pylist()
            for half in (0, 1):
                other = models.value[1 - half]
                for stream in other.code.streams([t for t, h in zip(texts, halves) if h == half]):
                    other.log_likelihood(stream, mixer, learn=True, size=BLOCK)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([mixer.weights.astype("<f4").tobytes()]),
                                          "curvature": pa.array([mixer.curvature.astype("<f8").tobytes()])})
    return fit


def train(texts: DataFrame, counted: DataFrame, total: int, work_dir: str) -> Model:
    """Learn from all ``texts``, whose ``counted`` words sum up to ``total``.

    The weights are fitted to each text with predictors that haven't counted it, as they
    haven't the texts to be scored later. The model then has predictors that count all.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    frequent = stored(counted.where((F.col("n") > 1) & F.length("word").between(1, WORD_BYTES))
                      .orderBy(F.desc("n"), "word").limit(DICTIONARY), f"{work_dir}/dictionary")
    ends = counted.where(F.length("word") == 0).first()
    words = sorted(((bytes(r["word"]), r["n"]) for r in frequent.collect()), key=lambda word: (-word[1], word[0]))
    words.insert(0, (END, ends["n"] if ends else 0))
    code = Code(words, total - sum(n for _, n in words))
    # Copies of a text share a half, so none is predicted by counts of itself.
    halves = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    parts = (halves.mapInArrow(_count_bits(broadcast(code)), "part int, half int, counts binary")
             .repartition("part").mapInArrow(_add_parts, "part int, first binary, second binary, everything binary"))
    first, second, everything = np.zeros((3, TABLES, 1 << SLOT_BITS), "<i2")
    # The tables have a fixed size, whatever was counted.
    for part, *values in parts.collect():
        for slots, value in zip((first, second, everything), values):
            slots.reshape(-1, PART)[part] = np.frombuffer(value, "<i2")
    models = broadcast([Model(code, slots, Mixer.new()) for slots in (first, second)])
    # A hundred weights from each task.
    fitted = halves.mapInArrow(_fit(models), "weights binary, curvature binary").collect()
    mixer = Mixer.average([Mixer(np.frombuffer(bytes(f["weights"]), "<f4").reshape(PREDICTORS, _GATES),
                                 np.frombuffer(bytes(f["curvature"]), "<f8").reshape(PREDICTORS, _GATES)) for f in fitted])
    return Model(code, everything, mixer)


def _score(model):
    """Add to each row what its text alone tells: tokens, sums over dictionary words, and
    the words that need a look at the full counts."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = model.value.code
        logs = np.log10(code.counts + 1.0)
        for batch in in_slices(batches, 50):
            raw = _utf8(batch.column("text"))
            texts = [tokens(text) for text in raw]
            scores, numbers, rare = model.value.score(texts)
            columns = {
                "n_bytes": pa.array([len(text or b"") for text in raw], pa.int64()),
                "n_tokens": pa.array([len(text) for text in texts], pa.int64()),
                "n_common": pa.array([np.count_nonzero(code.counts[n]) for n in numbers], pa.int64()),
                "common_base": pa.array([logs[n].sum() for n in numbers], pa.float64()),
                "common_score": pa.array(scores, pa.float64()),
                "rare": pa.array([[{"word": w, "spelled": p} for w, p in words] for words in rare],
                                 pa.list_(pa.struct({"word": pa.binary(), "spelled": pa.float64()})))}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("in_training"), *columns.values()],
                                             ["doc_id", "in_training", *columns])
    return score


_SCORED = ("n_bytes long, n_tokens long, n_common long, common_base double, common_score double, "
           "rare array<struct<word: binary, spelled: double>>")


def score_texts(docs: DataFrame, training: Column, work_dir: str) -> DataFrame:
    """How probable each text is, by a model learned from the rows that ``training`` selects.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Tokens are words between
    ASCII white space, with A-Z lower-cased, and one end. Returns ``doc_id``, ``in_training``,
    ``n_tokens``, ``n_known`` (those that occur in training), ``train_tokens``, ``base_score`` (log10 of
    the text's probability by word frequency alone, with one added to each count),
    ``score`` (log10 of its probability by the model) and ``bits_per_byte``. A null or empty
    text is only an end. Repeated rows are scored and learned from one by one. A null
    ``training`` counts as false. Without training rows all texts still get a score.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("in_training"))
    learned = rows.where("in_training").select("text")
    counted = stored(learned.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
                     f"{work_dir}/words")
    distinct, total, once, twice = counted.agg(
        F.count("word"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    model = train(learned, counted, total, work_dir)
    known = len(model.code.numbers) - (not model.code.counts[1])
    rare_total, rare_distinct = total - int(model.code.counts.sum()), distinct - known
    # Absolute discounting: each count gives up a part, which all words share by their spelling.
    discount = (once + 1) / (once + 2 * twice + 2)
    unseen = discount * rare_distinct / rare_total if rare_total else 1.0
    schema = T.StructType([*rows.drop("text").schema, *T.StructType.fromDDL(_SCORED)])
    # Ids may repeat; a number given on writing tells the rows apart.
    scored = stored(rows.mapInArrow(_score(spark.sparkContext.broadcast(model)), schema)
                    .withColumn("_row", F.monotonically_increasing_id()), f"{work_dir}/scored")
    # Words outside the dictionary are too many to send their counts to every task.
    chance = F.log10((F.col("n") - discount) / max(rare_total, 1) + unseen * F.pow(F.lit(10.0), "spelled"))
    rare = (scored.select("_row", F.inline("rare")).join(counted, "word", "left").groupBy("_row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.coalesce(chance, F.col("spelled") + math.log10(unseen))).alias("rare_score")))
    both = scored.drop("rare").join(rare, "_row", "left").fillna(0, ["n_rare", "rare_base", "rare_score"])
    return both.select(
        "doc_id", "in_training", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_base") + F.col("rare_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("common_score") + F.col("rare_score")).alias("score"), "n_bytes").withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / F.greatest("n_bytes", F.lit(1))).drop("n_bytes")
