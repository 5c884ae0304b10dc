"""Document quality without labels: heuristic labellers, their accuracies, a linear scorer.

Each labeller votes good, bad or nothing on a document. Expectation-maximisation
over the vote patterns of all documents estimates how often each labeller is
right, and so how likely a document is good given its votes. These posteriors
then train a hashed linear scorer on word shapes, which generalises beyond the
labellers' thresholds and scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import Memo, in_slices, stored

SAMPLE_DOCS = 12_000  # the scorer is trained on so many documents, chosen by a hash of their id
BUCKETS = 1 << 12
FEW_WORDS, FEW_CHARS = 12, 100
LONG_WORD = 40
LABELLERS = ("repeated_words", "few_distinct_words", "odd_marks", "separators", "capitals", "letters", "word_length")

# Letters of scripts that put no spaces between words, and the marks and spaces after them.
_UNSPACED = re.compile("([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,4})"
                       "[\u3000-\u3004\u3008-\u303f\uff00-\uff0f\uff1a-\uff20\\s]*")


def words_of(text: str) -> list[str]:
    """What stands between white space; four letters at a time where a script has no spaces."""
    return (text if text.isascii() else _UNSPACED.sub(r"\1 ", text)).split()


def measure(text: str | None) -> tuple[float, ...]:
    """What the labellers judge: the shares of neighbouring words that are equal, of distinct
    words (against what is usual for the length), of marks that prose lacks, of lone
    separators, of capitals and of words of letters only; and the mean length of words."""
    text = text or ""
    words = words_of(text)
    n = len(words)
    if not n:
        return (0.0,) * 7
    size = len(text) - text.count(" ")
    lower = sum(map(str.islower, words))
    marks = sum(map(text.count, ("!!", "#", "%", "&", "*", "$", "@@", "~", "^", "=")))
    bars = sum(map(text.count, (" |", "| ", " >", " »", "•", "\t")))
    upper = sum(map(str.isupper, words)) if lower < 0.5 * n else 0
    return (sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.85, marks / n, bars / n, upper / n,
            sum(map(str.isalpha, words)) / n, size / n)


def votes(text: str | None) -> tuple[int, ...]:
    """+1 good, -1 bad, 0 no opinion; in the order of ``LABELLERS``.

    An empty text is bad, and so is one of which most isn't words, as with encoded data
    or minified code. Of a short text, shares say little, so there is no opinion.
    """
    text = text or ""
    repeated, distinct, marks, bars, upper, alpha, length = measure(text)
    if not length or length >= 16 and len(text) >= 16 * FEW_WORDS:
        return (-1,) * len(LABELLERS)
    if len(text.split(maxsplit=FEW_WORDS)) < FEW_WORDS and len(words_of(text)) < FEW_WORDS:
        return (0,) * len(LABELLERS)
    judge = lambda bad, good: -1 if bad else int(good)
    return (judge(repeated > 0.15, repeated < 0.05), judge(distinct < 0.25, distinct > 0.5),
            judge(marks > 0.15, marks < 0.02), judge(bars > 0.15, bars < 0.02),
            judge(upper > 0.3, upper < 0.05), judge(alpha < 0.65, alpha > 0.75),
            judge(not 2 < length < 16, 3 < length < 12))


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray, passes: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """EM for vote patterns (rows of -1, 0, 1) that occur ``counts`` times.

    Returns for good and for bad documents each labeller's probabilities of the
    votes -1, 0 and 1, and the share of good documents. Starts from the majority.
    """
    one_hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = 1 / (1 + np.exp(-2.0 * (patterns.sum(axis=1) - 2 * (patterns < 0).sum(axis=1))))
    for _ in range(passes):
        tables = []
        for weight in (good * counts, (1 - good) * counts):
            tables.append((np.einsum("p,plv->lv", weight, one_hot) + 0.5) / (weight.sum() + 1.5))
        share = ((good * counts).sum() + 1) / (counts.sum() + 2)
        logs = [np.einsum("plv,lv->p", one_hot, np.log(t)) + np.log(p) for t, p in zip(tables, (share, 1 - share))]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return tables[0], tables[1], share


def posterior(patterns: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """How likely documents with these votes are good."""
    good, bad, share = model
    row = np.arange(patterns.shape[1])
    gap = np.log(bad[row, patterns + 1]).sum(axis=1) - np.log(good[row, patterns + 1]).sum(axis=1)
    return 1 / (1 + np.exp(np.clip(gap + np.log((1 - share) / share), -50, 50)))


_KINDS = str.maketrans({chr(c): "A" if chr(c).isupper() else "a" if chr(c).isalpha() else "0"
                        for c in range(0x250) if chr(c).isalnum()})
_RUNS = re.compile(r"([Aa0])\1+")


def _shape(word: str) -> int:
    """The bucket of a word's shape: letters and digits as runs of their kind, marks as they are.

    A single mark of prose at the end makes no difference.
    """
    kinds = _RUNS.sub(r"\1", word.translate(_KINDS))
    if len(kinds) > 1 and kinds[-1] in ".,;:?" and kinds[-2].isalpha():
        kinds = kinds[:-1]
    return xxhash.xxh32_intdigest(kinds.encode("utf-8", "replace")) % (BUCKETS - 128)


_SHAPES = Memo(_shape, 300_000)


_DIGITS, _CAPITALS = b"0123456789", bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _character_steps(text: str, words: list[str], size: int) -> Iterator[int]:
    """The length of words and the shares of characters in long words, of digits, capitals and marks."""
    yield BUCKETS - 128 + min(8, int(2 * np.log2(size / len(words))))  # 16 characters and more are alike
    yield BUCKETS - 112 + min(5, int(10 * sum(n for n in map(len, words) if n > LONG_WORD) / size))
    data = text.encode("utf-8", "replace")
    for i, kind in enumerate((_DIGITS, _CAPITALS, _MARKS)):
        yield BUCKETS - 96 + 11 * i + int(10 * (len(data) - len(data.translate(None, kind))) / len(data))


def features(text: str | None) -> dict[int, float]:
    """Hashed shares of word shapes; the last buckets hold what kinds of characters there are,
    how long words are and how much is repeated, in steps."""
    text = text or ""
    words = words_of(text)
    if not words:
        return {BUCKETS - 1: 1.0}
    shapes = (_SHAPES[w] if len(w) <= LONG_WORD else _shape(w) for w in words)  # long words hardly come again
    buckets, n = np.unique(np.fromiter(shapes, np.int64, len(words)), return_counts=True)
    size = sum(map(len, words))
    certain = (size / (size + FEW_CHARS)) ** 2  # little text says little
    found = dict(zip(buckets.tolist(), (n / len(words) * certain).tolist()))
    # One number or key is a large share of a short text, so these need more of it.
    found |= dict.fromkeys(_character_steps(text, words, size), (size / (size + 4 * FEW_CHARS)) ** 2)
    if len(words) < FEW_WORDS:
        return found
    found[BUCKETS - 64 + int(10 * sum(map(eq, words, words[1:])) / len(words))] = 1.0
    found[BUCKETS - 48 + int(min(1.0, len(set(words)) / len(words) ** 0.85) * 10)] = 1.0
    return found


def train_scorer(rows: list[dict[int, float]], targets: np.ndarray, passes: int = 300) -> np.ndarray:
    """Logistic regression on soft targets.

    The weight of bucket ``BUCKETS`` is the constant. It stays at the odds of a
    document of which nothing is known, so that little text means little change.
    """
    width = BUCKETS + 1
    row = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    column = np.fromiter((c for r in rows for c in (*r, BUCKETS)), np.int64, len(row))
    value = np.fromiter((v for r in rows for v in (*r.values(), 1.0)), float, len(row))
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    known_good = np.clip(targets.mean(), 0.6, 0.95)
    weights[BUCKETS] = np.log(known_good / (1 - known_good))
    for step in range(1, passes + 1):
        score = 1 / (1 + np.exp(-np.bincount(row, weights[column] * value, len(rows))))
        slope = np.bincount(column, (score - targets)[row] * value, width) / len(rows) + 1e-5 * weights
        slope[BUCKETS] = 0.0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return weights


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = pa.array([votes(text) for text in batch.column(1).to_pylist()], pa.list_(pa.int8()))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "votes"])


def train_quality_model(docs: DataFrame, work_dir: str) -> np.ndarray | None:
    """The scorer's weights; None if there are no documents."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    voted = stored(texts.mapInArrow(_vote, "doc_id long, votes array<tinyint>"), f"{work_dir}/votes")
    patterns = voted.groupBy("votes").count().collect()  # at most 3 to the number of labellers
    if not patterns:
        return None
    seen = np.array([list(r["votes"]) for r in patterns], np.int64)
    counts = np.array([r["count"] for r in patterns], float)
    model = labeller_accuracies(seen, counts)
    share = min(1.0, SAMPLE_DOCS / counts.sum())
    picked = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int((1 << 30) * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column(1).to_pylist()
            # Few collections have enough text without white space to learn from, so some is made,
            # by itself and after usual text.
            joined = [(t, "".join(t.split())) for t in texts[::32] if t]
            texts += [j for _, j in joined] + [f"{t} {4 * j}" for t, j in joined]
            found = [(features(t), votes(t)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(f) for f, _ in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f, _ in found], pa.list_(pa.float64())),
                 pa.array([v for _, v in found], pa.list_(pa.int8()))], ["buckets", "shares", "votes"])

    sample = picked.mapInArrow(run, "buckets array<int>, shares array<double>, votes array<tinyint>").toArrow().to_pylist()
    if not sample:
        return None
    targets = posterior(np.array([r["votes"] for r in sample], np.int64), model)
    return train_scorer([dict(zip(r["buckets"], r["shares"])) for r in sample], targets)


def quality_of(text: str | None, weights: np.ndarray) -> float:
    found = features(text)
    if BUCKETS - 1 in found:
        return 0.0
    total = weights[BUCKETS] + sum(weights[c] * v for c, v in found.items())
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def score_quality(docs: DataFrame, work_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score every document's quality.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns for
    each row ``doc_id``, ``score`` (0 to 1, higher is better) and ``kept`` (the score
    is at least ``threshold``). Null texts and texts without words score 0. Rows are
    scored by their text alone, so repeated rows score alike. An empty table gives
    no rows.
    """
    weights = train_quality_model(docs, work_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = [quality_of(text, weights) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").withColumn("kept", F.col("score") >= threshold)


def drop_poor(docs: DataFrame, work_dir: str, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``; all columns stay as they are."""
    weights = train_quality_model(docs, work_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array([quality_of(text, weights) >= threshold
                                         for text in batch.column("text").to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
