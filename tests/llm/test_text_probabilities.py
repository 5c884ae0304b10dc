"""Text probabilities: proper, exact in their counts, and better than word frequencies alone."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm.mixing import Code, Mixer, Model, SLOT_BITS, TABLES, score_texts, slot_values, tokens, train
from turnstile.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, size int"


def _scores(spark, rows, training):
    docs = spark.createDataFrame([(i, text, "xx", 1) for i, text in rows], SCHEMA)
    return score_texts(docs, training, new_work_dir(spark, "test-probabilities")).collect()


def _sentences(seed: int, count: int) -> list[str]:
    # Made-up text in which each word tells which may follow.
    rng = random.Random(seed)
    follow = {w: [f"{w[0]}{c}{c}" for c in "abcd"] for w in [a + b * 2 for a in "abcd" for b in "abcd"]}
    out = []
    for _ in range(count):
        word, words = "abb", []
        for _ in range(60):
            word = rng.choice(follow[word]) if rng.random() < 0.95 else rng.choice(list(follow))
            words.append(word)
        out.append(" ".join(words))
    return out


def test_counts_and_base_score_match_plain_counting(spark):
    rows = list(enumerate(["A b  a", "b\tc", None, "", "new words b", "b b b", "Ä ä"]))
    found = {r.doc_id: r for r in _scores(spark, rows, F.col("doc_id") != 4)}
    counts = Counter(w for i, text in rows if i != 4 for w in tokens((text or "").encode()))
    total = sum(counts.values())
    for i, text in rows:
        words = tokens((text or "").encode())
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0 and row.in_training == (i != 4)


def test_beats_word_frequencies_on_texts_it_never_saw(spark):
    rows = list(enumerate(_sentences(1, 300)))
    found = _scores(spark, rows, F.col("doc_id") % 7 != 2)
    held_out = [r for r in found if not r.in_training]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_every_text_teaches_the_weights(spark):
    for text in _sentences(2, 4):
        words = Counter(tokens(text.encode()))
        counted = spark.createDataFrame([(bytearray(w), n) for w, n in words.items()], "word binary, n long")
        model = train(spark.createDataFrame([(text,)], "text string"), counted, sum(words.values()),
                      new_work_dir(spark, "test-probabilities"))
        assert not np.array_equal(model.mixer.weights, Mixer.new().weights)


def test_probabilities_of_all_next_words_sum_up_to_one():
    words = [(b"", 5), (b"the", 9), (b"of", 4), (b"in", 2)]
    code = Code(words, 3)
    counts = np.random.default_rng(0).integers(0, 9, (TABLES, 1 << SLOT_BITS, 2))
    model = Model(code, slot_values(counts), Mixer.new())
    begun = [b"the", b"of"]
    # The number 0 stands for every word that the dictionary lacks.
    chances = []
    for word in [b"", b"the", b"of", b"in", b"unlisted"]:
        stream = code.word_stream([[*begun, word]])
        chances.append(10 ** model.log_likelihood(stream, model.mixer)[-1])
    assert sum(chances) == pytest.approx(1, abs=1e-5)


def test_odd_rows(spark):
    # A text without white space, one of many words, repeated rows, and no training at all.
    rows = [(1, "x" * 300_000), (2, "la li " * 40_000), (3, "la"), (3, "la"), (None, "li")]
    found = _scores(spark, rows, F.lit(None).cast("boolean"))
    assert len(found) == 5 and all(math.isfinite(r.score) and r.train_tokens == 0 for r in found)
    assert len({r.score for r in found if r.doc_id == 3}) == 1
    trained = {r.doc_id: r for r in _scores(spark, rows, F.lit(True))}
    assert trained[2].n_tokens == 80_001 and trained[2].score > 0.5 * trained[2].base_score
    assert _scores(spark, [], F.lit(True)) == []
