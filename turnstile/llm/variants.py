"""Spelling variants: words that one inserted, deleted or replaced letter turns into
a much more frequent word.

Near words are found by an index of variable-length grams:

1. Count the letter pairs of all words. The most frequent ones say little, so the gram
   dictionary extends them: a gram is a pair of letters, or three letters if the pair is
   one of those.
2. Cut each word into such grams twice, from its start and from its end. One edit
   leaves every gram from the start that ends before it, and every gram from the end
   that begins after it. What it can affect lies between, at most a gram from each side.
3. For each place of an edit, the word is listed under the grams left whole. Two near
   words share the list of the place where they differ, so the lists need no merging by
   counts, and one such list already holds every unaffected gram.
4. Words of the same list are verified by their edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import stored

# A pair of letters above this share of all pairs is extended, so there are at most 200 of them.
FREQUENT_SHARE = 1 / 200
# Letters of the distinct words that a task counts before it passes them on.
COUNTED_LETTERS = 20_000_000

# Latin-1 holds each letter A-Z, a-z and U+00C0 to U+00FF in one byte. All else separates words.
_LETTERS = bytes(b if b >= 0xC0 or (b < 128 and chr(b).isalpha()) else 32 for b in range(256)).lower()


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of letters in Latin-1, with A-Z lower-cased and nothing else."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(min_length: int):
    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
            "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        letters = 0
        for batch in batches:
            for text in batch.column(0):
                for word in letter_runs(text.as_py()):
                    if len(word) >= min_length:
                        if word not in counts:
                            letters += len(word)
                        counts[word] += 1
                if letters > COUNTED_LETTERS:
                    yield batch_of(counts)
                    counts, letters = Counter(), 0
        yield batch_of(counts)
    return count


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the words of at least ``min_length`` letters seen ``min_count`` times or more."""
    return (docs.select("text").mapInArrow(_count_words(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def frequent_pairs(words: DataFrame) -> frozenset[str]:
    """The letter pairs that the gram dictionary extends by a letter."""
    pairs = (words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                                                lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
             .groupBy("pair").count())
    total = F.sum("count").over(Window.partitionBy())
    return frozenset(r[0] for r in pairs.withColumn("all", total)
                     .where(F.col("count") > F.col("all") * FREQUENT_SHARE).select("pair").collect())


def gram_ends(word: str, frequent: frozenset[str]) -> list[int]:
    """Where each gram of the word ends, from its start; 0 comes first. Depends on no later letter."""
    ends, at = [0], 0
    while True:
        at += 3 if word[at:at + 2] in frequent else 2
        if at > len(word):
            return ends
        ends.append(at)


def lists_of(word: str, frequent: frozenset[str], mirrored: frozenset[str]) -> set[tuple[str, str]]:
    """The grams left whole at the start and at the end, for each place of one edit."""
    size = len(word)
    # For each position, the last gram end up to it and the first gram begin from it on.
    before, after = [0] * (size + 1), [size] * (size + 1)
    for end in gram_ends(word, frequent):
        before[end:] = [end] * (size + 1 - end)
    for end in gram_ends(word[::-1], mirrored):
        after[:size - end + 1] = [size - end] * (size - end + 1)
    # A letter goes or changes at a place, or one comes in before it.
    places = set(zip(before, after)) | set(zip(before, after[1:]))
    return {(word[:b], word[a:]) for b, a in places}


def _index(frequent: frozenset[str]):
    mirrored = frozenset(pair[::-1] for pair in frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                listed = lists_of(word, frequent, mirrored)
                keys += [xxhash.xxh3_64_intdigest(f"{start} {end}".encode()) - 2**63 for start, end in listed]
                rows += [i] * len(listed)
            words = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *words.columns], ["list", "word", "n"])
    return index


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words that are one edit apart, in both directions."""
    index = words.select("word", "n").mapInArrow(_index(frequent_pairs(words)), "list long, word string, n long")
    other = index.select("list", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Merged, as the lists hold far more rows than the size of the stored words makes Spark expect: it would
    # collect and send them whole.
    pairs = index.join(other.hint("merge"), "list").where("word < near and levenshtein(word, near, 1) = 1")
    ways = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).repartition("word").dropDuplicates(["word", "near"])


def _follow(forms: DataFrame, work_dir: str) -> DataFrame:
    """(word, root): where following each word's form ends.

    Every form is ``ratio`` times as frequent as its word, so chains are short, and each
    pass halves what is left of them. Compressed words look small enough to be sent to every task,
    but grow with the corpus, so they are merged.
    """
    roots, n = stored(forms.select("word", F.col("form").alias("root")), f"{work_dir}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = roots.join(further.hint("merge"), "root", "left")
        n += 1
        moved = stored(joined.select("word", F.coalesce("_next", "root").alias("root"),
                                     F.col("_next").isNotNull().alias("moved")), f"{work_dir}/roots-{n}")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, work_dir: str, min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Each word with the frequent word that it is most likely a variant of.

    ``docs`` has ``text``; other columns are ignored. Words are maximal runs of the letters
    A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least ``min_length`` letters
    and ``min_count`` occurrences. Two words are near if one inserted, deleted or replaced
    letter turns one into the other. A word's form is its most frequent near word (of equally
    frequent ones, the first in code-point order), if that is at least ``ratio`` times as
    frequent. Returns ``word``, ``form`` (null if none), ``root`` (the end of the chain of
    forms, or the word itself), ``n``, ``n_near`` and ``form_n``. Null and empty texts have no
    words, repeated documents count each time, and without words the result is empty.
    """
    words = stored(count_words(docs, min_length, min_count), f"{work_dir}/words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    best_n = -F.col("best.rarity")
    is_form = best_n >= ratio * F.col("n")
    formed = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, best_n).alias("form_n")), f"{work_dir}/forms")
    roots = _follow(formed.where("form is not null"), work_dir)
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
