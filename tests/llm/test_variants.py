"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from turnstile.llm.common import stored
from turnstile.llm.variants import near_words, spelling_variants
from turnstile.session import new_work_dir


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _brute_force(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    best = {w: min(((-words[v], v) for v in near[w]), default=(0, None)) for w in words}
    form = {w: (v, -n) if v and -n >= 10 * words[w] else (None, None) for w, (n, v) in best.items()}

    def root(word):
        while form[word][0]:
            word = form[word][0]
        return word
    return sorted((w, form[w][0] or "", root(w), n, len(near[w]), form[w][1] or 0) for w, n in words.items())


def _variants(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    found = spelling_variants(docs, new_work_dir(spark, "test-variants")).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "123 ---", "Ähnlich Ähnlich ähnlich ähnlich œuvrettes",
             "receive " * 500, "recieve " * 40, "receeve " * 40, "receebe " * 3]
    for _ in range(60):
        word = "".join(rng.choice(["an", "na", "n", "the", "é", "rr"]) for _ in range(rng.randint(4, 7)))
        texts.append(f"{word} " * rng.choice([1, 3, 40, 500]))
        for _ in range(6):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:at] + rng.choice("anX")[:kind > 0] + word[at + (kind != 1):]
            texts.append(f"{changed}, {changed}. " * rng.choice([1, 2, 4]))
    found = _variants(spark, texts)
    assert found == _brute_force(texts)
    assert any(form and root != form for _, form, root, *_ in found), "some variant has a variant of its own"


def test_long_words_and_empty_tables(spark):
    long = "ab" * 3000
    assert _variants(spark, [f"{long} " * 20, f"{long}c {long}c"]) == [
        (long, "", long, 20, 1, 0), (f"{long}c", long, long, 2, 1, 20)]
    assert _variants(spark, []) == [] and _variants(spark, ["short", None]) == []


def test_the_index_is_never_sent_whole_to_every_task(spark):
    words = stored(spark.createDataFrame([("receive", 20), ("recieve", 1), ("receeve", 2)], "word string, n long"),
                   f"{new_work_dir(spark, 'test-variants')}/words")
    near = near_words(words)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.near) for r in near.collect()} == {("receive", "receeve"), ("receeve", "receive"),
                                                          ("recieve", "receeve"), ("receeve", "recieve")}
