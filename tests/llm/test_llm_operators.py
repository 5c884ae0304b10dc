"""Training-data operators against brute force, their libraries and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

import base64
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from turnstile.llm import archives, articles, near_text, near_vectors, nearest, packing, pieces, quality, shards, toxicity
from turnstile.llm.common import Memo, components
from turnstile.llm.word_ids import WordEncoder, tokenizer_file
from turnstile.session import new_work_dir

DOCS = "doc_id long, text string, score string, shard int"  # extra columns with names that operators use
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "a\x00b ▁ \t c", "漢字" * 300, "🙂 é́ ﬁ", "x" * 3000, "'s don't WE'LL 12.5% <|endoftext|>"]


def _words(rng, n):
    return ["".join(rng.choice(["th", "an", "re", "on", "ing", "er", "st"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = components(spark.createDataFrame(edges, "a long, b long"), new_work_dir(spark, "test"))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found.collect()} == {n: root(n) for n in linked}


def test_near_duplicate_documents_match_brute_force(spark):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    for _ in range(25):
        words = _words(rng, rng.randint(5, 150))
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = [set(near_text.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):  # in order, so the smallest index comes to stand for all
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_text.near_duplicates(_docs(spark, texts), new_work_dir(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_bands_follow_the_wanted_similarity():
    assert near_text.band_rows(85) == 8
    for percent in (50, 80, 85, 95):
        rows = near_text.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_text.BINS // rows) < 1e-4


def test_pipeline_drops_near_copies_from_80_percent(spark, odd_dir):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    copies = [" ".join(words[:n] + [f"x{i}" for i in range(104 - n)]) for n in (104, 94, 80)]
    sets = [set(near_text.shingles(t).tolist()) for t in copies]
    assert 0.80 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    kept = corpus_pipeline.distinct_documents(spark, _docs(spark, copies), odd_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def _vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = [(base[i % 60] * rng.uniform(0.5, 2) + rng.normal(0, 0.12, 16)).tolist() for i in range(400)]
    rows += [rows[0]] * 5 + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [1.0, 2.0]]
    return rows, spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, rep int")


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 60)  # several cells and blocks for few rows
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rows, table = _vectors(spark)
    x = near_vectors.unit(np.array(rows[:405]))
    links = x @ x.T >= 0.95
    np.fill_diagonal(links, False)
    root = np.arange(405)
    for _ in range(405):
        root = np.minimum(root, np.where(links, root[None], 999).min(axis=1))
    want = {i: (int(links[i].sum()), int(root[i])) for i in range(405)} | {i: (0, i) for i in range(405, len(rows))}
    found = near_vectors.near_duplicate_vectors(table, new_work_dir(spark, "test")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want


def test_nearest_neighbours_are_found(spark):
    rows, table = _vectors(spark)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), new_work_dir(spark, "test"), k=5).collect()
    x, hits = np.array(rows[:405]), 0
    for q in range(0, 405, 10):
        distance = np.linalg.norm(x - x[q], axis=1)
        distance[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in mine], distance[[v for _, v, _ in mine]])
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(405), distance))[:5].tolist()))
    assert hits >= 0.9 * 41 * 5


def test_short_vectors_at_a_wide_angle_are_found():
    rng = np.random.default_rng(15)
    x = rng.standard_normal((3000, 16))
    x[:10] *= 0.05  # short ones in all directions
    x[10:] = x[10] * rng.uniform(2.5, 4, (2990, 1)) + 0.1 * x[10:]  # long ones in one
    x[-1] = x[10] / 4
    coder = nearest.Coder(np.zeros(16), rng.standard_normal((16, 64)))
    table = pa.table({"vec_id": np.arange(3000), "embedding": pa.array(x.tolist())})
    found = nearest._search(coder, 10, 2.0)((), table, table.slice(2999))
    distance = np.linalg.norm(x - x[-1], axis=1)
    assert sorted(found["vec_id"].to_pylist()) == sorted(np.argsort(distance)[1:11].tolist())


def test_codes_within_a_radius_are_all_found():
    codes = np.random.default_rng(1).integers(0, 256, (500, nearest.SUBSTRINGS), np.uint8)
    index = nearest.SubstringIndex(codes)
    bits = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in (0, 5, 23, 30, 64):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(bits <= radius).tolist()


def test_articles_lose_all_boilerplate(spark):
    page = ("<html><head><title>T</title></head><body><nav>Home</nav><div class='Cookie-Notice'>We use</div><div id=x>"
            "<h1>Title {0}</h1><p>One <b>bo</b>ld &amp;\n text{0}.<p>Two<br>lines<script>var a='</p>';</script>"
            "<aside>Also</aside><ul class=comments><li>Nice!</ul></div><footer>&copy; Us</footer>")
    rows = [(i, f"https://a.example/{i}", page.format(i), "h") for i in range(6)]
    rows += [(6, None, None, "h"), (7, "b", "", "h"), (8, "https://b.example/", "<article>Only <i>one</i></article> more", "h")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in articles.extract_articles(table, new_work_dir(spark, "test")).collect()}
    assert found == {i: f"Title {i} One bold & text{i}. Two lines" for i in range(6)} | {6: "", 7: "", 8: "Only one"}


def test_articles_keep_text_around_their_longest_part(spark):
    quote = "<blockquote>" + "Long quote. " * 20 + "</blockquote>"
    pages = [f"<body><nav>Home</nav><{tag}><h1>Title {i}</h1><p>First words.</p>{quote}<p>Last words.</p></{end}></body>"
             for tag, end in (("article", "article"), ("div class=story", "div")) for i in range(6)]
    several = "<body><article class=a>One</article><nav>Home</nav><article class=b>Two</article></body>"
    rows = [(i, f"https://{'ab'[i // 6]}.example/{i}", p) for i, p in enumerate(pages)] + [
        (12, "https://a.example/12", several), (13, "https://c.example/", several)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in articles.extract_articles(table, new_work_dir(spark, "test")).collect()}
    text = "First words. " + "Long quote. " * 20 + "Last words."
    assert found == {i: f"Title {i % 6} {text}" for i in range(12)} | {12: "One Two", 13: "One Two"}


def test_names_mark_boilerplate_only_if_they_say_nothing_else():
    kept = ["<article id='share-prices'><p>Text</article>", "<body class='has-sidebar'><h1>Text</h1>",
            "<main><section class='notice-of-meeting'>Text</section></main>", "<main><div class='post public-notice'>Text</div></main>",
            "<article><header><h1>Text</h1></header></article>", "<body><header><nav>Home</nav><h1>Text</h1></header>",
            "<article><p class='advert'><b>Buy<br><p>Text</article>", "<article><p>Text<p class=ad>Buy</p></article>",
            "<article>Text<ul><li class='comment'>Nice<ul><li>Yes</ul>!<li class=reader-comments>No</ul></article>",
            "<body><header>Our site</header><p>Text<div class='commentList'>Nice</div>", "<ul><li class=comment>Nice<li>Text</ul>"]
    for html in kept:
        assert articles.article(articles.parse(html), None) == "Text", html


def test_texts_of_the_template_are_dropped(spark):
    """Text on every page of a host goes, wherever it stands; pages that are copies of each other stay whole."""
    page = "<body><div class=story><p>Read <b>more</b> news</p><h1>Title {0}</h1><p>Words of page {0}, more of them.</p><div class=legal>All rights</div></div></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    rows += [(i, f"https://copies.example/{i}", page.format(0)) for i in range(12, 24)]
    rows += [(i, f"https://few.example/{i}", page.format(i)) for i in range(24, 27)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in articles.extract_articles(table, new_work_dir(spark, "test")).collect()}
    text = "Title {0} Words of page {0}, more of them."
    assert found == {i: text.format(i) if i < 12 else f"Read more news {text.format(0 if i < 24 else i)} All rights" for i in range(27)}


def test_permutation_gives_every_slot_once():
    for total in (1, 2, 3, 17, 1000, 4097):
        slots = shards.permuted(np.arange(total), total, key=9)
        assert sorted(slots.tolist()) == list(range(total))
    assert shards.permuted(np.arange(1000), 1000, 1).tolist() != shards.permuted(np.arange(1000), 1000, 2).tolist()


def test_shards_give_every_document_back_and_resume(spark, tokenizer):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(_words(rng, rng.randint(1, 400))) for _ in range(40)]
    work = new_work_dir(spark, "test")
    options = {"tokens": 64, "shard_sequences": 50}
    total = shards.write_shards(_docs(spark, texts), f"{work}/out", work, tokenizer, 2, key=3, **options)
    rows = shards.read_shards(spark, f"{work}/out", **options).collect()
    assert sorted(r["slot"] for r in rows) == list(range(total))
    # Documents follow each other in a task, so each sequence is a part of all ids in order.
    encoder, stream, begins = WordEncoder(tokenizer), [], []
    for text in texts:
        begins.append(len(stream))
        stream += [*np.frombuffer(encoder.encode(text), "<u4").tolist(), 2]
    covered = []
    for r in rows:
        begin = begins[r["doc_id"]] + r["start"]
        assert np.frombuffer(r["ids"], "<u2").tolist() == stream[begin:begin + r["length"]]
        covered += range(begin, begin + r["length"])
    assert sorted(covered) == list(range(len(stream)))
    later = shards.read_shards(spark, f"{work}/out", from_slot=70, **options).select("slot").collect()
    assert sorted(r["slot"] for r in later) == list(range(70, total))


def test_word_ids_match_the_library(tokenizer):
    rng, library = random.Random(6), Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice("aB é\nİß漢'.,!1 s\t") for _ in range(40)) for _ in range(500)]
    encoder = WordEncoder(tokenizer)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_match_the_library():
    rng, path = random.Random(7), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(pieces.model_file("piece_bpe_32k.model"))
    texts = ODD_TEXTS + ["".join(rng.choice("theaingr  \n▁é漢🙂;){}\r,.") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    for text in texts:
        want = library.encode(text or "", add_bos=True, add_eos=True)
        got = model.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == want
        assert model.decode(got) == library.decode(want)


def test_archives_of_others_can_be_read():
    """A made-up archive with a compressed dictionary, a record about itself and a record of many windows."""
    letters = np.random.default_rng(4).integers(97, 123, 200_000, np.uint8).tobytes()
    payloads = [letters, b"", b"short"]
    about = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nsoft\r\n\r\n"
    records = [about] + [archives.write_record(i, "u", p, archives.payload_digest(p), None) for i, p in enumerate(payloads)]
    shared = b"".join(records)[:5000]
    packed = zstandard.ZstdCompressor().compress(shared)
    coder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared))
    data = struct.pack("<II", archives.DICTIONARY_MAGIC, len(packed)) + packed + b"".join(map(coder.compress, records))
    assert list(archives.read_archive(data)) == records
    found = [archives.read_record(r) for r in records]
    assert found[0] is None and [f["payload"] for f in found[1:]] == payloads
    with pytest.raises(ValueError):
        list(archives.read_archive(data[:-3]))


def test_long_words_are_not_remembered():
    memo = Memo(len)
    assert [memo[w] for w in ("a" * 300, "bc")] == [300, 2] and list(memo) == ["bc"]


def test_archives_give_pages_back(spark):
    htmls = ["<p>one</p>" * 50, None, "", "<p>é🙂\r\n\r\n</p>", "<p>one</p>" * 50, "<p>one</p>" * 50] + [f"<p>{i}</p>" * 40 for i in range(60)]
    table = spark.createDataFrame([(i, None if i % 2 else f"http://a.example/ {i}", h, "d") for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string, digest string")
    work = new_work_dir(spark, "test")
    archives.write_archives(table, f"{work}/out", work)
    found = {r["page_id"]: r for r in archives.read_archives(spark, f"{work}/out").collect()}
    first = {}
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        original = first.setdefault(payload, i)
        r = found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), archives.payload_digest(payload))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert r["payload"] is None if original != i else bytes(r["payload"]) == payload
    frame = struct.pack("<II", archives.DICTIONARY_MAGIC, 0)
    assert list(archives.read_archive(frame + archives.EMPTY_FRAME)) == []
    record = archives.write_record(-5, None, b"abc", archives.payload_digest(b"abc"), None)
    assert archives.read_record(record)["page_id"] == -5
    with pytest.raises(ValueError):
        archives.read_record(record.replace(b"abc", b"abd"))


def test_packing_keeps_every_id_within_all_limits(spark, tokenizer):
    rng = random.Random(8)
    texts = ODD_TEXTS + [" ".join(_words(rng, rng.choice([1, 20, 300, 900]))) for _ in range(80)]
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=256)
    rows = packing.pack_documents(_docs(spark, texts), tokenizer, 2, limits).collect()
    sequences, docs = {}, {}
    for r in sorted(rows, key=lambda r: (r["offset"], r["start"])):
        assert sequences.get(r["sequence_id"], (0, 0))[0] == r["offset"] and len(r["ids"]) == 4 * r["length"]
        n, count = sequences.get(r["sequence_id"], (0, 0))
        sequences[r["sequence_id"]] = n + r["length"], count + 1
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == len(docs.get(r["doc_id"], b"")) // 4
        docs[r["doc_id"]] = docs.get(r["doc_id"], b"") + r["ids"]
    encoder, end = WordEncoder(tokenizer), np.array([2], "<u4").tobytes()
    assert docs == {i: encoder.encode(t) + end for i, t in enumerate(texts)}
    assert all(n <= 256 and count <= 6 for n, count in sequences.values())


def test_packing_respects_loss_tokens():
    packer = packing.Packer(packing.Limits(tokens=128, segments=8, loss_tokens=40))
    rng = random.Random(9)
    examples = [(i, 0, n, rng.randint(0, n)) for i, n in enumerate(rng.randint(1, 200) for _ in range(60))]
    packer.add(examples)
    used, borne = {}, {}
    for key, start, length, sequence, _ in packer.rest():
        _, _, n, loss = examples[key]
        used[key] = used.get(key, 0) + length
        borne[sequence] = borne.get(sequence, 0) + max(0, start + length - max(start, n - loss))
    assert used == {i: n for i, _, n, _ in examples} and max(borne.values()) <= 40


def test_packing_leaves_prompts_without_a_loss(spark, tokenizer):
    rng = random.Random(14)
    rows = [(i, " ".join(_words(rng, rng.randint(1, 90))), None if i % 7 == 0 else " ".join(_words(rng, rng.randint(0, 60))))
            for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, question string")
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=100)
    found = packing.pack_documents(table, tokenizer, 2, limits, prompt="question").collect()
    encoder, end, docs, loss, borne = WordEncoder(tokenizer), np.array([2], "<u4").tobytes(), {}, {}, {}
    for r in sorted(found, key=lambda r: r["start"]):
        docs[r["doc_id"]] = docs.get(r["doc_id"], b"") + r["ids"]
        loss[r["doc_id"]] = loss.get(r["doc_id"], 0) + r["loss_tokens"]
        borne[r["sequence_id"]] = borne.get(r["sequence_id"], 0) + r["loss_tokens"]
    assert docs == {i: encoder.encode(q or "") + encoder.encode(t) + end for i, t, q in rows}
    assert loss == {i: len(encoder.encode(t)) // 4 + 1 for i, t, _ in rows}
    assert max(borne.values()) <= 100


def test_toxic_documents_and_sentences_are_found(spark):
    rng, rows = random.Random(10), []
    for i in range(1200):
        lines = [" ".join(_words(rng, 8)) for _ in range(rng.randint(1, 12))]
        if i % 6 == 0:
            lines[rng.randrange(len(lines))] += " zorkish" + rng.choice(["", "ly", "es"])  # stands for an insult
        rows.append((i, ". ".join(lines), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table.where("doc_id % 4 <> 1"))
    scored = toxicity.score_toxicity(table, model).collect()
    wrong = [r for r in scored if r["doc_id"] % 4 == 1 and (r["score"] >= 0.3) != (r["doc_id"] % 6 == 0)]
    assert len(wrong) <= 6
    assert all("zorkish" in s["sentence"] for r in scored for s in r["offending"])
    odd = toxicity.score_toxicity(_docs(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(r["score"] < 0.3 for r in odd)


def test_quality_is_learned_without_labels(spark):
    rng, texts = random.Random(12), []
    for i in range(600):
        words = _words(rng, rng.randint(20, 200))
        kind = i % 12
        texts.append(" ".join(w + "###" for w in words) if kind == 0 else " | ".join(words) if kind == 1
                     else " ".join(w for w in words for _ in range(20)) if kind == 2 else " ".join(words).capitalize() + ".")
    found = quality.score_quality(_docs(spark, texts + ODD_TEXTS), new_work_dir(spark, "test")).collect()
    assert sum(r["kept"] != (r["doc_id"] % 12 > 2) for r in found if r["doc_id"] < 600) <= 12
    assert {r["doc_id"] for r in found} == set(range(600 + len(ODD_TEXTS)))


def test_quality_judges_text_without_white_space(spark):
    rng = random.Random(13)
    texts = [" ".join(_words(rng, rng.randint(20, 200))).capitalize() + "." for _ in range(500)]
    texts += [" ".join(w + "###" for w in _words(rng, 80)) for _ in range(60)]
    encoded = base64.b64encode(rng.randbytes(200_000)).decode()
    minified = "".join(f"function({w}){{return!{w}}};" for w in _words(rng, 5000))
    mixed = " ".join(_words(rng, 40)) + " " + encoded
    poor = [encoded, minified, mixed, encoded[:400]]
    good = ["".join(rng.choices("天地人山水火木金土日月風雨雪花鳥", k=9)) + "。" for _ in range(30)]
    good = ["".join(good), "Just a short note.", "".join(good[:3])]
    found = quality.score_quality(_docs(spark, texts + poor + good), new_work_dir(spark, "test")).collect()
    assert [r["kept"] for r in sorted(found, key=lambda r: r["doc_id"])[560:]] == [False] * 4 + [True] * 3


def test_quality_sees_whole_words():
    start = "a" * 20 + "1" * 20 + "b"
    assert quality.features(start) != quality.features(start + "#$" * 9)


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    work = lambda: new_work_dir(spark, "test")
    assert near_text.near_duplicates(docs, work()).count() == 0
    assert near_vectors.near_duplicate_vectors(vectors, work()).count() == 0
    assert nearest.nearest_neighbours(vectors, vectors, work()).count() == 0
    assert articles.extract_articles(pages, work()).count() == 0
    assert quality.score_quality(docs, work()).count() == 0
    assert packing.pack_documents(docs, tokenizer, 2).count() == 0
    assert pieces.encode_and_decode(docs, pieces.model_file("piece_bpe_32k.model")).count() == 0
    assert shards.write_shards(docs, f"{work()}/out", work(), tokenizer, 2, key=1) == 0
    archives.write_archives(pages, path := f"{work()}/out", work())
    assert archives.read_archives(spark, path).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd_dir)
        assert kept.schema == docs.schema
    clean = docs.where("text is not null").join(labels.where("quality = 1 and toxic = 0"), "doc_id").select("doc_id")
    share = clean.join(kept, "doc_id").count() / clean.count()
    bad = labels.where("quality = 0 or toxic = 1").select("doc_id").join(docs, "doc_id")
    assert share > 0.7 and kept.join(bad.select("doc_id"), "doc_id").count() < 0.3 * bad.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, odd_dir)
    assert packed.select(F.count_distinct("doc_id")).first()[0] == kept.count()


def test_short_documents_fill_their_sequences(spark, tokenizer):
    rng = random.Random(8)
    texts = [" ".join(_words(rng, rng.randint(2, 12))) for _ in range(6000)]
    rows = packing.pack_documents(_docs(spark, texts), tokenizer, 2).collect()
    used = {}
    for row in rows:
        used[row["sequence_id"]] = max(used.get(row["sequence_id"], 0), row["offset"] + row["length"])
    # Sequences of a power of two take no padding.
    padded = sum(n if n & (n - 1) == 0 else 4096 for n in used.values())
    assert sum(used.values()) >= 0.95 * padded
