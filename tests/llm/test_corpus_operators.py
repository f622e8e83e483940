"""Each corpus operator against a brute-force version, on small texts made up here."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakehold.llm import attention, language, lines, mixing, neighbours, packing, repeats, scoring, simhash, tokencounts, topk
from lakehold.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def frame(spark, texts, **columns):
    rows = [(i, t, "en", columns.get("source", ["a", "b", None])[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def made_up_texts(n=60, seed=0):
    """Random words with odd rows: null, empty, blank, copies and a shared passage."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(80)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(n)]
    texts[3:6] = [texts[2]] * 3
    texts[7:10] = [f"{t}\n{passage}\t{t}" for t in texts[7:10]]
    return texts + [None, "", " \n\t ", "...", passage + " x  y \x1c z"]


def test_mixing_reaches_targets(spark):
    texts = ["w " * n for n in random.Random(1).choices(range(1, 60), k=900)] + [None, ""]
    plan = mixing.mix_plan(frame(spark, texts)).collect()
    assert len(plan) == len(texts)
    by_source = defaultdict(list)
    for r in plan:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.copies <= 2
        by_source[r.source_size, r.target].append(r.copies * r.size)
    total = sum(size for size, _ in by_source)
    assert sum(t for _, t in by_source) == pytest.approx(min(1.5, 2) * total)
    for (size, target), taken in by_source.items():
        assert target <= 2 * size + 1e-6 and abs(sum(taken) - target) < 120
    again = mixing.mix_plan(frame(spark, texts)).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, again))
    mix = mixing.mix_documents(frame(spark, texts))
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(r.doc_id for r in mix.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_language_of_unseen_words(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate([("the thing then", "en"), ("das ding dann", "de")] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the", "thence", "dingsda", "", None, "½ 12 -- ² Ⅷ", "жжж", "x" * 100_000]
    found = frame(spark, texts).select(language.language_of(spark, F.col("text"), model).alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in found][:6] == ["en", "en", "de", "und", "und", "und"]
    assert {found[6].lang_pred, found[7].lang_pred} <= {"en", "de"} and all(0 <= r.score <= 1 for r in found)
    empty = spark.createDataFrame([], DOCS)
    assert language.train(empty).languages == []


def test_language_training_leaves_the_words_with_the_executors(spark):
    words = [f"{i:06b}{i:05o}{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(80_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::40]), "en") for i in range(40)], "doc_id long, text string, lang string")
    tracemalloc.start()
    model = language.train(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.codes) > len(set(words)) and peak < 30_000_000


def test_language_stage_fills_in_languages(spark):
    rows = [(1, "the thing", "en"), (2, "das ding", "de"), (3, "the thing", None), (4, "12 --", "en"), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stage = lambda df: {r.doc_id: r.lang for r in corpus_pipeline.with_language(spark, df, "").collect()}
    assert stage(docs) == {1: "en", 2: "de", 3: "en"}
    assert stage(docs.withColumn("lang", F.lit(None).cast("string"))) == {1: None, 2: None, 3: None}


def test_repeats_equal_brute_force(spark):
    texts, window = made_up_texts(), 8
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                gone[s : s + window] = [True] * window
            seen.add(key)
        want[i] = (len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    got = repeats.drop_repeats(frame(spark, texts), window, chunk_bytes=700).collect()
    assert {r.doc_id: (r.n_words, r.text) for r in got} == want and len(got) == len(texts)
    assert repeats.drop_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_extend_word_frequencies(spark):
    texts = made_up_texts()
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    path = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
    got = scoring.score_texts(frame(spark, texts), F.col("doc_id") % 4 != 0, path).collect()
    assert len(got) == len(texts)
    for r in got:
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == n
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert base + len(tokens[r.doc_id]) * math.log10(0.5) <= r.score + 1e-6 and r.score < 0


def test_attention_lays_out_some_windows_at_a_time():
    rng = np.random.default_rng(1)
    places, texts = rng.integers(0, 50, 400_000), np.sort(rng.integers(0, 3000, 400_000))
    model = attention.untrained(np.arange(50), np.bincount(places), np.ones((51, attention.COMMON), np.float32), 60)
    tracemalloc.start()
    found = model.log_probabilities(places, texts, 0, batch=128)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
    for batch in (1, 7, 1024):
        assert np.allclose(model.log_probabilities(places[:999], texts[:999], 0, batch), found[:999], atol=1e-5)
    assert len(model.log_probabilities(places[:0], texts[:0], 0)) == 0


def test_attention_learns_from_every_document(spark):
    """Each document has a word of its own, so one left out would leave its subwords unknown."""
    path = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
    split = scoring.Subwords(path)
    words = sorted({w for i in range(0, 50_000, 20) if (w := split.encoding.decode([i]).strip()).isascii() and w.isalpha() and len(w) > 1})
    texts = [f"{w} and {w}" for w in words]
    assert len(texts) > 1100
    ids = [split.split(scoring.tokens(t.encode()))[0] for t in texts]
    model = scoring.fit_on_all(frame(spark, texts), path, unit_bytes=4000)
    assert model.ids.tolist() == np.unique(np.concatenate(ids)).tolist()
    start = scoring.untrained(model.ids, np.ones(len(model.ids)), np.zeros((len(model.ids) + 1, scoring.COMMON), np.float32), split.end_id + 1)
    assert (model.weights["rows"] != start.weights["rows"]).any(axis=1)[:-1].all()


def test_attention_is_a_causal_distribution():
    from lakehold.llm.attention import fit

    rng = np.random.default_rng(1)
    texts = [np.append(np.tile([3, 5, 7], rng.integers(1, 20)), 9) for _ in range(200)]
    model = fit(texts, vocabulary=12, end_id=9, classes=8, steps=150, batch=64)
    end = int(model.places(np.array([9]))[0])
    score = lambda ids: model.log_probabilities(model.places(np.array(ids)), np.zeros(len(ids), int), end)
    start = [3, 5, 7] * 7
    after = [score([*start, x])[-1] for x in range(12)]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-3) and np.argmax(after) == 3
    assert np.allclose(score([*start, 3])[:-1], score([*start, 9])[:-1], atol=1e-5)


def test_packing_is_a_round_trip(spark):
    texts = made_up_texts() + ["word " * 3000]
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    ids = {}
    for r in packing.tokenized_pieces(frame(spark, texts), path, capacity=64).orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    assert ids == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    placed = packing.packed_documents(frame(spark, texts), path, capacity=64).collect()
    sequences = defaultdict(list)
    for r in placed:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


def test_plan_equals_piece_by_piece_best_fit():
    rng = random.Random(4)
    for _ in range(20):
        lengths = sorted(rng.choices(range(1, 41), k=rng.randint(1, 200)), reverse=True)
        rooms = []
        for length in lengths:
            fits = [r for r in rooms if r >= length]
            rooms.append(rooms.pop(rooms.index(min(fits))) - length if fits else 40 - length)
        plan = packing.best_fit_plan(Counter(lengths), 40)
        used = Counter()
        for length, start, stop, each, first, _ in plan:
            for i in range(stop - start):
                used[first + i // each] += length
        assert sorted(40 - x for x in used.values()) == sorted(rooms)


@pytest.mark.parametrize("width", [3, 20])
def test_searches_equal_brute_force(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-9, 9, (400, width)).astype(float)
    vectors[50:90] = vectors[49]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    rows += [(400, None), (401, [None] * width), (402, [float("nan")] * width), (403, [0.0] * width)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 7 == 0
    products = np.vstack([vectors, *[np.zeros((4, width))]]) @ vectors.T
    got = topk.top_inner_products(df, asked, 6).collect()
    ids = [*range(400), 403]
    for q in range(0, 400, 7):
        order = sorted((c for c in ids if c != q), key=lambda c: (-products[c, q], c))[:6]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == order
    near = neighbours.nearest_by_cosine(df, asked, 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = 0
    for q in range(0, 400, 7):
        fifth = sorted(np.delete(unit @ unit[q], q))[-5]
        mine = [r for r in near if r.query_id == q]
        assert len(mine) == 5 and all(r.score == pytest.approx(unit[r.vec_id] @ unit[q]) for r in mine)
        found += sum(r.score >= fifth - 1e-9 for r in mine)
    assert found / len(near) >= 0.9


def best_split(word, scores, byte_score):
    """The pieces of the likeliest split, found by trying all pieces at every place."""
    best = [(0.0, 0, ())]
    for stop in range(1, len(word) + 1):
        ways = [(s + scores[word[i:stop]], n - 1, (*p, word[i:stop])) for i, (s, n, p) in enumerate(best) if word[i:stop] in scores]
        s, n, p = best[-1]
        size = len(word[stop - 1].encode())
        best.append(max(ways or [(s + size * byte_score, n - size, p)], key=lambda x: x[:2]))
    return -best[-1][1], best[-1][2]


def test_token_counts_equal_best_split(spark):
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    texts = made_up_texts() + ["ж" * 300, "the other another"]
    words = Counter("▁" + w.decode() for t in texts for w in (t or "").encode().split())
    scores = tokencounts.ranked_pieces(path)
    for _ in range(2):
        byte_score, used = 2 * min(scores.values()), Counter()
        for word, n in words.items():
            for piece in best_split(word, scores, byte_score)[1]:
                used[piece] += n
        total = sum(used.values()) + 0.1 * len(scores)
        scores = {p: math.log((used[p] + 0.1) / total) for p in scores}
    learned = tokencounts.learned_pieces(frame(spark, texts), path, rounds=2)
    assert learned == pytest.approx(scores)
    byte_score = 2 * min(scores.values())
    got = frame(spark, texts).select("doc_id", tokencounts.token_count(F.col("text"), learned).alias("n")).collect()
    want = {w: best_split(w, learned, byte_score)[0] for w in words}
    assert {r.doc_id: r.n for r in got} == {i: sum(want["▁" + w.decode()] for w in (t or "").encode().split()) for i, t in enumerate(texts)}
    empty = spark.createDataFrame([], DOCS)
    assert len(tokencounts.learned_pieces(empty, path)) == len(learned)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts(120)
    texts += [t + " tail" for t in texts[20:60]]
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 2]) for i in range(max(1, len(words) - 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 6) for i in range(len(texts))]
    docs = frame(spark, texts)
    got = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs, 2, 6).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    monkeypatch.setattr(simhash, "CELL_PART", 2)
    kept = simhash.drop_near_duplicates(docs, 2, 6)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_near_duplicates_with_repeated_and_null_ids(spark):
    one, two, three, four = (" ".join(f"{x}{i}" for i in range(40)) for x in ("ash", "birch", "cedar", "dogwood"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, 2, 3)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (None, three), (5, four)])


def test_components_of_large_ids(spark):
    top = 2**63 - 1
    links = spark.createDataFrame([(top - i, top - i - 1) for i in range(9)], "a long, b long")
    assert dict(components(links).collect()) == {top - i: top - 9 for i in range(9)}


def test_language_by_words_then_grams():
    """A word unknown to the model scores by the longest n-grams it shares with known ones."""
    scores = np.log(np.array([[0.9, 0.1], [0.2, 0.8], [0.5, 0.5]], np.float32))
    codes = np.concatenate([language.entry_codes(x, n) for x, n in ((["ding"], 0), (["th"], 2), (["x"], 1), (["di"], 2))])
    order = np.argsort(codes)
    model = language.LanguageModel(["de", "en"], codes[order], scores[[0, 1, 2, 0]][order], 2)
    for text, want in [("ding th", scores[0] + scores[1]), ("thdi", (scores[0] + scores[1]) / 2), ("x", scores[2])]:
        lang, score, n = language.Identifier(model).predict(text.encode())
        share = np.exp(want) / np.exp(want).sum()
        assert (lang, n) == (["de", "en"][share.argmax()], len(text.split())) and score == pytest.approx(share.max(), abs=1e-6)


def test_searches_with_repeated_and_missing_ids(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 1.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (None, [9.0, 9.0]), (3, [0.5, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (topk.top_inner_products, neighbours.nearest_by_cosine):
        assert sorted(r.vec_id for r in search(df, F.col("vec_id") == 0, 3).collect()) == [1, 2, 3]


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    assert dict(components(links).collect()) == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_lines_equal_exact_spread(spark):
    rng = random.Random(2)
    stock = [f"line {i}" for i in range(12)]
    texts = ["\n".join([*rng.choices(stock, k=rng.randint(0, 5)), "", f"own {i} "]) for i in range(150)] + [None, "", "line 1"]
    rows = [(i, t, "en", None if i % 9 == 8 else f"s{rng.choices(range(9), range(9, 0, -1))[0]}", len(t or "")) for i, t in enumerate(texts)]
    spread, first = defaultdict(set), {}
    for i, text, _, source, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                spread[line.strip()].add(source)
                first.setdefault(line.strip(), i)
    gone = lambda i, x: x.strip() and len(spread[x.strip()]) >= 8 and first[x.strip()] != i
    want = {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(i, x)) for i, t, *_ in rows}
    out = lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), min_sites=8, removed="gone")
    assert out.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "gone"]
    got = out.collect()
    assert {r.doc_id: r.text for r in got} == want and any(r.gone for r in got)
    assert all(r.n_chars == len(r.text or "") for r in got)


def test_dropping_near_duplicates_shuffles_no_texts(spark):
    texts = ["one two three four", "one two three four", "five six seven eight", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs, 2, 0)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().sparkPlan().toString()
    assert "hint" in kept._jdf.queryExecution().analyzed().toString().lower()
