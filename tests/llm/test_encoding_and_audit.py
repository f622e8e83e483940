"""Byte-pair encoding, hard negatives and the source audit against plain versions of each."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehold.llm import bytepairs, divergence, negatives

DOCS = "doc_id long, text string, lang string, source string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def hard_texts():
    """Made-up texts: long runs, marks of the vocabulary inside text, odd spaces and letters."""
    rng = random.Random(5)
    runs = ["".join(rng.choices(letters, k=900)) for letters in ("the in", "thein", "=-", "aé", "ab")]
    mixed = f"<|endoftext|>{runs[1]}<|EndOfText|> it's {runs[2]}{runs[3]} 1234\n\n{runs[4]}"
    return [*runs, mixed, "Hello  World's\t x\x1cy", "é ́e İ ΣΣ", "", " \n", None, "a", "x" * 5000]


@pytest.mark.parametrize("leaf", [7, 64, 4096])
def test_encoding_equals_whole_texts(spark, leaf):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(VOCABULARY)
    rows = [(i % 9 or None, t, "en", str(i)) for i, t in enumerate(hard_texts())]
    found = bytepairs.encode_texts(spark.createDataFrame(rows, DOCS), VOCABULARY, leaf=leaf)
    got = found.withColumn("decoded", bytepairs.decode_ids(F.col("ids"), VOCABULARY)).collect()
    assert len(got) == len(rows) and found.columns == ["doc_id", "lang", "source", "ids"]
    for r in got:
        doc_id, text, *_ = rows[int(r.source)]
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert (r.doc_id, r.ids) == (doc_id, want)
        assert r.decoded == whole.decode(want, skip_special_tokens=False)


def test_joined_halves_equal_the_run():
    runs, rng = bytepairs.RunEncoder(VOCABULARY), random.Random(1)
    for _ in range(300):
        run = "".join(rng.choices(rng.choice(["ab", "an", "theinr", "=-"]), k=rng.randint(2, 90)))
        leaf = rng.randint(1, 30)
        parts = [run[i : i + leaf] for i in range(0, len(run), leaf)]
        ids = [*(runs.encode(p, False) for p in parts[:-1]), runs.encode(parts[-1], True)]
        assert runs.join_all(ids) == runs.encode(run, True)


def test_encoding_of_an_empty_table(spark):
    assert bytepairs.encode_texts(spark.createDataFrame([], DOCS), VOCABULARY).count() == 0


def test_product_equals_plain_product():
    rng = np.random.default_rng(0)
    for m, d, n in [(1, 1, 1), (17, 33, 40), (64, 64, 65), (5, 0, 3)]:
        a, b = rng.integers(-1000, 1000, (m, d)), rng.integers(-1000, 1000, (d, n))
        assert (negatives.product(a, b, leaf=4) == a @ b).all()


def plain_negatives(rows, positives, count):
    out = []
    for i, label, vector in rows:
        if i % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), j, own) for j, own, v in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:count]
            out += [(i, j, rank, other, -p, -n) for rank, (n, other, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_CANDIDATES", 32)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 8)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-6, 9, (230, 7)).tolist()
    vectors[40:60] = [vectors[39]] * 20
    rows = [(i, i % 3 if i % 4 else 0, v) for i, v in enumerate(vectors)]
    odd = [(300, None, vectors[0]), (305, 1, None), (310, 1, [None] * 7), (None, 1, vectors[1]), (2, 2, vectors[2])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<long>")
    got = negatives.hard_negatives(docs, F.col("vec_id") % 5 == 0, 4, 3).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, 4, 3)
    assert negatives.hard_negatives(docs.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_products_beyond_64_bits_are_refused(spark):
    docs = spark.createDataFrame([(0, 1, [2**40]), (1, 1, [2**40])], "vec_id long, label int, embedding array<long>")
    with pytest.raises(Exception, match="too large"):
        negatives.hard_negatives(docs, F.col("vec_id") == 0).collect()


def plain_audit(rows, k):
    counts, documents = {}, {}
    for _, text, lang, source in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = "".join(c if c >= "\x80" or c.isalpha() else " " for c in text).split(" ")
        found = Counter(t for t in terms if t)
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(found.keys())
    out = []
    for lang, sources in counts.items():
        kept = {t for t, n in documents[lang].items() if n >= 3}
        shares = {}
        for name, found in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            n = sum(found[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (found[t] + 1) // (n + len(kept)) for t in kept}
        away = lambda p, q: (p - q) ** 2 // q
        for source, found in sources.items():
            own = shares[source]
            pairs = [(-sum(away(own[t], shares[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            terms = [(-away(own[t], shares[None][t]), t.encode()) for t in kept if found[t] and own[t] > shares[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 200])
def test_audit_equals_plain_version(spark, monkeypatch, k):
    monkeypatch.setattr(divergence, "SOURCES", 2)
    monkeypatch.setattr(divergence, "TERMS", 9)
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 3000)
    rng = random.Random(8)
    words = ["".join(rng.choices("abBé中", k=rng.randint(1, 3))) for _ in range(70)]
    text = lambda: rng.choice([" ", "-", "1\x7f"]).join(rng.choices(words, range(70, 0, -1), k=rng.randint(0, 40)))
    rows = [(i % 50, text(), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", "é", None])) for i in range(160)]
    rows += [(1, None, "fr", "only"), (1, "12 3", "fr", "none"), (2, "word", "one", "one")]
    got = divergence.divergence(spark.createDataFrame(rows, DOCS), k=k).collect()
    assert sorted((r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in got) == plain_audit(rows, k)


def test_audit_of_an_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_skyband_holds_terms_that_few_dominate():
    rng = np.random.default_rng(2)
    count, lang_count = rng.integers(1, 9, 900), rng.integers(1, 30, 900)
    above = lambda i: sum(count[j] >= count[i] and lang_count[j] <= lang_count[i] for j in range(i))
    assert divergence.skyband(count, lang_count, 6, block=32).tolist() == [i for i in range(900) if above(i) < 6]
