"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratewise.llm import (
    exact_dedup,
    licenses,
    lm_scoring,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from ratewise.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, size int, part int, kept string"
LABELS = "doc_id bigint, quality int, toxic int"


def _text(random_, words):
    return " ".join(random_.choice("alpha beta gamma delta river stone light paper green house".split()) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies up to case, near copies, null and empty texts, a null id and source, a long text, clashing column names."""
    r = random.Random(1)
    base = [_text(r, r.randint(1, 60)) for _ in range(60)]
    texts = [*base, *[t.upper() for t in base[:20]], *[t + " end" for t in base[20:40]], None, "", "", "ÄÖ é", _text(r, 30_000)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 2, "x") for i, t in enumerate(texts)]
    rows += [(None, "without an id", "s1", 1, 2, "x"), (5, texts[5], "s2", 1, 2, "x")]
    return spark.createDataFrame(rows, DOCS).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _key(value):
    return (value is not None, value)


def test_exact_duplicates_match_brute_force(docs, empty):
    rows = [(r.doc_id, hashlib.sha256((r.text or "").encode().lower()).hexdigest()) for r in docs.collect()]
    groups = {}
    for doc_id, digest in rows:
        groups.setdefault(digest, []).append(doc_id)
    want = [(i, max(groups[d], key=_key), len(groups[d]), i == max(groups[d], key=_key), d) for i, d in rows]
    got = [tuple(r) for r in exact_dedup.resolve(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = exact_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.select("text").distinct().count() <= len(groups) + 1
    assert exact_dedup.resolve(empty).count() == 0


def test_frequent_digests_are_all_found(spark):
    rows = [(b"hot",)] * 400 + [(b"warm",)] * 150 + [(str(i).encode(),) for i in range(450)]
    random.Random(2).shuffle(rows)
    found = exact_dedup.frequent_candidates(spark.createDataFrame(rows, "digest binary").repartition(7), keep=9)
    assert {b"hot", b"warm"} <= set(found) and len(found) <= 9


def _simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, empty):
    rows = [(r.doc_id, _simhash(r.text)) for r in docs.collect()]
    least = {p: min((i for i, q in rows if q == p and i is not None), default=10**9) for _, p in rows}
    changed = True
    while changed:
        changed = False
        for p in least:
            near = min(least[q] for q in least if (p ^ q).bit_count() <= 4)
            changed |= near < least[p]
            least[p] = near
    want = [(i, f"{p:016x}", None if least[p] == 10**9 else least[p]) for i, p in rows]
    assert sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("side", [1, 2, 8])
def test_near_links_over_several_tiles_lose_no_component(spark, monkeypatch, side):
    monkeypatch.setattr(simhash, "SQUARE", side)
    r = random.Random(3)
    prints = [r.getrandbits(63) for _ in range(40)]
    for p in prints[:20]:  # chains of near fingerprints
        for _ in range(5):
            p ^= 1 << r.randrange(63) | 1 << r.randrange(63)
            prints.append(p)
    frame = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint bigint")
    roots = {x.node: x.root for x in connected_components(simhash.near_links(frame, 4, tile=4)).collect()}
    for p in set(prints):
        for q in set(prints):
            if (p ^ q).bit_count() <= 4 and p != q:
                assert roots[p] == roots[q]
    assert len(set(roots.values())) >= 15


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "node bigint, other bigint")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_targets(spark, docs, empty):
    r = random.Random(4)
    rows = [(i, _text(r, r.randint(1, 40)), ["big", "big", "big", "big", "big", "mid", None][i % 7]) for i in range(3000)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, source string").persist()
    mixed = mixing.mix(corpus).toPandas()
    totals = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False).agg(
        {"taken": "sum", "size": "sum", "source_size": "max", "target": "max"})
    assert (totals["size"] == totals.source_size).all() and mixed.copies.max() <= 3
    assert totals.target.sum() == pytest.approx(totals["size"].sum())
    assert (abs(totals.taken - totals.target) <= 40).all()
    # Weights 1, 2, 3 by name; the null source comes last and is cut off at three times its size.
    assert totals.target[totals.index.isna()].iloc[0] == 3 * totals["size"][totals.index.isna()].iloc[0]
    assert totals.target["mid"] == pytest.approx(min(2 * totals.target["big"], 3 * totals["size"]["mid"]))
    copies = mixed.set_index("doc_id").copies
    repeated = mixing.repeat_to_targets(corpus).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert repeated.to_dict() == copies[copies > 0].to_dict()
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0
    assert mixing.repeat_to_targets(docs).columns == docs.columns


def test_long_documents_leave_no_source_short(spark):
    r = random.Random(11)
    # Few of the documents near a source's last rank are short enough to fill what long ones leave.
    sizes = [r.choice([1, 2, 5, 30, 700, 900]) for _ in range(4000)]
    rows = [(i, "word " * n, f"s{i % 40 % 13}") for i, n in enumerate(sizes)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, source string").persist()
    mixed = mixing.mix(corpus).toPandas()
    for _, own in mixed.groupby("source"):
        short = own.target.max() - (own["size"] * own.copies).sum()
        left_out = own["size"][own.copies <= own.target // own.source_size]
        assert -1e-6 <= short < max(left_out.min(), 1)
    repeated = mixing.repeat_to_targets(corpus).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    copies = mixed.set_index("doc_id").copies
    assert repeated.to_dict() == copies[copies > 0].to_dict()


def test_mix_takes_documents_by_unequal_odds_in_order_of_rank(spark):
    r = random.Random(12)
    rows = [(i, "word " * r.choice([1, 3, 20, 150]), f"s{i % 10 % 3}") for i in range(3000)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, source string").persist()
    mixed = mixing.mix(corpus).toPandas()
    sized = mixing._sizes(corpus)
    placed = mixing._plan(sized, mixing.WEIGHTS, 3, mixing.SEED).place(sized).toPandas()
    copies = mixed.set_index("doc_id").copies
    reordered = 0
    for _, own in placed.groupby("source"):
        sure, gap = own.sure.iloc[0], own.target.iloc[0] - own.sure.iloc[0] * own["size"].sum()
        if gap <= 0:
            continue
        assert (own.chance * own["size"]).sum() == pytest.approx(gap, rel=1e-6)  # the words to expect are those needed
        chances = own.groupby("size").chance.first()
        assert chances.is_monotonic_increasing and chances.iloc[0] < chances.iloc[-1]
        for row in own.sort_values("rank").itertuples():
            fits = row.size <= gap
            gap -= row.size * fits
            assert copies[row.doc_id] == sure + fits
        draws = own["rank"] / (1 - own["rank"]) * own.chance / (1 - own.chance)  # the odds of the draw alone
        reordered += list(draws.sort_values().index) != list(own.sort_values("rank").index)
    assert reordered


def test_shards_are_contiguous_and_even(docs, empty):
    rows = sharding.shard(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), shards=5).toPandas().sort_values("doc_id")
    assert rows.shard.is_monotonic_increasing
    assert all(list(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id]) and r.size == len(texts[r.doc_id]) + 16 for r in rows.itertuples())
    sums = rows.groupby("shard")["size"].sum()
    assert sums.sum() == rows["size"].sum()
    assert sharding.shard(docs).count() == docs.count() and sharding.shard(empty).count() == 0


def test_shards_hold_equal_bytes_up_to_a_document(spark):
    r = random.Random(13)
    corpus = spark.createDataFrame([(i, "x" * r.choice([0, 5, 50, 900])) for i in range(2000)], "doc_id bigint, text string")
    rows = sharding.shard(corpus.repartition(5), shards=7).toPandas()
    sums = rows.groupby("shard")["size"].sum()
    assert list(sums.index) == list(range(7)) and (abs(sums - sums.sum() / 7) <= 916).all()


@pytest.fixture(scope="module")
def tokenizer():
    return packing.default_tokenizer()


def test_packing_round_trip(docs, empty, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    corpus = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(corpus, tokenizer).toPandas()
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*encode(texts[doc_id], add_special_tokens=False).ids, 1] and set(own.doc_tokens) == {len(ids)}
    assert set(pieces.doc_id) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert packing.pack(empty, tokenizer).count() == 0


@pytest.mark.parametrize("text", ["Don't STOP,now!! <|endoftext|> x<|endoftext|>", "a b\tc\r\nd  e", "İstanbul É é, Σας ΣΑΣ.", "3.14%%% (ok)... ''", "b\u0130, x"])
def test_words_have_the_ids_that_the_text_has(tokenizer, text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    got = np.frombuffer(packing.WordIds(whole).encode(text), "<u4").tolist()
    assert got == whole.encode(text, add_special_tokens=False).ids


def test_assignment_is_full_and_balanced():
    r = random.Random(5)
    lengths = [r.randint(1, 3000) for _ in range(500)]
    pieces = packing.assign(lengths)
    assert sum(p[2] for p in pieces) == sum(lengths) and max(p[3] for p in pieces) < sum(lengths) // 2048 + 2


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(6)
    centres = random_.standard_normal((30, 24))
    x = (centres[random_.integers(0, 30, 6000)] + 0.5 * random_.standard_normal((6000, 24))).astype(np.float32)
    x[100:140] = x[0]  # ties
    odd = [(6000, None), (6020, [0.0] * 24), (6040, [float("nan")] * 24), (6060, [None] * 24), (6080, []), (None, [1.0] * 24)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id % 100 = 0"), 20).toPandas()
    exact = x.astype(float)
    hits = 0
    assert got.query_id.nunique() == 60 and len(got) == 1200
    for query, own in got.sort_values("rank").groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        assert np.allclose(own.score, scores[own.vec_id], rtol=1e-12) and query not in set(own.vec_id)
        scores[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(6000), -scores))[:20]))
    assert hits / 1200 >= 0.9
    assert list(got[got.query_id == 0].sort_values("rank").vec_id)[:20] == list(range(100, 120))
    few = frame.where("vec_id < 5")
    assert neighbours.nearest(few, few).count() == 20 and neighbours.nearest(frame.where("false"), frame).count() == 0


def test_vectors_of_each_length_are_searched_by_themselves(spark):
    x = np.random.default_rng(2).standard_normal((40, 4))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(100, [1.0] * 5), (101, [2.0] * 5), (102, [1.0, 2.0])]  # made-up vectors of other lengths
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(frame, frame, 3).toPandas().sort_values(["query_id", "rank"])
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    found = got.groupby("query_id").vec_id.agg(list).to_dict()
    assert found.pop(100) == [101] and found.pop(101) == [100] and sorted(found) == list(range(40))
    assert all(len(own) == 3 and max(own) < 40 for own in found.values())
    assert sum(len({*own} & {*np.argsort(-scores[i])[:3]}) for i, own in found.items()) >= 0.9 * 120


def test_language_models_prefer_their_domain(spark, docs, empty):
    r = random.Random(7)
    near = [" ".join(r.choice("court judge appeal law ruling".split()) for _ in range(30)) for _ in range(40)]
    far = [_text(r, 30) for _ in range(200)]
    corpus = spark.createDataFrame(list(enumerate(near + far)), "doc_id bigint, text string")
    target = spark.createDataFrame([(t,) for t in near[:20]], "text string")
    scores = lm_scoring.cross_entropy_difference(corpus, target).toPandas().set_index("doc_id").difference
    assert scores[:40].max() < scores[40:].min()
    odd = lm_scoring.cross_entropy_difference(docs, target).toPandas()
    assert len(odd) == docs.count() and (odd.difference[odd.tokens == 0] == 0).all() and np.isfinite(odd.difference).all()
    assert lm_scoring.cross_entropy_difference(empty, target).count() == 0
    broken = spark.range(1).selectExpr("id AS doc_id", "cast(unhex('6190206220') AS string) AS text")  # made-up bytes, not UTF-8
    assert lm_scoring.cross_entropy_difference(broken, target).first().tokens == 2


def test_bigram_probabilities_sum_to_one():
    # The texts "a b a b c" and "b c d a"; each further text pairs a context with all four words.
    n = {"ab": 2, "ba": 1, "bc": 2, "cd": 1, "da": 1, "^a": 1, "^b": 1}
    words, contexts = {"a": 3, "b": 3, "c": 2, "d": 1}, {"a": 2, "b": 3, "c": 1, "d": 1, "^": 2}
    hashes = np.arange(1, 5, dtype=np.uint64)
    for before in "abcd^":
        ids = np.array([i for w in range(4) for i in ([w] if before == "^" else ["abcd".index(before), w])])
        piece = lm_scoring.Piece(hashes, ids, np.full(4, len(ids) // 4))
        counts = [n.get("abcd^"[v] + "abcd"[w], 0) for v, w in zip(piece.before, piece.word, strict=True)]
        losses = piece.losses(np.array([*counts, *words.values(), *contexts.values()]), 9, 4)
        assert np.exp(-losses[len(ids) // 4 - 1::len(ids) // 4]).sum() == pytest.approx(1, abs=1e-9)


def test_rare_words_and_bigrams_count_in_a_large_corpus(spark, monkeypatch):
    r = random.Random(10)
    rare = [" ".join(f"w{r.randrange(300)}" for _ in range(r.randrange(40))) for _ in range(60)]
    texts = [*rare, None, "light paper " * 600_000]
    target = [*rare[:5], "paper w1 unseen"]
    pairs = [Counter(), Counter()]
    for counter, own in zip(pairs, (target, texts), strict=True):
        for text in own:
            words = (text or "").split()
            counter.update(zip(["^", *words], words, strict=False))
    words, contexts = [Counter(), Counter()], [Counter(), Counter()]
    for m in range(2):
        for (before, word), n in pairs[m].items():
            words[m][word] += n
            contexts[m][before] += n
    vocabulary = len(words[0] | words[1])

    def loss(m, text):
        own = (text or "").split()
        prior = {w: (words[m][w] + 1) / (words[m].total() + vocabulary) for w in set(own)}
        return -sum(math.log((pairs[m][v, w] + 50 * prior[w]) / (contexts[m][v] + 50))
                    for v, w in zip(["^", *own], own, strict=False)) / max(len(own), 1)

    monkeypatch.setattr(lm_scoring, "GROUP_TOKENS", 100_000)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = lm_scoring.cross_entropy_difference(frame, spark.createDataFrame([(t,) for t in target], "text string")).toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    for row in got.itertuples():
        assert (row.target_loss, row.background_loss) == pytest.approx([loss(m, texts[row.doc_id]) for m in range(2)])


def test_quality_scores_on_held_out_documents(spark, docs, empty):
    r = random.Random(8)
    good = [(i, ". ".join(_text(r, 9) for _ in range(8)), 1) for i in range(0, 600, 2)]
    bad = [(i, " ".join(["BUY!!!"] * r.randint(5, 60)) if i % 4 == 1 else "### ".join(_text(r, 40).split()), 0) for i in range(1, 600, 2)]
    corpus = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int").persist()
    labels = corpus.select("doc_id", "quality")
    scored = quality.score_quality(corpus, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 80 and (scored.predicted == scored.quality).mean() > 0.97 and scored.score.between(0, 1).all()
    assert quality.score_quality(docs, labels).where("score is null").count() == 0
    assert quality.score_quality(empty, labels).count() == 0
    unlabelled = quality.score_quality(docs, labels.where("false"))
    assert unlabelled.count() == docs.count() and quality.keep_good(docs, labels).columns == docs.columns


def test_isotonic_fit():
    assert quality.isotonic(np.array([1.0, 3.0, 2.0, 4.0, 0.0]), np.ones(5)).tolist() == pytest.approx([1, 2.25, 2.25, 2.25, 2.25])


def test_toxicity_on_held_out_documents(spark, docs, empty):
    r = random.Random(9)
    rows = []
    for i in range(800):
        toxic, spam = i % 4 == 0, i % 8 == 0
        words = _text(r, 40).split() + [f"grumble{r.choice('abcdefgh')}{r.choice('xyz')}" for _ in range(3)] * toxic + ["cheapo"] * spam
        r.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), int(spam)))
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, spam int").persist()
    labels = corpus.select("doc_id", "toxic", "spam")
    names = labels.withColumnsRenamed({"toxic": "true_toxic", "spam": "true_spam"})
    scored = toxicity.score_toxicity(corpus, labels, ["toxic", "spam"]).join(names, "doc_id").where("held_out").toPandas()
    assert ((scored.toxic > 0.5) == (scored.true_toxic == 1)).mean() > 0.98
    assert ((scored.spam > 0.5) == (scored.true_spam == 1)).mean() > 0.98
    assert toxicity.score_toxicity(docs, labels, ["toxic", "spam"]).count() == docs.count()
    none = toxicity.score_toxicity(docs, labels.where("false"), ["toxic", "spam"]).agg(F.max("toxic"), F.count("*")).first()
    assert none[0] < 0.01 and none[1] == docs.count()
    assert toxicity.score_toxicity(empty, labels, ["toxic", "spam"]).count() == 0


def test_licenses_by_canonical_text(spark, docs, empty):
    mit = licenses.LICENSE_TEXTS[0][1]
    texts = [
        "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,").replace("\n", "\n\n"),
        mit + " And more.",
        "Some text.\nreleased under the MIT licence\nMore text.",
        "Copyright law is discussed here.",
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, "MIT"), (2, 2, "MIT")]
    assert licenses.find_licenses(docs).count() == 0 and licenses.find_licenses(empty).count() == 0


def test_licenses_in_their_usual_forms(spark):
    mit = licenses.LICENSE_TEXTS[0][1]
    files = Path(licenses.__file__).parent / "known_licenses"
    texts = {
        "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit: "MIT",
        "Copyright (c) 2020 Somebody. " + mit.replace("\n", " "): "MIT",
        "The MIT License (MIT) Copyright (c) 2020 Somebody " + mit.replace("\n", " "): "MIT",
        "Copyright 2021 Somebody. Licensed under the Mozilla Public License 2.0.": "MPL-2.0",
        "This project is licensed under the GNU General Public License v2.0": "GPL-2.0-only",
        **{(files / f"{name}.txt").read_text(): name for name in ("GPL-2.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0")},
        (files / "Apache-2.0.txt").read_text().replace("[yyyy] [name of copyright owner]", "2020 Somebody"): "Apache-2.0",
        (files / "GPL-3.0-only.txt").read_text().partition("END OF TERMS")[0]: "GPL-3.0-only",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).where("line = 0")
    assert {r.doc_id: r.license for r in found.collect()} == dict(enumerate(texts.values()))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up rows that share an id or have none, whole repeats, and texts with bytes that are not UTF-8."""
    return spark.sql("""
        select doc_id, cast(unhex(bytes) as string) text, source, row_key from values
            (1L, hex('one text of its own for the tests'), 's', 1), (1L, hex('a copied text with a few words more'), 's', 2),
            (9L, hex('a copied text with a few words more'), 's', 3), (4L, hex('twice the very same row in here'), 's', 4),
            (4L, hex('twice the very same row in here'), 's', 4), (null, hex('nameless twins are two rows'), 's', 5),
            (null, hex('nameless twins are two rows'), 's', 5), (6L, '61FF62', 's', 6), (7L, '61FE62', null, 7)
            as rows(doc_id, bytes, source, row_key)
    """)


@pytest.mark.parametrize("operator", [exact_dedup, simhash])
def test_dedup_keeps_one_row_of_each_group(odd_rows, operator):
    kept = operator.keep_one_of_each(odd_rows)
    assert kept.columns == odd_rows.columns
    texts = [bytes(r[0]) for r in kept.select(F.col("text").cast("binary")).collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {bytes(r[0]) for r in odd_rows.select(F.col("text").cast("binary")).collect()}
    copied = [r.doc_id for r in kept.collect() if r.row_key in (2, 3)]
    assert copied == ([9] if operator is exact_dedup else [1])


def test_broken_text_is_read_by_every_operator(spark, odd_rows):
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1), (6, 1, 1)], LABELS)
    assert quality.score_quality(odd_rows, labels).count() == 9
    assert quality.keep_good(odd_rows, labels).columns == odd_rows.columns
    assert toxicity.score_toxicity(odd_rows, labels, ["quality", "toxic"]).count() == 9
    assert licenses.find_licenses(odd_rows).count() == 0
    packed = packing.pack(odd_rows, packing.default_tokenizer())
    assert packed.where("start = 0").count() == 9
    assert exact_dedup.resolve(odd_rows).where("doc_id in (6, 7)").select("text_sha256").distinct().count() == 2
