"""Resampling and the radix sort against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ratewise.llm import radix, resampling


@pytest.mark.parametrize("size", [1, 500])
def test_ranks_follow_the_keys(spark, size, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_ROWS", 64)
    r = random.Random(size)
    hot = [(7, r.randrange(-5, 5), i) for i in range(size // 2)]  # half of all rows share a key
    rows = hot + [(r.choice([-(2**63), 2**63 - 1, 0, r.randrange(10**6)]), r.getrandbits(40), i) for i in range(size)]
    frame = spark.createDataFrame(rows, "major bigint, minor bigint, own bigint").repartition(3)
    got = sorted(radix.with_ranks(frame, ["major", "minor"]).collect(), key=lambda row: row.rank)
    assert [row.rank for row in got] == list(range(1, len(rows) + 1))
    assert [(row.major, row.minor) for row in got] == sorted((a, b) for a, b, _ in rows)
    assert sorted(tuple(row)[:3] for row in got) == sorted(rows)
    assert radix.with_ranks(frame.where("own < 0"), ["minor"]).count() == 0


def _features(text, run_words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [
        zlib.crc32(" ".join(words[i:i + n]).encode()) % 97 for n in range(1, run_words + 1) for i in range(len(words) - n + 1)
    ]


@pytest.mark.parametrize("run_words", [1, 3])
def test_draw_matches_plain_python(spark, run_words):
    r = random.Random(5)
    vocabulary = "alpha beta gamma Delta river ñandú É paper, green. house".split()
    docs = [(i, " ".join(r.choice(vocabulary[i % 4:]) for _ in range(r.randint(0, 30)))) for i in range(200)]
    docs += [(3, docs[3][1]), (500, None), (501, ""), (None, docs[7][1] * 3)]
    target = [" ".join(r.choice(vocabulary[:5]) for _ in range(20)) for _ in range(10)] + [None]
    s, t = (Counter(b for text in texts for b in _features(text, run_words)[1]) for texts in ([d for _, d in docs], target))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)
    ]
    want = []
    for doc_id, text in docs:
        words, features = _features(text, run_words)
        weight, score = sum(gain[b] for b in features), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"11:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([doc_id, words, len(features), weight, score, None])
    able = sorted((w for w in want if w[0] is not None and w[1] >= 8), key=lambda w: (-w[4], w[0]))
    for rank, row in enumerate(able[:len(able) * 30 // 100], 1):
        row[5] = rank
    frame = spark.createDataFrame([(i, x, "x") for i, x in docs], "doc_id int, text string, weight string").repartition(3)
    got = resampling.resample(
        frame, spark.createDataFrame([(x,) for x in target], "text string"), 30, 8, 97, run_words, 11
    ).collect()
    assert sorted(map(list, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.resample(empty, empty).count() == 0
