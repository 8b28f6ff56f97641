"""Phrase mining against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterledger.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows, min_count, longest, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:j] for p, a in good.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        rated = []
        for p, a in good.items():
            if p not in hidden:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], start=1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that phrases of all lengths repeat and tie."""
    rng = random.Random(3)
    vocabulary = ["ta", "Re", "mi", "SOL", "é", "ﬁ", "𝄞", "ku", "x-1", "É"]
    out = []
    for k in range(300):
        words = [rng.choice(vocabulary[:3 + k % 8]) for _ in range(rng.choice([1, 3, 40, 90]))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", " \t ", ". ", ",", "\n", " : "]) for w in words)
        out.append((rng.choice(["en", "en", "de", None, "und"]), text))
    out += [("en", "New York City hall " * 50), ("en", None), ("en", ""), ("fr", None), ("es", "..,, \n"), ("de", "la " * 3000)]
    return out


@pytest.mark.parametrize("min_count, top", [(5, 2000), (30, 7)])
def test_phrases_equal_a_brute_force_count(spark, rows, min_count, top):
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(5).withColumn("count", F.lit("mine")).withColumn("mark", F.lit(1))
    got = phrases.best_phrases(frame, min_count=min_count, top=top)
    assert sorted(map(tuple, got.collect())) == brute(rows, min_count, 4, 80, top)


def test_no_texts_give_no_phrases(nothing):
    assert phrases.best_phrases(nothing).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    big = 9 * 10 ** 18
    counts = spark.createDataFrame([("en", "a", big), ("en", "b", big), ("en", "a b", big - 1), ("en", "", big)],
                                   "lang string, phrase string, count long")
    assert [tuple(r) for r in phrases.rate_phrases(counts).collect()] == [("en", "a b", big - 1, big, big, 999999)]
