"""Phrase mining against a plain version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from groundhum.llm import collocations

DOCS = "doc_id long, lang string, text string, word string, part int"  # two columns that the operator uses itself


def _plain(rows, least, most, covered):
    f, n = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i:i + size])] += 1
    found = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in found.items():
        longer = [b for (g, w), b in found.items() if g == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * b >= covered * a for b in longer):
            continue
        cuts = [(10**6 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
            for lang, rows in out.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "old", "mill", "é", "ö,", "of.", "x" * 50, "a", "b"]
    phrases = ["old mill of", "New York city", "new york", "a\tb\nc"]
    text = lambda: " ".join(rng.choice(words + phrases) for _ in range(rng.randint(0, 80)))
    rows = [(i % 50, rng.choice(["en", "de", None]), text(), "w", 1) for i in range(60)]
    rows += [(None, "en", None, None, None), (1, "fr", "", "w", 1), (2, "en", "!?.", "w", 1), (3, "en", "a b " * 3000, "w", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    for most in (5, 2_000):
        got = [tuple(r) for r in collocations.mine(docs, least=4, most=most).collect()]
        assert sorted(got) == sorted(_plain(rows, 4, most, 50))
    assert collocations.mine(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, left, right = 123_456_789_012, 223_456_789_013, 987_654_321_098
    row = spark.range(1).select(collocations._score(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)
