"""Mined phrases equal those of counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlens.llm import phrases
from ledgerlens.llm.phrases import collocations


def counted(rows, min_count, top):
    """All phrases counted one by one."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        n, found = words[lang], []
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        inside = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and f[q] >= f[q[i:j]]}
        for p in frequent:
            if p not in inside:
                score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n, -score))
    return out


def made_up(seed=3):
    rng = random.Random(seed)
    common = [f"W{i}" for i in range(8)]
    rare = [f"é{i}" for i in range(60)]
    fixed = ["rot Grün blau gelb", "Salt  and\tpepper", "a a a a", "x y", "x y z"]
    rows = [("en", None), ("en", ""), ("en", " \n., "), (None, "na na na na na na na"), (None, "na na na na na na na"),
            ("fr", "only once")]
    for i in range(400):
        words = [rng.choice(common if rng.random() < 0.7 else rare + fixed) for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "de"]), "".join(w + rng.choice([" ", " ", " ", ". ", "\n"]) for w in words)))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)],
                                 "doc_id bigint, text string, lang string").repartition(5)


def test_equal_to_counting_every_phrase(spark):
    rows = made_up()
    for top in (7, 40, 2000):
        got = {tuple(r) for r in collocations(table(spark, rows), min_count=5, top=top).collect()}
        assert got == counted(rows, 5, top)


def test_growth_stops_at_words_that_are_too_frequent(spark, monkeypatch):
    """Frequent first words are never grown once the top is settled."""
    rows = [("en", "rare pair"), ("en", "odd couple")] * 5 + [("en", "the the of the of of")] * 200
    grown = []
    count = phrases._phrase_counts
    monkeypatch.setattr(phrases, "_phrase_counts", lambda *a, **k: grown.append(1) or count(*a, **k))
    got = collocations(table(spark, rows), min_count=5, top=2).collect()
    assert {r.phrase for r in got} == {"rare pair", "odd couple"} and len(grown) == 3


def test_empty_table(spark):
    assert collocations(table(spark, made_up()[:1]).filter("false")).count() == 0
    assert collocations(table(spark, made_up()[:3])).count() == 0
