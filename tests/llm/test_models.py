"""Both classifiers separate held-out documents and cope with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm import quality_model, toxicity

ODD = [None, "", " \n", "a", "é" * 5000, "word " * 9000]


def texts(seed, n):
    """Made-up words; every third text holds a few that stand for insults."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    out = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(20, 120))
        for _ in range(3 if i % 3 == 0 else 0):
            words[rng.randrange(len(words))] = "zorr" + rng.choice(["ak", "el", "um", "isch"])
        out.append(" ".join(words))
    return out


def labelled(spark, name, rows):
    return spark.createDataFrame(rows, f"doc_id bigint, {name} int")


def test_toxic_words_are_learned(make_docs, spark):
    docs = make_docs(texts(1, 400) + ODD)
    labels = labelled(spark, "toxic", [(i, int(i % 3 == 0)) for i in range(300)] + [(301, None), (None, 1)])
    model, cuts = toxicity.fit(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model, cuts).collect()}
    assert len(rows) == 400 + len(ODD)
    assert all(0 <= r.score <= 1 for r in rows.values())
    right = [(rows[i].score >= toxicity.CUT) == (i % 3 == 0) for i in range(300, 400)]
    assert np.mean(right) > 0.95
    assert toxicity.score_toxicity(docs.filter("false"), model, cuts).count() == 0
    assert toxicity.fit(docs, labels.filter("toxic = 0")) == (0.0, {})


def test_noisy_texts_score_low(make_docs, spark):
    good = texts(2, 300)
    rows = [t if i % 4 else " ".join(w + "%%%" for w in t.split()) for i, t in enumerate(good)]
    docs = make_docs(rows + ODD)
    labels = labelled(spark, "quality", [(i, int(i % 4 > 0)) for i in range(200)] + [(201, None)])
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}
    assert len(scores) == 300 + len(ODD)
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(200, 300)]) > 0.97
    unknown = quality_model.score_quality(docs, labels.filter("false"))
    assert {r.score for r in unknown.collect()} == {0.5}


def test_isotonic_levels():
    got = quality_model.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 3, 1]))
    assert np.allclose(got, [0.1, 0.35, 0.35, 0.9])


def test_scores_depend_on_the_text_alone(make_docs, spark):
    """Neighbours, their order and empty texts change nothing."""
    rows = [x for t in texts(3, 60) for x in (t, "", t + "\n\n", None, "a b a b a b")]
    docs = make_docs(rows)
    model, cuts = toxicity.fit(docs, labelled(spark, "toxic", [(i, int(i % 15 == 0)) for i in range(0, 300, 5)]))
    alone = {t: quality_model.text_statistics(pa.array([t])).tolist() for t in set(rows)}
    for seed in (1, 2):
        order = random.Random(seed).sample(range(len(rows)), len(rows))
        together = quality_model.text_statistics(pa.array([rows[i] for i in order]))
        assert all(np.allclose(x, alone[rows[i]]) for i, x in zip(order, together))
    scores = {}
    for parts in (1, 7):
        for r in toxicity.score_toxicity(docs.repartition(parts, "text"), model, cuts).collect():
            scores.setdefault(rows[r.doc_id] or "", []).append(r.score)
    assert all(np.ptp(x) < 1e-6 for x in scores.values())
