"""Languages of unseen texts are found; models equal plain ones."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm.language_models import identified, learn, predictions, word_nats

SYLLABLES = {"aa": ["ka", "ta", "mo", "ri", "su"], "bb": ["sch", "ein", "ung", "ver", "öst"],
             "cc": ["ment", "tion", "é", "que", "ou"], "dd": ["ка", "то", "ри", "му", "но"]}


def made_up(seed, n, languages=tuple(SYLLABLES)):
    """Made-up texts of a language's syllables."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = languages[i % len(languages)]
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        out.append((i, " ".join(words).capitalize() + ".", lang))
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)


def test_languages_of_unseen_texts(spark):
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 - ?", "aa"), (903, "kata", None), (904, "ungein " * 30000, None)]
    models, confidence = learn(table(spark, made_up(1, 400) + odd))
    assert models.languages == sorted(SYLLABLES)
    strange = (905, "xyzzy wqxj zzyq " * 20, None)
    got = {r.doc_id: r for r in identified(table(spark, made_up(2, 200) + odd + [strange]), models, confidence).collect()}
    assert len(got) == 206
    assert np.mean([got[i].lang_pred == lang for i, _, lang in made_up(2, 200)]) > 0.99
    assert np.mean([got[i].accepted for i in range(200)]) > 0.9
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {(got[i].lang_pred, got[i].score, got[i].accepted) for i in (900, 901, 902)} == {("und", 0.0, False)}
    assert got[903].lang_pred == "aa" and got[904].lang_pred == "bb"
    assert got[905].lang_pred in SYLLABLES and not got[905].accepted


def plain_nats(words, word, alphabet):
    """Interpolated Kneser-Ney by the book, for one language's words."""
    counts = [None] * 6
    counts[5] = Counter(("    " + w + " ")[i:i + 5] for w in words for i in range(len(w) + 1))
    for k in (4, 3, 2, 1):
        counts[k] = Counter(g[1:] for g in {g[4 - k:] for g in counts[5]})
    held = [0.0]
    for k in range(1, 6):
        ones, twos = (sum(c == n for c in counts[k].values()) for n in (1, 2))
        held.append(max(0.1, min(0.9, ones / (ones + 2 * twos) if ones + twos else 0.5)))

    def chance(gram):
        k = len(gram)
        if not k:
            return 1 / alphabet
        same = {g: c for g, c in counts[k].items() if g[:-1] == gram[:-1]}
        if not same:
            return chance(gram[1:])
        total = sum(same.values())
        seen = max(same.get(gram, 0) - held[k], 0) / total
        return seen + held[k] * len(same) / total * chance(gram[1:])

    padded = "    " + word + " "
    return -sum(math.log(chance(padded[i:i + 5])) for i in range(len(word) + 1))


def test_equal_to_plain_kneser_ney(spark):
    rows = made_up(5, 40, ("aa", "bb"))
    models, _ = learn(table(spark, rows))
    tests = ["kata", "schein", "k", "zzz", "österung", "mori"]
    characters, nats = word_nats(pa.array(tests), models)
    assert list(characters) == [len(w) + 1 for w in tests]
    for i, lang in enumerate(("aa", "bb")):
        words = [w for _, text, x in rows if x == lang for w in text[:-1].lower().split()]
        assert np.allclose(nats[i], [plain_nats(words, w, models.alphabet) for w in tests])


def test_one_language_and_none(spark):
    docs = table(spark, made_up(1, 20, ("aa",)))
    assert {(r.lang_pred, r.score) for r in identified(docs, *learn(docs)).collect()} == {("aa", 1.0)}
    nothing = learn(docs.filter("false"))
    assert {(r.lang_pred, r.score) for r in identified(docs, *nothing).collect()} == {("und", 0.0)}
    assert identified(docs.filter("false"), *nothing).count() == 0
    assert predictions(docs.withColumn("limit", docs.doc_id), nothing[0]).count() == 20
