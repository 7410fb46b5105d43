"""Removed words equal those of a plain scan over all windows."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import repeats


def plain_removal(texts):
    words = [(t or "").encode().split() for t in texts]
    seen, out = set(), {}
    for i, w in enumerate(words):
        gone = set()
        for p in range(len(w) - 19):
            window = tuple(w[p:p + 20])
            if window in seen:
                gone.update(range(p, p + 20))
            seen.add(window)
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def repeated_texts():
    rng = random.Random(4)
    vocabulary = [f"wö{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 60, 200)]
    texts = [None, "", " \n", "a b", "x " * 50, "x y " * 30]
    for _ in range(120):
        w = []
        for _ in range(rng.randint(1, 5)):
            w += rng.choice(passages)[rng.choice([0, 0, 3]):] if rng.random() < 0.5 else \
                rng.choices(vocabulary, k=rng.randint(0, 60))
        texts.append(rng.choice([" ", "\n", " \t"]).join(w))
    return texts + texts[6:20]


@pytest.mark.parametrize("max_group", [repeats.MAX_GROUP, 3])
def test_equal_to_a_plain_scan(make_docs, max_group):
    texts = repeated_texts()
    docs = make_docs(texts).repartition(6)
    found = repeats.remove_repeats(docs, max_group=max_group)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()}
    assert got == plain_removal(texts)


def test_repeated_rows_count_as_one_document(make_docs):
    texts = repeated_texts()[:60]
    docs = make_docs(texts)
    docs = docs.union(docs.filter("doc_id % 3 = 0")).repartition(5)
    got = [(r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert len(got) == 80
    assert set(got) == set(plain_removal(texts).items())


def test_empty_table(make_docs):
    assert repeats.remove_repeats(make_docs(["a"]).filter("false")).count() == 0
