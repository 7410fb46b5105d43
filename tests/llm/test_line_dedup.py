"""Shared lines are dropped exactly as a plain loop over all lines says."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import dedup_lines

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_dedup(texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(UPPER)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        left = [x for x in lines if shared.get(key(x), i) == i]
        out[i] = (len(lines), len(lines) - len(left), "\n".join(left))
    return out


def test_equal_to_a_plain_loop(make_docs):
    rng = random.Random(5)
    common = [f"Éa shared line number {k} that is long enough to count" for k in range(6)]
    common += ["x" * 39, "y" * 40, "short"]
    texts = [None, "", "\n\n", common[0]]
    for i in range(60):
        lines = [rng.choice(common) if rng.random() < 0.6 else f"own line {i} {rng.random()} " * 2
                 for _ in range(rng.randint(1, 12))]
        lines = [rng.choice([x, x.upper().replace("É", "É"), f" \t{x}\r"]) for x in lines]
        texts.append("\n".join(lines))
    docs = make_docs(texts).withColumn("dropped_by", F.lit(1))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in dedup_lines(docs).collect()}
    assert got == plain_dedup(texts)


def test_empty_table_and_null_ids(make_docs, spark):
    docs = make_docs(["a"]).filter("false")
    assert dedup_lines(docs).count() == 0
    nameless = make_docs(["a\nb"]).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert [r.n_dropped for r in dedup_lines(nameless).collect()] == [0]
