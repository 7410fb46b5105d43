"""Score texts for toxicity with a small convolutional network.

Words are embedded by hashes of the word and of its first letters, so forms of
a known word that were never seen still resemble it.  Filters one, two and
three words wide slide over the whole text, max pooling keeps each filter's
strongest response, and a logistic layer turns these into a score.  Training is
plain numpy on a bounded sample of labelled documents; scoring runs where the
texts are.

A score never depends on language or source.  Besides, each language gets its
own threshold, calibrated on held-back training documents, for those who want
a decision that suits the language.

Defined results: null and empty texts get the score of a text without any
evidence; unlabelled rows and null labels are not learned from; without both
labels to learn from, every score is the share of toxic labels; an empty table
gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import hashed_words, mix

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
FIRST_BYTES = 4
# Labelled documents learned from: at most so many of each label.
MAX_TOXIC, MAX_CLEAN = 3000, 5000
EPOCHS = 6
BATCH = 32
CUT = 0.3

_SPAN = max(WIDTHS) - 1


class Texts(NamedTuple):
    """Bucket numbers of words and beginnings; each text ends in _SPAN zeros, and
    one without words has another zero in their place."""

    words: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    size: np.ndarray


def bucketed(texts: pa.Array):
    """Blocks of texts as bucket numbers."""
    for block in hashed_words(texts, lower=True):
        head = np.zeros(len(block.begin), np.uint64)
        for k in range(FIRST_BYTES):
            at = np.minimum(block.begin + k, len(block.data) - 1)
            byte = np.where(block.begin + k < block.end, block.data[at] | 0x20, 0) if len(at) else at
            head = head * np.uint64(257) + byte.astype(np.uint64)
        size = np.diff(block.bounds)
        room = np.maximum(size, 1) + _SPAN
        begin = np.cumsum(room) - room
        place = np.arange(len(head)) + np.repeat(begin - block.bounds[:-1], size)
        out = np.zeros((2, room.sum()), np.int32)
        for row, values in zip(out, (block.hashes, mix(head))):
            row[place] = 1 + (values % np.uint64(BUCKETS - 1)).astype(np.int32)
        yield Texts(out[0], out[1], begin, np.maximum(size, 1))


class Network:
    """Two embedding tables, filters of several widths and a logistic layer."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.05, (2, BUCKETS, DIMENSIONS)).astype(np.float32)
        self.tables[:, 0] = 0
        self.filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.shift, self.scale = np.float32(-2), np.float32(1)

    def start_from_evidence(self, docs: list[np.ndarray], labels: np.ndarray) -> None:
        """Let the first dimension hold how unevenly each bucket's documents
        are labelled, in standard deviations, and one filter of each width see it."""
        share = labels.mean()
        for t in range(2):
            seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
            for d, y in zip(docs, labels):
                found = np.unique(d[t])
                seen[found] += 1
                toxic[found] += y
            z = (toxic - seen * share) / (np.sqrt(seen * share * (1 - share)) + 1.5)
            self.tables[t, :, 0] = np.clip(z, -1, 8) / 4
            self.tables[t, 0] = 0
        for f in self.filters:
            f[:, 0, 0] = 1 / len(f)

    def projected(self) -> list[np.ndarray]:
        """Both tables times all filters: a text then needs look-ups only."""
        bank = np.concatenate([f.transpose(1, 0, 2).reshape(DIMENSIONS, -1) for f in self.filters], axis=1)
        return [table @ bank for table in self.tables]

    def pooled(self, texts: Texts, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in every text."""
        response = words[texts.words] + starts[texts.starts]
        edges = np.stack([texts.begin, texts.begin + texts.size], axis=1).ravel()
        n, at, out = len(response) - _SPAN, 0, []
        for width in WIDTHS:
            total = response[:n, at:at + FILTERS].copy()
            for k in range(1, width):
                total += response[k:n + k, at + k * FILTERS:at + (k + 1) * FILTERS]
            at += width * FILTERS
            total = np.concatenate([total, np.full((_SPAN, FILTERS), -9, np.float32)])
            out.append(np.maximum.reduceat(total, edges, axis=0)[::2])
        return np.concatenate(out, axis=1)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return (np.maximum(pooled, 0) @ self.out + self.shift) * self.scale

    def train(self, docs: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, seed: int = 2) -> None:
        """Gradient steps (Adagrad); only each filter's strongest place learns."""
        rng = np.random.default_rng(seed)
        sums = {"tables": np.full_like(self.tables, 0.1), "out": np.full_like(self.out, 0.1), "shift": 0.1}
        filter_sums = [np.full_like(f, 0.1) for f in self.filters]
        for _ in range(EPOCHS):
            order = rng.permutation(len(docs))
            for part in np.array_split(order, max(1, len(order) // BATCH)):
                grad_t: list[tuple] = []
                grad_f = [np.zeros_like(f) for f in self.filters]
                grad_o, grad_s = np.zeros_like(self.out), 0.0
                for i in part:
                    d = docs[i]
                    x = self.tables[0, d[0]] + self.tables[1, d[1]]
                    n, top, at = len(x) - _SPAN, [], []
                    for f in self.filters:
                        r = sum(x[k:n + k] @ f[k] for k in range(len(f)))
                        best = r.argmax(axis=0)
                        at.append(best)
                        top.append(r[best, np.arange(FILTERS)])
                    hidden = np.maximum(np.concatenate(top), 0)
                    error = (1 / (1 + np.exp(-(hidden @ self.out + self.shift))) - labels[i]) * weight[i]
                    grad_o += error * hidden
                    grad_s += error
                    back = (error * self.out * (hidden > 0)).reshape(len(WIDTHS), FILTERS)
                    for f, g, best, b in zip(self.filters, grad_f, at, back):
                        for k in range(len(f)):
                            g[k] += x[best + k].T * b
                            grad_t.append((d[:, best + k], (f[k] * b).T))
                step = 0.05
                rows = np.concatenate([r for r, _ in grad_t], axis=1)
                change = np.concatenate([c for _, c in grad_t])
                for t in range(2):
                    found, where = np.unique(rows[t], return_inverse=True)
                    g = np.zeros((len(found), DIMENSIONS), np.float32)
                    np.add.at(g, where, change)
                    g[found == 0] = 0
                    sums["tables"][t, found] += g * g
                    self.tables[t, found] -= step * g / np.sqrt(sums["tables"][t, found])
                for f, g, s in zip(self.filters, grad_f, filter_sums):
                    s += g * g
                    f -= step * g / np.sqrt(s)
                sums["out"] += grad_o ** 2
                self.out -= step * grad_o / np.sqrt(sums["out"])
                sums["shift"] += grad_s ** 2
                self.shift -= np.float32(step * grad_s / np.sqrt(sums["shift"]))


def _calibrate(net: Network, logits: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
    """Scale and shift logits so that scores are shares of toxic documents."""
    a, b = 1.0, 0.0
    for _ in range(500):
        error = (1 / (1 + np.exp(-(a * logits + b))) - labels) * weight / weight.sum()
        a = max(a - 0.5 * ((error * logits).sum() + 0.002 * (a - 1)), 0.2)
        b -= 0.5 * (error.sum() + 0.002 * b)
    net.scale, net.shift = np.float32(a), np.float32(net.shift + b / a)


def _best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """Threshold with the best F1 score."""
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    k = int(np.argmax(f1))
    below = scores[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((scores[order[k]] + below) / 2)


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Network | float, dict[str, float]]:
    """A trained network and each language's threshold.

    ``labels`` has doc_id and toxic.  Of each label the documents with the
    smallest hashed ids are taken, up to MAX_TOXIC and MAX_CLEAN.
    """
    known = labels.filter("toxic is not null and doc_id is not null")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        return float(n_toxic > 0), {}
    pick = lambda y, n: known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = pick(1, MAX_TOXIC).union(pick(0, MAX_CLEAN)).select("doc_id", "toxic")

    def gather(batches):
        for batch in batches:
            rows = []
            for t in bucketed(batch.column(2)):
                rows += [np.stack([t.words[b:b + n + _SPAN], t.starts[b:b + n + _SPAN]]).tobytes()
                         for b, n in zip(t.begin, t.size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(rows, pa.binary())],
                                             ["doc_id", "toxic", "lang", "ids"])

    # The sample is bounded above, so it is safe to send to every task.
    rows = (docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text", "lang")
            .mapInArrow(gather, "doc_id bigint, toxic int, lang string, ids binary")
            .toArrow().sort_by("doc_id"))
    y = rows["toxic"].to_numpy().astype(np.float32)
    if not 0 < y.sum() < len(y):
        return float(n_toxic / (n_toxic + n_clean)), {}
    ids = []
    for raw in rows["ids"]:
        pair = np.frombuffer(raw.as_buffer(), np.int32).reshape(2, -1)
        ids.append(np.concatenate([pair, np.zeros((2, max(0, _SPAN + 1 - pair.shape[1])), np.int32)], axis=1))
    weight = np.where(y == 1, n_toxic / y.sum(), n_clean / (len(y) - y.sum())).astype(np.float32)
    weight /= weight.mean()
    back = np.random.default_rng(3).random(len(y)) < 0.25
    if y[back].sum() < 10 or y[~back].sum() < 10:
        back[:] = False
    learn = [d for d, b in zip(ids, back) if not b]
    net = Network()
    net.start_from_evidence(learn, y[~back])
    net.train(learn, y[~back], weight[~back])
    test = back if back.any() else ~back
    logits = np.array([_logit(net, d) for d, chosen in zip(ids, test) if chosen])
    _calibrate(net, logits, y[test], weight[test])
    scores = 1 / (1 + np.exp(-np.array([_logit(net, d) for d, chosen in zip(ids, test) if chosen])))
    languages = np.array([x or "" for x in rows["lang"].to_pylist()])[test]
    cuts = {str(x): _best_cut(scores[languages == x], y[test][languages == x])
            for x in np.unique(languages) if y[test][languages == x].sum() >= 20}
    return net, cuts


def _logit(net: Network, ids: np.ndarray) -> float:
    """Logit of one text, without the cost of projecting whole tables."""
    x = net.tables[0, ids[0]] + net.tables[1, ids[1]]
    n = len(x) - _SPAN
    top = [sum(x[k:n + k] @ f[k] for k in range(len(f))).max(axis=0) for f in net.filters]
    return float(net.logits(np.concatenate(top)))


def _score(model: Network | float):
    def score(batches):
        if isinstance(model, Network):
            tables = model.projected()
        for batch in batches:
            if isinstance(model, Network):
                out = [model.logits(model.pooled(t, *tables)) for t in bucketed(batch.column(1))]
                out = 1 / (1 + np.exp(-np.concatenate(out).astype(np.float64))) if out else np.zeros(0)
            else:
                out = np.full(batch.num_rows, model)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out)],
                                             ["doc_id", "lang", "score"])

    return score


def score_toxicity(docs: DataFrame, model: Network | float, cuts: dict[str, float]) -> DataFrame:
    """doc_id, score, and toxic_for_language by the language's own threshold."""
    scored = docs.select("doc_id", "text", "lang").mapInArrow(
        _score(model), "doc_id bigint, lang string, score double")
    cut = F.lit(CUT)
    for language, value in cuts.items():
        cut = F.when(F.coalesce("lang", F.lit("")) == language, value).otherwise(cut)
    return scored.select("doc_id", "score", (F.col("score") >= cut).alias("toxic_for_language"))


def held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def toxicity_job(spark, tables_dir: str) -> DataFrame:
    """Score every document, learning from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model, cuts = fit(docs, labels.filter(~held_out(4, 2)))
    return score_toxicity(docs, model, cuts).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"), "toxic_for_language")
