"""Score texts for quality with random Fourier features over text statistics.

Each text is described by a dozen statistics.  Random Fourier features turn
ridge regression on them into an approximate Gaussian-kernel regression.  Every
partition sums its share of the normal equations over its labelled documents,
so all labels count and only sums of fixed size travel.  An isotonic curve,
fitted to the labelled documents' binned scores, makes scores probabilities.

Defined results: null and empty texts have zero statistics and are scored like
any other; null labels are not learned from; without labels every score is 0.5;
an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import held_out
from ledgerlens.llm.words import hashed_words, runs
from ledgerlens.session import stored

FEATURES = 160
WIDTH = 3.0
RIDGE = 1e-3
BINS = 400
SUMMING_TASKS = 8

STATISTICS = ("log_words", "word_length", "length_spread", "symbols", "digits", "capitals", "other_letters",
              "line_breaks", "distinct_words", "repeated_pairs", "repeated_runs", "punctuation")


def _class_table() -> np.ndarray:
    table = np.zeros((256, 6), bool)
    for k, members in enumerate((b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), bytes(range(195, 256)),
                                 b"\n", b".,;:!?")):
        table[list(members), k] = True
    return table


_CLASSES = _class_table()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text."""
    out = [np.zeros((0, len(STATISTICS)))]
    for block in hashed_words(texts):
        n = np.diff(block.bounds)
        row = np.repeat(np.arange(len(n)), n)
        words = np.maximum(n, 1)
        length = (block.end - block.begin).astype(float)
        per_text = lambda values: np.bincount(row, values, len(n)) / words
        mean = per_text(length)
        # Since the word before, or for a text's first word since its begin.
        since = np.where(np.diff(row, prepend=-1) == 0, np.concatenate([[0], block.end])[:len(row)], block.begin)
        classes = []
        for k in range(_CLASSES.shape[1]):  # counted up to each word's end
            sums = np.concatenate([[0], np.cumsum(_CLASSES[block.data, k])])
            before = block.begin if k != 4 else since
            classes.append(per_text((sums[block.end] - sums[before]).astype(float)))

        def repeated(size):
            found = runs(block.hashes, size) if size > 1 else block.hashes
            inside = row[:len(found)] == row[size - 1:]  # not into the next text
            where, found = row[:len(found)][inside], found[inside]
            keys = np.sort((where.astype(np.uint64) << np.uint64(44)) | (found >> np.uint64(20)))
            again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)
            return np.bincount(again.astype(np.int64), minlength=len(n)) / words

        out.append(np.stack([
            np.log1p(n), mean, np.sqrt(np.maximum(per_text(length ** 2) - mean ** 2, 0)), *classes[:5],
            1 - repeated(1), repeated(2), repeated(4), classes[5]], axis=1))
    return np.concatenate(out)


class Model(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray


def _fourier(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(5)
    angles = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
    turn = rng.uniform(0, 2 * np.pi, FEATURES)
    z = np.clip((x - mean) / spread, -6, 6)
    waves = np.sqrt(2 / FEATURES) * np.cos(z @ angles + turn)
    return np.concatenate([waves, np.ones((len(x), 1))], axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy() for c in STATISTICS], axis=1)


def isotonic(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weight):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def fit(statistics: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from all labelled rows; ``labels`` has doc_id and quality."""
    known = statistics.join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    known = stored(known.select(F.col("quality").cast("double").alias("y"), *STATISTICS), "labelled-statistics")
    first = known.agg(F.count("y"), *[f(c) for c in STATISTICS for f in (F.avg, F.stddev_pop)]).first()
    if not first[0]:
        return None
    mean, spread = np.array(first[1::2]), np.array(first[2::2]) + 1e-3
    size = FEATURES + 1

    def equations(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = _fourier(_matrix(batch), mean, spread)
            total += z.T @ np.concatenate([z, batch.column("y").to_numpy()[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches):
        total = np.zeros(size * (size + 1))
        for batch in batches:
            for raw in batch.column(0):
                total += np.frombuffer(raw.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = known.mapInArrow(equations, "sums binary").repartition(SUMMING_TASKS).mapInArrow(add, "sums binary")
    total = sum(np.frombuffer(r.sums) for r in parts.collect()).reshape(size, size + 1)
    weights = np.linalg.solve(total[:, :size] + RIDGE * first[0] * np.eye(size) / FEATURES, total[:, size])

    def bins(batches):
        for batch in batches:
            raw = _fourier(_matrix(batch), mean, spread) @ weights
            at = np.clip(np.floor((raw + 0.5) * BINS / 2), 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column("y")], ["bin", "y"])

    curve = (known.mapInArrow(bins, "bin int, y double").groupBy("bin")
             .agg(F.count("y").alias("n"), F.avg("y").alias("y")).orderBy("bin").toPandas())
    levels = isotonic(curve["y"].to_numpy(), curve["n"].to_numpy().astype(float))
    return Model(mean, spread, weights, (curve["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5, levels)


def with_score(model: Model | None):
    def score(batches):
        for batch in batches:
            if model is None:
                out = np.full(batch.num_rows, 0.5)
            else:
                raw = _fourier(_matrix(batch), model.mean, model.spread) @ model.weights
                # A trace of the raw score keeps documents on one step apart.
                out = 0.98 * np.interp(raw, model.knots, model.levels) + 0.02 * np.clip((raw + 0.5) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    return score


def statistics_table(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every document, stored."""

    def describe(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, text_statistics(batch.column(1)).T.copy())],
                ["doc_id", *STATISTICS])

    schema = "doc_id bigint, " + ", ".join(f"{c} double" for c in STATISTICS)
    return stored(docs.select("doc_id", "text").mapInArrow(describe, schema), "text-statistics")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document, learned from ``labels``."""
    statistics = statistics_table(docs)
    return statistics.mapInArrow(with_score(fit(statistics, labels)), "doc_id bigint, score double")


def quality_model_job(spark, tables_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(docs, labels.filter(~held_out(3, 1))).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
