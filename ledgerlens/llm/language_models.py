"""Tell languages apart with a character language model of each.

Every language gets an interpolated Kneser-Ney model of the characters in its
words: a character is predicted from the four before it, and where these are
rare, from how many different contexts its shorter endings were seen in.  A
text belongs to the language whose model needs the fewest bits for a character.

The counts cover all labelled texts.  Spark sums them and keeps, for each
language and length, the character sequences that make up at least one part in
MAX_GRAMS / languages of what was counted.  So a model can never hold more than
MAX_GRAMS sequences of each length, however large the corpus; what is dropped
passes its probability on to shorter sequences.  A model is a sorted array of
sequence hashes with their probabilities.

How far to trust a prediction is learned from texts that a model has not seen:
one half of the texts is scored by models of the other half.  ``score`` is the
probability that the language is right, given its lead over the runner-up.
``accepted`` is false for texts that need more bits than nearly all texts of
their language and length; these are likely in a language nobody labelled.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if there is nothing to learn from; texts without a label
are not learned from; repeated rows count each time; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import held_out
from ledgerlens.llm.words import mix
from ledgerlens.session import stored

LENGTH = 5
MAX_GRAMS = 1 << 20
UNKNOWN = "und"
# Texts worked on at a time.
BLOCK_BYTES = 4 << 20
# How much of the evidence to believe; neighbouring characters repeat each other.
TRUST = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)
# Share of a language's own texts that may be rejected.
REJECTED = 0.002


class Table(NamedTuple):
    """Sorted hashes with a value each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


class Models(NamedTuple):
    """Per language and length: discounted probabilities of sequences, and what
    a context leaves to shorter ones."""

    languages: list[str]
    seen: list[list[Table]]
    left: list[list[Table]]
    alphabet: int


class Confidence(NamedTuple):
    trust: float
    limits: dict[tuple[str, int], float]


def text_blocks(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """Rows, whose last column is the text; each word's row and number; and the
    distinct words in lower case."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_string()).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            start = sizes[first - 1] if first else 0
            last = max(int(np.searchsorted(sizes, start + BLOCK_BYTES, "right")), first + 1)
            found = pc.split_pattern_regex(pc.utf8_lower(texts.slice(first, last - first)), r"[^\p{L}\p{M}]+")
            rows = np.repeat(np.arange(last - first), pc.list_value_length(found).to_numpy(zero_copy_only=False))
            words = found.flatten().dictionary_encode()
            number, words = words.indices.to_numpy(), words.dictionary.cast(pa.string())
            letters = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
            real = letters[number] if len(words) else np.zeros(0, bool)
            yield batch.slice(first, last - first), rows[real], number[real], words
            first = last


def _hashes(characters: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hash of the 1 to ``longest`` characters that end at each position."""
    out = [mix(characters + np.uint64(1))]
    for k in range(1, longest):
        before = np.concatenate([np.zeros(k, np.uint64), characters[:-k]])[:len(characters)]
        out.append(mix(out[-1] * np.uint64(0x9E3779B97F4A7C15) + before))
    return out


def _characters(texts: pa.Array) -> np.ndarray:
    """Code points of all texts in a row."""
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)


def word_nats(words: pa.Array, models: Models) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each word, with the end of the word, and the nats each language needs for them."""
    padded = pc.binary_join_element_wise(pa.scalar(" " * (LENGTH - 1)), words, pa.scalar(" "), pa.scalar(""))
    sizes = pc.utf8_length(padded).to_numpy(zero_copy_only=False)
    hashes = _hashes(_characters(padded), LENGTH)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(place >= LENGTH - 1)
    # The same five characters always cost the same.
    _, at, again = np.unique(hashes[-1][ends], return_index=True, return_inverse=True)
    at = ends[at]
    out = np.empty((len(models.languages), len(words)))
    for i, (seen, left) in enumerate(zip(models.seen, models.left)):
        p = np.full(len(at), 1 / models.alphabet)
        for k in range(LENGTH):
            context = hashes[k - 1][at - 1] if k else np.zeros(len(at), np.uint64)
            p = seen[k].find(hashes[k][at], 0.0) + left[k].find(context, 1.0) * p
        out[i] = np.bincount(word[ends], weights=-np.log(p)[again], minlength=len(words))
    return sizes - (LENGTH - 1), out


def _half() -> Column:
    """0 or 1; copies of a text are in the same half."""
    return F.expr("int(xxhash64(text) & 1)")


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, half, word and count of the words of labelled texts."""

    def count(batches):
        for part, rows, number, words in text_blocks(batches):
            langs = part.column(0).dictionary_encode()
            label = langs.indices.to_numpy() * 2 + part.column(1).to_numpy()
            found, times = np.unique(label[rows] * np.int64(len(words) + 1) + number, return_counts=True)
            label, number = np.divmod(found, len(words) + 1)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(label // 2)), pa.array((label % 2).astype(np.int32)),
                 words.take(pa.array(number)), pa.array(times)], ["lang", "half", "word", "count"])

    rows = docs.select("lang", _half().alias("half"), "text")
    return (rows.mapInArrow(count, "lang string, half int, word string, count bigint")
            .groupBy("lang", "half", "word").agg(F.sum("count").alias("count")))


def _probabilities(words: DataFrame) -> DataFrame:
    """lang, gram, p and alphabet: the discounted share of each kept sequence in its context."""
    longest = (
        words.select("lang", "count", F.expr(
            f"explode(transform(sequence(1, length(word) + 1), "
            f"i -> substring(concat('{' ' * (LENGTH - 1)}', word, ' '), i, {LENGTH})))").alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    longest = stored(longest, "character-counts")
    # A shorter sequence counts how many different characters were seen before it.
    endings = longest.select("lang", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(LENGTH - 1)), lambda i: F.substring("gram", i, F.lit(LENGTH)))).alias("gram")).distinct()
    shorter = endings.groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("count"))
    grams = longest.unionByName(shorter).withColumn("size", F.length("gram"))
    grams = stored(grams.withColumn("context", F.expr("left(gram, size - 1)")), "character-counts")
    # What is held back from every count follows from how many were seen once and twice.
    by_size = grams.groupBy("lang", "size").agg(
        F.sum("count").alias("all"),
        F.expr("greatest(0.1, least(0.9, coalesce(try_divide(count_if(count = 1), "
               "count_if(count = 1) + 2 * count_if(count = 2)), 0.5)))").alias("held"))
    contexts = grams.groupBy("lang", "context").agg(F.sum("count").alias("total"))
    scale = grams.agg(F.count_distinct("lang").alias("languages"),
                      F.count_distinct(F.when(F.col("size") == 1, F.col("gram"))).alias("alphabet")).first()
    return (
        grams.join(F.broadcast(by_size), ["lang", "size"])
        .filter(F.col("count") >= F.col("all") * (scale.languages / MAX_GRAMS))
        .join(contexts, ["lang", "context"])
        .select("lang", "gram", F.lit(scale.alphabet).alias("alphabet"),
                ((F.col("count") - F.col("held")) / F.col("total")).alias("p"))
    )


def fit(words: DataFrame) -> Models:
    """Models of all languages from counted words."""
    rows = _probabilities(words).toArrow().combine_chunks()
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    seen, left = [], []
    size = pc.utf8_length(rows["gram"])
    for language in languages:
        tables = ([], [])
        for k in range(1, LENGTH + 1):
            part = rows.filter(pc.and_(pc.equal(rows["lang"], language), pc.equal(size, k)))
            hashes = _hashes(_characters(part["gram"]), k)
            p = part["p"].to_numpy()
            keys = hashes[-1][k - 1::k]
            order = np.argsort(keys)
            tables[0].append(Table(keys[order], p[order]))
            context = hashes[k - 2][k - 2::k] if k > 1 else np.zeros(len(p), np.uint64)
            context, at = np.unique(context, return_inverse=True)
            tables[1].append(Table(context, np.maximum(1 - np.bincount(at, weights=p, minlength=len(context)), 1e-9)))
        seen.append(tables[0])
        left.append(tables[1])
    return Models(languages, seen, left, max(rows["alphabet"].to_pylist(), default=1) + 1)


def predictions(docs: DataFrame, models: Models) -> DataFrame:
    """All columns but text, with lang_pred, letters, entropy (nats a character) and lead.

    ``lead`` is how many nats more the runner-up needs for the whole text.
    """
    others = [f for f in docs.schema if f.name != "text"]
    names = pa.array([*models.languages, UNKNOWN])

    def predict(batches):
        for part, rows, number, words in text_blocks(batches):
            n = part.num_rows
            characters, needed = word_nats(words, models)
            letters = np.bincount(rows, weights=characters[number], minlength=n)
            # Without models, and as the runner-up of a single one: no language at all.
            nats = np.array([np.bincount(rows, weights=x[number], minlength=n) for x in needed] + [np.full(n, np.inf)] * 2)
            best, order = nats.argmin(axis=0), np.sort(nats, axis=0)
            known = (letters > 0) & np.isfinite(order[0])
            entropy = np.where(known, order[0], 0) / np.maximum(letters, 1)
            lead = order[1] - np.where(known, order[0], 0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], names.take(pa.array(np.where(known, best, len(names) - 1))),
                 pa.array(letters.astype(np.int64)), pa.array(entropy), pa.array(np.where(known, lead, 0))],
                [f.name for f in others] + ["lang_pred", "letters", "entropy", "lead"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*[f"`{f.name}`" for f in others], "text").mapInArrow(
        predict, f"{kept}lang_pred string, letters bigint, entropy double, lead double")


def _length_class() -> Column:
    return F.floor(F.log2(F.greatest("letters", F.lit(1))) / 2).cast("int")


def calibrate(docs: DataFrame, models: Models) -> Confidence:
    """How far to trust the models, from labelled texts they have not seen."""
    rows = predictions(docs.select("lang", "text"), models).filter(F.col("lang_pred") != UNKNOWN)
    rows = stored(rows.withColumn("right", F.col("lang") == F.col("lang_pred")), "judged-texts")
    wrongness = lambda t: F.log1p(F.exp(F.least(F.lit(700.0), F.when(F.col("right"), -t).otherwise(t) * F.col("lead"))))
    losses = rows.agg(*[F.sum(wrongness(t)) for t in TRUST]).first()
    limits = rows.filter("right").groupBy("lang", _length_class().alias("class")).agg(
        F.percentile_approx("entropy", 1 - REJECTED, 10000).alias("limit")).collect()
    trust = TRUST[int(np.argmin(losses))] if losses[0] is not None else 1.0
    return Confidence(trust, {(r.lang, r["class"]): r.limit for r in limits})


def learn(docs: DataFrame) -> tuple[Models, Confidence]:
    """Models of the languages in ``docs`` (lang, text), and how far to trust them."""
    docs = docs.filter("lang is not null")
    words = stored(_word_counts(docs), "language-words")
    confidence = calibrate(docs.filter(_half() == 1), fit(words.filter("half = 0")))
    return fit(words), confidence


def identified(docs: DataFrame, models: Models, confidence: Confidence) -> DataFrame:
    """doc_id, lang_pred, score and accepted of every text."""
    limit = F.lit(float("inf"))
    if confidence.limits:
        pairs = [F.lit(x) for (lang, size), most in confidence.limits.items() for x in (f"{size} {lang}", most)]
        limit = F.coalesce(F.create_map(*pairs)[F.concat_ws(" ", _length_class(), "lang_pred")], limit)
    known = F.col("lang_pred") != UNKNOWN
    score = F.when(known, 1 / (1 + F.exp(-confidence.trust * F.col("lead")))).otherwise(0.0)
    return predictions(docs.select("doc_id", "text"), models).select(
        "doc_id", "lang_pred", score.alias("score"), (known & (F.col("entropy") <= limit)).alias("accepted"))


def language_job(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    models, confidence = learn(docs.filter(~held_out(4, 2)))
    return identified(docs, models, confidence).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")
