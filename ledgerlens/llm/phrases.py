"""Mine phrases whose words stand together far more often than chance.

A phrase of 2 to 5 words that occurs ``min_count`` times or more scores
floor(1000 a n / (l r)): a is its own frequency, n the number of words of its
language, l and r the frequencies of its two parts at the cut where this is
lowest.  Phrases that never occur without the same neighbour are dropped in
favour of the longer phrase.

Only the best ``top`` phrases of a language are wanted, so phrases are grown
best first.  As r is at least a, a phrase that starts with word w scores at most
1000 n / f(w): rare first words promise most.  Each round grows the phrases of
the most promising first words that are left, then looks up the score of the
last phrase still in the top.  It ends for a language when no word left could
reach that score, ties included.

The texts are read twice: to count words, and to store the runs of frequent
words as hashes.  A round reads these runs four times, each time letting fewer
positions pass:

1. pairs that start with the round's words,
2. longer phrases that start with a frequent pair,
3. the words of the frequent phrases, and whether their neighbours ever change,
4. how often their last parts occur anywhere.

What tasks are told to look for is a sieve of fixed size, whatever the corpus
holds: a bit for each hash value in question.  A wrong pass costs a little work
and is removed by the join that follows.  All counts are summed within tasks
before they are shuffled.

Words and phrases are told apart by 64-bit hashes.  Defined results: null
texts are empty, a null language is ``und``, repeated rows count each time, and
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.words import hashed_words, mix, runs, signed
from ledgerlens.session import stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
SIEVE_BITS = 26
# First words of the first round occur up to FIRST_REACH * min_count times.
# While a language has too few phrases, each round reaches WIDEN times further.
FIRST_REACH, WIDEN = 4, 100
BLOCK_WORDS = 1 << 19

_ENDS = np.arange(256, dtype=np.uint8)
_ENDS[[10, 11, 12, 13, *b".,;:!?"]] = 10


class Block(NamedTuple):
    """Words of some texts: hashes that differ by language, the piece and text
    each belongs to, and its bytes in data."""

    hashes: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def word_blocks(langs: pa.Array, texts: pa.Array) -> Iterator[Block]:
    """Split texts into pieces at punctuation and line ends, and these into words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if data is not None:
        data = pa.py_buffer(_ENDS[np.frombuffer(data, np.uint8)])
    texts = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, data], offset=texts.offset)
    names = langs.dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest(), "little")
                      for name in names.dictionary.to_pylist()], np.uint64)
    salts = salts[names.indices.to_numpy()] if len(salts) else salts
    for block in hashed_words(texts, lower=True):
        size = np.diff(block.bounds)
        row = np.repeat(np.arange(block.first, block.last), size)
        ends = np.cumsum(block.data == 10)[block.begin]
        piece = np.cumsum(np.diff(ends, prepend=0).astype(bool) | np.diff(row, prepend=-1).astype(bool))
        yield Block(mix(block.hashes ^ salts[row]), piece, row, block.begin, block.end, block.data)


class Sieve:
    """A set of hashes of fixed size in memory; may hold others by mistake."""

    def __init__(self, table: DataFrame, column: str = "h"):
        place = F.shiftrightunsigned(column, 64 - SIEVE_BITS)
        rows = table.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(
            F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned({column}, {64 - SIEVE_BITS}) & 63)))").alias("bits")
        ).toArrow()
        self.__setstate__((rows["at"].to_numpy().astype(np.int32), rows["bits"].to_numpy().view(np.uint64)))
        self.empty = not len(rows)

    def __getstate__(self):
        """Tasks are sent only the parts that are not zero."""
        at = np.flatnonzero(self.bits)
        return at.astype(np.int32), self.bits[at]

    def __setstate__(self, parts):
        self.bits = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
        self.bits[parts[0]] = parts[1]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - SIEVE_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """lang, word, h and count of frequent words; h = 0 counts all words of a language."""

    def count(batches):
        for batch in batches:
            langs = batch.column(0)
            for block in word_blocks(langs, batch.column(1)):
                found, at, times = np.unique(block.hashes, return_index=True, return_counts=True)
                word = [block.data[b:e].tobytes().lower() for b, e in zip(block.begin[at], block.end[at])]
                rows, sizes = np.unique(block.row, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    langs.take(pa.array(np.concatenate([block.row[at], rows]))),
                    pa.array(word + [b""] * len(rows), pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([signed(found), np.zeros(len(rows), np.int64)])),
                    pa.array(np.concatenate([times, sizes])),
                ], ["lang", "word", "h", "count"])

    rows = docs.mapInArrow(count, "lang string, word string, h bigint, count bigint")
    return rows.groupBy("lang", "word", "h").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)


def _frequent_runs(docs: DataFrame, frequent: Sieve) -> DataFrame:
    """lang and words: a text's runs of frequent words as hashes, a zero before each run."""

    def emit(batches):
        for batch in batches:
            langs = batch.column(0)
            for block in word_blocks(langs, batch.column(1)):
                at = np.flatnonzero(frequent.has(block.hashes))
                if not len(at):
                    continue
                starts = (np.diff(at, prepend=-2) != 1) | (np.diff(block.piece[at], prepend=-1) != 0)
                alone = starts & np.append(starts[1:], True)
                at, starts = at[~alone], starts[~alone]
                place = np.arange(len(at)) + np.cumsum(starts)
                words = np.zeros(len(at) + starts.sum(), np.uint64)
                words[place] = block.hashes[at]
                rows, first = np.unique(block.row[at], return_index=True)
                bounds = np.append(place[first] - 1, len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(rows)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(signed(words)))],
                    ["lang", "words"])

    return docs.mapInArrow(emit, "lang string, words array<bigint>")


def _run_blocks(batches, column: int = 0) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Words of successive rows in one array, with a last zero, and the rows."""
    for batch in batches:
        ends = np.cumsum(batch.column(column).value_lengths().to_numpy(zero_copy_only=False))
        first = 0
        while first < len(ends):
            start = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, start + BLOCK_WORDS, "right")), first + 1)
            part = batch.slice(first, last - first)
            yield np.append(part.column(column).flatten().to_numpy(), 0).view(np.uint64), part
            first = last


def _phrases(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases of ``length`` words within runs."""
    hashes = words if length == 1 else runs(words, length)
    whole = np.ones(len(hashes), bool)
    for k in range(length):
        whole &= words[k:k + len(hashes)] != 0
    at = np.flatnonzero(whole)
    return at, hashes[at]


def _phrase_counts(texts: DataFrame, lengths: range, min_count: int, *, starts: Sieve | None = None,
                   pairs: Sieve | None = None, wanted: Sieve | None = None) -> DataFrame:
    """h and count of the phrases that pass the sieves and are frequent.

    ``starts`` must hold a phrase's first word, ``pairs`` its first two and
    ``wanted`` the phrase itself.
    """

    def emit(batches):
        for words, _ in _run_blocks(batches):
            first = starts.has(words) if starts else np.ones(len(words), bool)
            if pairs:
                first[:-1] &= pairs.has(runs(words, 2))
            for length in lengths:
                at, found = _phrases(words, length)
                passed = first[at] & wanted.has(found) if wanted else first[at]
                yield pa.RecordBatch.from_arrays([pa.array(signed(found[passed]))], ["h"])

    return (texts.select("words").mapInArrow(emit, "h bigint").groupBy("h").count()
            .filter(F.col("count") >= min_count))


def _described(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """h, words and a of the phrases that no longer one can stand for.

    A longer phrase is as frequent as one in it only if the word before or the
    word after is always the same.  Rare neighbours are zeros here; none of
    them can always be there.
    """
    wanted = Sieve(phrases)

    def emit(batches):
        for words, _ in _run_blocks(batches):
            for length in range(2, LONGEST + 1):
                at, found = _phrases(words, length)
                passed = wanted.has(found)
                at, found = at[passed], found[passed]
                if not len(at):
                    continue
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                firsts = np.flatnonzero(np.diff(found, prepend=~found[0]))
                before, after = signed(words[at - 1]), signed(words[at + length])
                sample = words[at[firsts][:, None] + np.arange(length)]
                bounds = np.arange(0, sample.size + 1, length, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(found[firsts])), pa.ListArray.from_arrays(bounds, pa.array(signed(sample.ravel())))]
                    + [pa.array(f.reduceat(x, firsts)) for x in (before, after) for f in (np.minimum, np.maximum)],
                    ["h", "words", "before", "before_most", "after", "after_most"])

    rows = texts.select("words").mapInArrow(
        emit, "h bigint, words array<bigint>, before bigint, before_most bigint, after bigint, after_most bigint")
    seen = rows.groupBy("h").agg(F.first("words").alias("words"), *[
        f(c).alias(c) for c, f in zip(("before", "before_most", "after", "after_most"), (F.min, F.max) * 2)])
    longer = "before = before_most and before <> 0 or after = after_most and after <> 0"
    return (seen.filter(f"size(words) = {LONGEST} or not ({longer})").join(phrases, "h")
            .select("h", "words", F.col("count").alias("a")))


def _cuts(batches):
    """Each phrase with the hashes of both parts at every cut."""
    for words, rows in _run_blocks(batches, column=1):
        size = rows.column(1).value_lengths().to_numpy()
        first = np.cumsum(size) - size
        for length in range(2, LONGEST + 1):
            of = np.flatnonzero(size == length)
            for k in range(1, length):
                part = lambda at, n: pa.array(signed(words[at] if n == 1 else runs(words, n)[at]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(of)), rows.column(2).take(pa.array(of)),
                     pa.array(np.full(len(of), k, np.int32)), pa.array(np.full(len(of), length - k, np.int32)),
                     part(first[of], k), part(first[of] + k, length - k)],
                    ["h", "a", "k", "rest", "left", "right"])


def _scored(texts: DataFrame, words: DataFrame, phrases: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the phrases that are not dropped."""
    kept = stored(_described(texts, phrases), "described-phrases")
    cuts = kept.mapInArrow(_cuts, "h bigint, a bigint, k int, rest int, left bigint, right bigint")
    rests = cuts.filter("rest > 1").select(F.col("right").alias("h"))
    rests = _phrase_counts(texts, range(2, LONGEST), 1, wanted=Sieve(rests))
    single = words.select("h", "count")
    left = single.union(phrases).select(F.col("h").alias("left"), F.col("count").alias("l"))
    right = single.union(rests).select(F.col("h").alias("right"), F.col("count").alias("r"))
    spelled = (kept.select("h", F.posexplode("words").alias("at", "word_h"))
               .join(words.select(F.col("h").alias("word_h"), "lang", "word"), "word_h")
               .groupBy("h").agg(F.first("lang").alias("lang"),
                                 F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("h", "lang", F.concat_ws(" ", "words.word").alias("phrase")))
    n = words.filter("h = 0").select("lang", F.col("count").alias("n"))
    exact = "decimal(19,0)"
    score = f"1000 * cast(a as {exact}) * cast(n as {exact}) div (cast(l as {exact}) * cast(r as {exact}))"
    lowest = F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.join(left, "left").join(right, "right").join(spelled.join(n, "lang"), "h")
            .groupBy("lang", "phrase", "a", "n").agg(lowest)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _first(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)


def _by_language(values: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = stored(_word_counts(docs, min_count), "frequent-words")
    texts = stored(_frequent_runs(docs, Sieve(words)), "frequent-runs")
    # Per language: words, the largest word frequency, and how far growth went.
    state = {r.lang: [r.n, r.most or 0, 0, FIRST_REACH * min_count] for r in words.groupBy("lang").agg(
        F.max(F.when(F.col("h") == 0, F.col("count"))).alias("n"),
        F.max(F.when(F.col("h") != 0, F.col("count"))).alias("most")).collect()}
    best = None
    while open_ := {lang: s for lang, s in state.items() if s[2] < s[1]}:
        done, reach = (_by_language({lang: s[i] for lang, s in open_.items()}) for i in (2, 3))
        starts = Sieve(words.filter("h <> 0").filter((F.col("count") > done) & (F.col("count") <= reach)))
        if not starts.empty:
            here = texts.filter(F.col("lang").isin(list(open_)))
            pairs = stored(_phrase_counts(here, range(2, 3), min_count, starts=starts), "frequent-pairs")
            longer = _phrase_counts(here, range(3, LONGEST + 1), min_count, starts=starts, pairs=Sieve(pairs))
            found = _scored(here, words, stored(pairs.union(longer), "frequent-phrases"))
            # A word that passed the sieve by mistake may come twice.
            found = found if best is None else best.drop("rank").union(found).distinct()
            best = stored(_first(found, top), "best-phrases")
        last = {} if best is None else {
            r.lang: r.score for r in best.filter(F.col("rank") == top).select("lang", "score").collect()}
        for lang, s in open_.items():
            n, most, _, reach = s
            # Words left can matter while 1000 n / f is not below the last score.
            needed = min(most, 1000 * n // last[lang]) if last.get(lang) else most
            s[1:] = needed, reach, needed if last.get(lang) else reach * WIDEN
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if best is None:
        return docs.sparkSession.createDataFrame(
            [], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    return best.select(*columns)


def phrases_job(spark, tables_dir: str) -> DataFrame:
    """The best collocations of every language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
