"""Remove long passages that occur earlier in the corpus, word for word.

A window is ``WINDOW`` consecutive words of one document.  Every word of a
window that also starts earlier (in a smaller doc_id, or further up in the
same document) is removed.  Repeats are found with suffix trees:

1. Equal windows contain the same smallest four-word run at the same place.
   Only these anchors are counted across the corpus, about one in nine words;
   windows whose anchor occurs once cannot repeat and go no further.
2. The other suffixes are grouped by a prefix, their anchor.  Where an anchor
   is so frequent that its group would outgrow a task, the prefix is lengthened
   to ``WINDOW`` words, which splits the group.  A batch passes on only the
   first of equal suffixes, so even a passage that a third of all documents
   share reaches a group once a batch.
3. Each group's suffixes are sorted, and neighbours' common prefixes give the
   subtree's internal nodes.  Nodes at least ``WINDOW`` words deep are the
   repeats: all their leaves but the first are removed.

Words are compared by 32-bit codes, 20 in a row.  Defined results: null and
empty texts have no words; texts shorter than a window keep all words; equal
rows with one doc_id count as one document; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.words import Words, hashed_words, mix, runs, signed
from ledgerlens.session import stored

WINDOW = 20
ANCHOR = 4
# Anchors with more occurrences than this get longer prefixes.  Tasks are sent
# the list of these anchors, at most one for so many anchor occurrences.
MAX_GROUP = 200_000

SUFFIXES = "prefix bigint, doc_id bigint, start int, n int, codes binary"


def _anchors(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window of a block, its anchor's place, and all anchor hashes."""
    grams = runs(block.hashes, ANCHOR)
    span = WINDOW - ANCHOR + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), grams
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
    starts = np.flatnonzero(np.arange(len(ends)) + WINDOW <= ends)
    view = np.lib.stride_tricks.sliding_window_view(grams, span)
    return starts, starts + view.argmin(axis=1)[starts], grams


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor occurrence.  Those that a batch sees twice are repeated for
    sure; all but one of them then need no counting and are spread evenly."""
    for batch in batches:
        ids = batch.column(0).fill_null(-1).to_numpy()
        found = []
        for block in hashed_words(batch.column(1)):
            _, at, grams = _anchors(block)
            at = np.unique(at)
            row = np.searchsorted(block.bounds, at, "right") - 1
            found.append((grams[at], ids[block.first + row], at - block.bounds[row]))
        if not found:
            continue
        anchor, doc, pos = (np.concatenate(x) for x in zip(*found))
        _, first, which, times = np.unique(anchor, return_index=True, return_inverse=True,
                                           return_counts=True)
        weight = times[which].astype(np.int32)
        surplus = np.ones(len(anchor), bool)
        surplus[first] = False
        anchor = np.where(surplus, mix(anchor + np.arange(len(anchor)).astype(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(anchor)), pa.array(doc), pa.array(pos.astype(np.int32)), pa.array(weight)],
            ["anchor", "doc_id", "pos", "times"])


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that occur twice or more: anchor, doc_id, pos and total."""
    rows = docs.mapInArrow(_anchor_rows, "anchor bigint, doc_id bigint, pos int, times int")
    total = F.sum("times").over(Window.partitionBy("anchor"))
    return rows.withColumn("total", total).filter("total > 1").drop("times")


def _list_values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])


def _suffix_rows(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with one repeated anchor, under their prefix."""
    for batch in batches:
        ids = batch.column(0).fill_null(-1).to_numpy()
        pos, edges = _list_values(batch.column(2))
        seen: dict[tuple[int, bytes], int] = {}
        out: list[list] = []
        for block in hashed_words(batch.column(1)):
            starts, at, grams = _anchors(block)
            repeated = np.zeros(len(block.hashes), bool)
            rows = np.arange(block.first, block.last)
            shift = np.repeat(block.bounds[:-1], edges[rows + 1] - edges[rows])
            repeated[pos[edges[block.first]:edges[block.last]] + shift] = True
            starts, at = starts[repeated[at]], at[repeated[at]]
            if not len(starts):
                continue
            hot = np.isin(grams[at], frequent)
            new = np.concatenate([[True], (np.diff(at) != 0) | (np.diff(starts) != 1)]) | hot
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, len(starts)))
            long_ = runs(block.hashes, WINDOW)
            prefix = np.where(hot[begin], mix(long_[starts[begin]]), grams[at[begin]])
            row = np.searchsorted(block.bounds, starts[begin], "right") - 1
            codes = (block.hashes >> np.uint64(32)).astype(np.uint32)
            raw = memoryview(codes.tobytes())
            for p, s, n, r in zip(signed(prefix).tolist(), starts[begin].tolist(), size.tolist(), row.tolist()):
                text = bytes(raw[4 * s:4 * (s + n + WINDOW - 1)])
                mine = [p, int(ids[block.first + r]), s - int(block.bounds[r]), n, text]
                k = seen.setdefault((p, text), len(out))
                if k < len(out):
                    if mine[1:3] < out[k][1:3]:  # the earlier one stays open
                        mine, out[k] = out[k], mine
                    mine[0], mine[4] = hash((mine[1], mine[2])), None
                out.append(mine)
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["prefix", "doc_id", "start", "n", "codes"])


def deep_leaves(prefix, doc, start, n, codes) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes below internal nodes of depth ``WINDOW``, but each node's first.

    Suffixes are sorted under their prefix by their first and second half, as
    in prefix doubling; two neighbours that agree in both share ``WINDOW``
    words, so they hang below one such node.
    """
    words = np.frombuffer(b"".join(codes), np.uint32).astype(np.uint64)
    base = np.concatenate([[0], np.cumsum(n + WINDOW - 1)])[:-1]
    run = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    half = runs(words, WINDOW // 2)
    at = base[run] + within
    one, two = half[at], half[at + WINDOW // 2]
    group, doc, start = prefix[run], doc[run], start[run] + within
    order = np.lexsort((start, doc, two, one, group))
    one, two, group = one[order], two[order], group[order]
    deep = np.zeros(len(order), bool)
    deep[1:] = (one[1:] == one[:-1]) & (two[1:] == two[:-1]) & (group[1:] == group[:-1])
    return doc[order][deep], start[order][deep]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated window starts from suffixes that arrive sorted by prefix."""
    names = ["doc_id", "start", "n"]
    held: pa.Table | None = None

    def solve(rows: pa.Table) -> pa.RecordBatch:
        doc, start = deep_leaves(*[rows.column(c).to_numpy() for c in ("prefix", "doc_id", "start", "n")],
                                 rows.column("codes").to_pylist())
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.ones(len(doc), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(start) != 1)
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(doc)))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[at]), pa.array(start[at].astype(np.int32)), pa.array(size.astype(np.int32))], names)

    for batch in batches:
        known = batch.filter(batch.column("codes").is_null())
        if known.num_rows:
            yield known.select(names)
        rows = pa.Table.from_batches([batch.filter(batch.column("codes").is_valid())])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        prefix = rows.column("prefix").to_numpy()
        cut = int(np.searchsorted(prefix, prefix[-1]))  # the last group may go on
        held = rows.slice(cut)
        if cut:
            yield solve(rows.slice(0, cut))
    if held is not None and held.num_rows:
        yield solve(held)


def _each_once(docs: DataFrame) -> DataFrame:
    """Equal rows as one.  Only texts whose doc_id occurs twice are compared."""
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null")
    ids = stored(ids.select("doc_id"), "repeated-ids")
    if ids.isEmpty():
        return docs
    again = docs.join(ids, "doc_id", "left_semi").distinct()
    return docs.join(ids, "doc_id", "left_anti").union(again)


def repeated_spans(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """Runs of repeated windows: doc_id, first start and number of starts."""
    docs = _each_once(docs.select("doc_id", "text"))
    anchors = stored(repeated_anchors(docs), "repeated-anchors")
    frequent = anchors.filter(F.col("total") > max_group).select("anchor").distinct().toArrow()
    frequent = frequent["anchor"].to_numpy().view(np.uint64)
    places = anchors.groupBy("doc_id").agg(F.collect_list("pos").alias("pos"))
    suffixes = (docs.join(places, "doc_id").select("doc_id", "text", "pos")
                .mapInArrow(lambda batches: _suffix_rows(batches, frequent), SUFFIXES))
    return (suffixes.repartition("prefix").sortWithinPartitions("prefix")
            .mapInArrow(_subtrees, "doc_id bigint, start int, n int"))


def _cut(keep_text: bool) -> Callable:
    """Remove the words under repeated windows from each text."""

    def cut(batches):
        for batch in batches:
            (start, edges), (n, _) = _list_values(batch.column(2)), _list_values(batch.column(3))
            out = []
            for r, text in enumerate(batch.column(1).cast(pa.large_binary())):
                words = (text.as_py() or b"").split()
                a, b = edges[r], edges[r + 1]
                left = words
                if b > a:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, start[a:b], 1)
                    np.add.at(depth, start[a:b] + n[a:b] + WINDOW - 1, -1)
                    left = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
                kept = b" ".join(left)
                out.append((len(words), len(words) - len(left),
                            kept.decode() if keep_text else hashlib.sha256(kept).hexdigest()))
            total, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, keep_text: bool = True,
                   max_group: int = MAX_GROUP) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the words left, joined by spaces,
    or only their SHA-256 digest."""
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, max_group).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("s"))
    return (docs.join(spans, "doc_id", "left")
            .select("doc_id", "text", F.col("s.start").alias("start"), F.col("s.n").alias("n"))
            .mapInArrow(_cut(keep_text), "doc_id bigint, n_words bigint, n_removed bigint, kept string"))


def repeats_job(spark, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs, keep_text=False).withColumnRenamed("kept", "kept_sha256")
