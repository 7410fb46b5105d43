"""Validated, resumable loading of raw extracts into stored tables.

Each raw batch is conformed to its declared schema, reduced to distinct
rows and classified against the rows already stored:

* identical to a stored row: skipped (this is what makes reruns safe);
* bad: quarantined with its reasons;
* otherwise: appended unchanged.

A row is bad when a required column is NULL, a string exceeds its declared
length, its id is stored with other values or held by a different row of the
batch, its natural key (product code, invoice number) is used by another id,
or a non-NULL foreign key has no stored parent.  Tables load parents first,
so a child sees the parents loaded in the same run.

Sales orders are sent again when their status changes.  Rows of one order that
differ in ``created_at`` are versions: the latest good one is stored, replacing
an older stored version, and older incoming ones are skipped.

Every check is a set operation (distinct rows, keyed joins and grouped
counts); nothing is looped over on the driver.  The classified batch
is checkpointed once so the appended rows, the quarantine and the counts all
come from the same materialized classification.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.load_rules import conform_table
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.schemas import LOAD_ORDER, TableSpec, spec
from ledgerlens.sources.sinks import move_path, path_exists
from ledgerlens.sources.tables import mark_store, table_path

QUARANTINE = "_quarantine"
# Classification columns; prefixed so they cannot clash with table columns.
STATUS = "_load_status"
REASONS = "_load_reasons"
COPIES = "_load_copies"
# A batch of up to so many rows sends its keys (at most 16 MB) to the store's
# tasks.  With more rows, both sides are shuffled by key.
SMALL_BATCH = 1_000_000


def read_parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files of a raw extract, one frame for each schema among them.

    Parts written at different times may differ in columns and types.  Only
    their footers are read here.
    """
    files = [unquote(f) for f in spark.read.schema("id bigint").parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        schemas = pool.map(lambda f: spark.read.parquet(f).schema, files)
    groups: dict[tuple, list[str]] = {}
    for file, schema in zip(files, schemas):
        groups.setdefault(tuple((f.name, f.dataType) for f in schema), []).append(file)
    return [spark.read.parquet(*group) for group in groups.values()]


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The stored rows of a table, or an empty table before its first load."""
    path = table_path(store, name)
    schema = spec(name).schema
    if not path_exists(spark, path) and path_exists(spark, _next_path(path)):
        move_path(spark, _next_path(path), path)  # finishes an interrupted replacement
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _next_path(path: str) -> str:
    return f"{path}.next"


def replace_stored(spark: SparkSession, rows: DataFrame, store: str, name: str) -> None:
    """Let ``rows`` take the place of a stored table that they were read from.

    They are written completely before the old table moves aside to
    ``_replaced``, where it stays until someone removes it.
    """
    path = table_path(store, name)
    aside = os.path.join(store, "_replaced", f"{name}-{uuid.uuid4().hex}")
    if path_exists(spark, _next_path(path)):
        move_path(spark, _next_path(path), f"{aside}-unfinished")
    rows.write.parquet(_next_path(path))
    move_path(spark, path, aside)
    move_path(spark, _next_path(path), path)


def _reason(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def classify_batch(batch: DataFrame, stored: DataFrame, table: TableSpec,
                   parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct batch rows with ``_load_status`` (loaded, skipped, quarantined),
    ``_load_reasons`` (an array, empty unless quarantined) and
    ``_load_copies`` (how many input rows the distinct row stands for)."""
    cols = table.columns
    small = batch.count() <= SMALL_BATCH

    def needed(rows: DataFrame, key: str, column: str | None = None) -> DataFrame:
        """The stored rows whose key is in the batch."""
        keys = batch.select(F.col(column or key).alias(key)).distinct()
        return rows.join(F.broadcast(keys) if small else keys, key, "left_semi")

    # Distinct rows, each with the number of input rows it stands for.  Whole rows
    # are shuffled once, by id, which serves all that compares rows of one id.
    with_copies = batch.repartition("id").groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    distinct = with_copies.select(*cols)
    # Stored ids are unique (loads refuse a second row for an id), so one
    # join on id finds both identical rows and ids stored with other values.
    prior = needed(stored, "id").select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    rows = with_copies.join(prior, with_copies["id"] == prior["_s_id"], "left")
    same_values = reduce(lambda a, b: a & b,
                         [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols])
    same_version = (F.col("created_at").eqNullSafe(F.col("_s_created_at")) if table.keeps_latest
                    else F.lit(True))
    rows = rows.select(
        *cols, COPIES,
        (F.col("_s_id").isNotNull() & same_values).alias("_same"),
        (F.col("_s_id").isNotNull() & ~same_values & same_version).alias("_stored_other"),
        *([F.col("_s_created_at").alias("_stored_version")] if table.keeps_latest else []),
    )

    reasons: list[Column] = []
    for c in table.required:
        reasons.append(_reason(F.col(c).isNull(), f"{c} is null"))
    for c, n in table.lengths.items():
        reasons.append(_reason(F.length(F.col(c)) > n, f"{c} longer than {n}"))

    # Ids (or versions of them) held by more than one distinct row of the batch.
    version = F.coalesce("created_at", F.lit("0001-01-01").cast("timestamp_ntz")) if table.keeps_latest else F.lit(0)
    held = F.count(F.lit(1)).over(Window.partitionBy("id", "_version"))
    rows = rows.withColumn("_version", version).withColumn("_shared_id", F.col("id").isNotNull() & (held > 1))
    reasons.append(_reason(F.col("_shared_id"), "id repeated with other values"))
    reasons.append(_reason(F.col("_stored_other"), "id stored with other values"))

    for key in table.natural_keys:
        taken = (
            needed(stored.select(key, "id"), key).select(key, "id").unionByName(distinct.select(key, "id")).distinct()
            .filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct("id").alias("_owners"))
            .filter(F.col("_owners") > 1).select(key, F.lit(True).alias(f"_taken_{key}"))
        )
        rows = rows.join(taken, key, "left")
        reasons.append(_reason(F.col(f"_taken_{key}").isNotNull(), f"{key} used by another id"))

    for column, parent in table.foreign_keys.items():
        if parent not in parents:
            continue
        # Keys without a parent are few, if any, so the rows stay where they are.
        ids = needed(parents[parent].select("id"), "id", column).select(F.col("id").alias(column))
        missing = (batch.select(column).distinct().filter(F.col(column).isNotNull())
                   .join(ids, column, "left_anti").checkpoint())
        few = small or missing.count() <= SMALL_BATCH
        missing = missing.withColumn(f"_lacks_{column}", F.lit(True))
        rows = rows.join(F.broadcast(missing) if few else missing, column, "left")
        reasons.append(_reason(F.col(f"_lacks_{column}").isNotNull(), f"{column} has no parent in {parent}"))

    rows = rows.withColumn("_found", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    found = F.col("_found")
    outdated = F.lit(False)
    if table.keeps_latest:
        good = F.when((F.size(found) == 0) & ~F.col("_same"), F.col("created_at"))
        rows = rows.withColumn("_latest", F.greatest(
            F.max(good).over(Window.partitionBy("id")), F.col("_stored_version")))
        outdated = ((F.size(found) == 0) & F.col("_latest").isNotNull()
                    & F.coalesce(F.col("created_at") < F.col("_latest"), F.lit(True)))
    return rows.select(
        *cols, COPIES,
        F.when(F.col("_same"), F.array().cast("array<string>")).otherwise(found).alias(REASONS),
        F.when(F.col("_same") | outdated, F.lit("skipped"))
        .when(F.size(found) > 0, F.lit("quarantined"))
        .otherwise(F.lit("loaded")).alias(STATUS),
    )


def append_table(spark: SparkSession, batch: DataFrame | list[DataFrame], store: str, name: str,
                 load_ts: str | None = None,
                 parents: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Append one raw batch to the stored table ``store/<name>.parquet``.

    The batch may come in parts with schemas of their own; what a part lacks
    takes its default there.  It is conformed to the declared schema, checked against the
    declared rules and the rows already stored, and only good rows are
    appended (bulk, as new files); bad rows go to the quarantine with their
    reasons.  Foreign keys are looked up in ``parents``, or in the store for
    tables not given there.  Returns rows_read, rows_loaded, rows_quarantined, rows_skipped.
    """
    table = spec(name)
    parts = batch if isinstance(batch, list) else [batch]
    conformed = reduce(DataFrame.unionByName, [conform_table(part, table, load_ts) for part in parts])
    stored = read_stored(spark, store, name)
    parents = parents or {}
    parents = {p: parents[p] if p in parents else read_stored(spark, store, p)
               for p in set(table.foreign_keys.values()) if p != name}
    checkpoint_dir(spark, os.path.join(store, "_checkpoints"))
    classified = classify_batch(conformed, stored, table, parents)
    classified = classified.checkpoint()
    # The batch is known by its content, so a replay replaces its bad rows.  A
    # load time filled in here is not part of the content.
    stamped = all("created_at" in part.columns for part in parts)
    content = [c for c in table.columns if stamped or c != "created_at"]
    per_status = classified.groupBy(STATUS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(COPIES).alias("copies"),
        F.sum(F.xxhash64(*content, COPIES).cast("decimal(38,0)")).alias("hash")).collect()
    label = f"{sum(r['copies'] for r in per_status)}-{sum(r['hash'] for r in per_status)}"
    counts = {r[STATUS]: r["n"] for r in per_status}
    good = classified.filter(F.col(STATUS) == "loaded").select(*table.columns)
    older = stored.join(good.select("id"), "id", "left_semi") if table.keeps_latest else None
    if older is not None and not older.isEmpty():
        kept = stored.join(good.select("id"), "id", "left_anti").select(*table.columns)
        replace_stored(spark, kept.unionByName(good), store, name)
    else:
        good.write.mode("append").parquet(table_path(store, name))
    (
        classified.filter(F.col(STATUS) == "quarantined")
        .select(F.to_json(F.struct(*table.columns)).alias("row"), F.col(REASONS).alias("reasons"))
        # A folder of its own, also if no row is bad any more.
        .write.mode("overwrite").parquet(os.path.join(store, QUARANTINE, f"table_name={name}", f"batch={quote(label)}"))
    )
    return {
        "rows_read": sum(r["copies"] for r in per_status),
        "rows_loaded": counts.get("loaded", 0),
        "rows_quarantined": counts.get("quarantined", 0),
        "rows_skipped": counts.get("skipped", 0),
    }


def load_raw_tables(spark: SparkSession, raw_dir: str, store: str,
                    load_ts: str | None = None, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Load every raw extract under ``raw_dir`` into ``store``, parents first.

    Returns one row per table with rows_read, rows_loaded, rows_quarantined
    and rows_skipped.  Rerunning after a completed or interrupted run loads
    nothing twice: rows already stored are skipped.  The store is itself a
    tables folder: every job can run on it, and since stored ids are unique
    its tables need no reduction to current rows (see ``open_tables``).
    """
    mark_store(spark, store)
    load = lambda name: append_table(spark, read_parts(spark, table_path(raw_dir, name)), store, name, load_ts)
    waiting = [t for t in LOAD_ORDER if t in tables]
    counts: dict[str, dict[str, int]] = {}
    while waiting:  # tables without a parent left to load, side by side
        ready = [t for t in waiting if not (set(spec(t).foreign_keys.values()) - {t}) & set(waiting)]
        with ThreadPoolExecutor(len(ready)) as pool:
            counts.update(zip(ready, pool.map(load, ready)))
        waiting = [t for t in waiting if t not in ready]
    columns = ("rows_read", "rows_loaded", "rows_quarantined", "rows_skipped")
    results = [(name, *(counts[name][c] for c in columns)) for name in LOAD_ORDER if name in counts]
    schema = ("table_name string, rows_read bigint, rows_loaded bigint, "
              "rows_quarantined bigint, rows_skipped bigint")
    return spark.createDataFrame(results, schema)

