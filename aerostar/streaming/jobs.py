"""Streaming jobs over arriving ticket, flight and sign-up files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostar.operators.membership import MATCH_FLAG, distinct_keys
from aerostar.plans import facts
from aerostar.plans.quality import clean
from aerostar.sources import RAW_SCHEMAS, RawTables
from aerostar.sources.saved import read_if_saved

# Micro-batches between two merges of a summed fact.
MERGE_EVERY = 100


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its progress and its output."""

    checkpoint: str
    target: str


def read_stream(spark: SparkSession, table: str, source: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a raw activity table, in arrival order, with its
    declared schema. ``source`` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("latestFirst", "false")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _materialize(df: DataFrame) -> DataFrame:
    """Static inputs are computed once per stream start and checkpointed, so
    micro-batches scan them instead of re-running their cleaning joins."""
    return df.checkpoint(eager=True)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- cleaning rule 1 on arriving flights --------------------------------------------

def stream_clean_flights(flights_stream: DataFrame, raw_aircrafts: DataFrame, paths: StreamPaths,
                         trigger_once: bool = True) -> StreamingQuery:
    """Apply rule 1 (aircraftid NOT IN the raw aircraft codes) to arriving
    flights: kept rows go to ``<target>/kept``, rejected ones to
    ``<target>/quarantine``, each micro-batch into its own batch folder.

    The aircraft table is static: its distinct codes are materialized once,
    and its two NOT IN facts (empty? any NULL code?) are read once at start.
    A replayed micro-batch overwrites its own batch folders, so every flight
    lands exactly once in one of the two tables.
    """
    stats = raw_aircrafts.agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col("iatacode").isNull()).alias("nulls")).first()
    parent_empty, parent_has_null = stats["n"] == 0, stats["nulls"] > 0
    keys = _materialize(distinct_keys(raw_aircrafts, "iatacode", "__code"))
    joined = flights_stream.join(keys, F.col("aircraftid") == F.col("__code"), "left")
    if parent_empty:
        rejected = F.lit(True)
    elif parent_has_null:
        rejected = F.lit(False)
    else:
        rejected = F.col("aircraftid").isNotNull() & F.col(MATCH_FLAG).isNull()
    flagged = joined.withColumn("rejected", rejected).drop("__code", MATCH_FLAG)
    target = paths.target.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("rejected")).drop("rejected").write.mode("overwrite").parquet(
                f"{target}/kept/batch={batch_id}")
            batch.where(F.col("rejected")).drop("rejected").write.mode("overwrite").parquet(
                f"{target}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = flagged.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, trigger_once)


def read_clean_flights(spark: SparkSession, target: str) -> DataFrame:
    """Kept and quarantined flights with a ``rejected`` flag."""
    schema = RAW_SCHEMAS["flights"]
    target = target.rstrip("/")
    kept = spark.read.schema(schema).parquet(f"{target}/kept").select(*schema.fieldNames())
    quarantine = spark.read.schema(schema).parquet(f"{target}/quarantine").select(*schema.fieldNames())
    return (kept.withColumn("rejected", F.lit(False))
                .unionByName(quarantine.withColumn("rejected", F.lit(True))))


# -- ticket facts --------------------------------------------------------------------

def _write_batches(stream: DataFrame, rows_of, paths: StreamPaths, trigger_once: bool, keys: list[str] | None = None) -> StreamingQuery:
    """Save ``rows_of(micro-batch)`` as ``<target>/batch=<n>`` for each micro-batch ``n``.

    With ``keys`` the rows are sums by those keys. Every ``MERGE_EVERY``
    micro-batches, the fact merged last takes in the batches since, and is saved
    as the next version in ``<target>_merged``.

    The joins run as ordinary batch jobs, so crowded partitions are split as
    in any other job. A batch that was cut off is done again in whole and
    replaces what it left, so each arriving row counts exactly once.
    """
    target = paths.target.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        if keys and (batch_id + 1) % MERGE_EVERY == 0:
            # Made only of finished versions and batches, so a repeated run writes the same rows.
            merged = read_summed(batch.sparkSession, paths.target, keys, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{target}_merged/upto={batch_id}")

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint), trigger_once)


def _ticket_staging(raw: RawTables):
    cleaned = clean(raw).tables
    legs = _materialize(facts.flight_legs(cleaned.flights, cleaned.routes, cleaned.airports, cleaned.airlines))
    passengers = _materialize(cleaned.passengers.select("passid", "age"))
    return lambda tickets: facts.stage_transactions_from_legs(tickets, legs, passengers)


def stream_transaction_fact(tickets_stream: DataFrame, raw: RawTables, paths: StreamPaths,
                            trigger_once: bool = True) -> StreamingQuery:
    """Maintain the aggregated ticket fact while tickets arrive.

    Each micro-batch saves the fact of its own tickets, and from time to time
    these are merged into the saved fact; ``read_summed`` reads it. All measures
    are sums and counts, so a late ticket needs no state.
    """
    stage = _ticket_staging(raw)
    return _write_batches(tickets_stream, lambda batch: facts.transaction_fact(stage(batch)), paths, trigger_once, facts.TRANSACTION_KEYS)


def stream_l0_transaction_fact(tickets_stream: DataFrame, raw: RawTables, paths: StreamPaths,
                               trigger_once: bool = True) -> StreamingQuery:
    """Save row-level ticket facts as tickets arrive; ``read_rows`` reads them."""
    stage = _ticket_staging(raw)
    return _write_batches(tickets_stream, lambda batch: facts.l0_transaction_fact(stage(batch)), paths, trigger_once)


def stream_membership_sales_fact(memberships_stream: DataFrame, raw: RawTables, paths: StreamPaths,
                                 trigger_once: bool = True) -> StreamingQuery:
    """Maintain the aggregated membership sales fact while sign-ups arrive, like the ticket fact."""
    passengers = _materialize(clean(raw).tables.passengers.select("passid", "age"))
    tiers = _materialize(raw.membership_types.select("membershiptypeid", "membershipfee"))
    return _write_batches(memberships_stream, lambda batch: facts.membership_sales_fact(
        facts.stage_memberships(batch, passengers, tiers)), paths, trigger_once, facts.MEMBERSHIP_KEYS)


def read_rows(spark: SparkSession, target: str) -> DataFrame:
    """All rows that the micro-batches saved."""
    return spark.read.parquet(target).drop("batch")


def read_summed(spark: SparkSession, target: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The fact over all micro-batches: the version merged last, with the batches since added.

    With ``before``, it is the fact right after that batch, from versions merged earlier.
    """
    parts = spark.read.parquet(target)
    parts = parts if before is None else parts.where(F.col("batch") <= before)
    versions = read_if_saved(spark, f"{target.rstrip('/')}_merged")
    if versions is not None:
        versions = versions if before is None else versions.where(F.col("upto") < before)
        last = versions.agg(F.max("upto")).first()[0]
        if last is not None:
            parts = parts.where(F.col("batch") > last).drop("batch").unionByName(versions.where(F.col("upto") == last).drop("upto"))
    parts = parts.drop("batch")
    return parts.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in parts.schema if f.name not in keys])


# -- SQL statements of the streams' final results, for checking in another engine -------
# Over a whole stream the results equal the batch facts, whose statements live in
# ``aerostar.plans.facts``; the cleaned-flights stream adds the rule's flag.

CLEAN_FLIGHTS_STREAM_SQL = """
SELECT *, coalesce(aircraftid NOT IN (SELECT iatacode FROM aircrafts), false) AS rejected FROM flights
"""
