"""Extend a stored warehouse by deliveries of counts, without a full refresh.

A delivery may bring hours, roads and directions that the warehouse lacks.  Its
dimensions then grow by those rows, and known rows keep their ids.  The fact grows by
the delivery's own sums, in files added to their months, and readers add up what
shares a key; so a delivery costs as much as it brings, however much is stored.  A
month of many such loads is rewritten as one.  Where counts match roads by category
alone, a new road type of a known category also takes part in all earlier counts of
that category: their fact rows are repeated for the new road.

Everything a delivery changes is written into loads of its own and then published
as one snapshot, which also names the stream's batch.  So dimensions and fact always
fit together; a batch that fails leaves the old snapshot in force and is run again,
and one that was published is never applied twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from roadstar import schemas
from roadstar.functions.parsing import year_month_label
from roadstar.operators.numbering import number_in_order
from roadstar.plans.diagnostics import rejection_reason
from roadstar.plans.dimensions import dim_time
from roadstar.plans.facts import clustered_by_month, fact_traffic, merged_sums, with_year_month
from roadstar.plans.warehouse import ACCOUNTS, STAGED_COUNTS, Snapshot, Tables, Warehouse
from roadstar.sources.readers import counts_typed
from roadstar.streaming.ingest import count_files_stream

# A month of the fact in this many loads is merged into one by the next delivery.
MERGE_LOADS = 16


def account_counts(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """What becomes of typed counts: rows per month and reason, the reason NULL for those that the fact holds.

    The month is NULL for counts without a date.  Every row is in one group.
    """
    month = F.when(F.col("count_date").isNotNull(), year_month_label(F.year("count_date"), F.month("count_date")))
    return rejection_reason(counts, regions).groupBy(month.alias("year_month"), "reason").agg(F.count(F.lit(1)).alias("rows"))


def lacking(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are not in ``stored``; NULL equals NULL."""
    known = stored.select(*(F.col(key).alias(f"_{key}") for key in keys))
    return rows.join(known, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left_anti")


def new_codes(counts: DataFrame, stored: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Distinct ``keys`` of the counts that ``stored`` lacks (NULL equals NULL), numbered on from its largest ``number``."""
    codes = lacking(counts.select(*keys).distinct(), stored, keys)
    last = stored.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]
    return number_in_order(codes, keys, number, start=last + 1).select(*stored.columns)


def rows_of_new_roads(fact: DataFrame, stored: DataFrame, added: DataFrame) -> DataFrame:
    """The stored fact rows that new road types of known categories take part in, under the ids of the new roads.

    All roads of one category have the same fact rows, so those of any one serve.
    """
    first = stored.groupBy("road_category").agg(F.min("road_id").alias("road_id"))
    twins = added.select("road_category", F.col("road_id").alias("_new")).join(first, "road_category")
    return fact.join(F.broadcast(twins), "road_id").withColumn("road_id", F.col("_new")).select(*fact.columns)


class Delivery:
    """One batch of raw counts on its way into the warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, snapshot: Snapshot) -> None:
        self._spark, self._warehouse = spark, warehouse
        self._loads = dict(snapshot.loads)
        self._load = uuid.uuid4().hex
        self._stored = Tables(lambda table: warehouse.read(spark, table, snapshot))

    def _add(self, df: DataFrame, table: str) -> DataFrame:
        """Write rows to be added to ``table``; they count only once the snapshot is published."""
        self._warehouse.write(df, table, self._load)
        return self._warehouse.read_loads(self._spark, table, [self._load]).drop("load")

    def _grow(self, df: DataFrame, table: str) -> DataFrame:
        rows = self._add(df, table)
        if not rows.isEmpty():
            self._loads[table, ""] = (*self._loads.get((table, ""), ()), self._load)
        return rows

    def loads(self, raw: DataFrame) -> dict[tuple[str, str], tuple[str, ...]]:
        """Write all that ``raw`` adds or changes; the loads of the next snapshot."""
        old = self._stored
        counts = self._grow(counts_typed(raw), STAGED_COUNTS)
        parts = {
            "dim_road": new_codes(counts, old.road, ["road_category", "road_type"], "road_id"),
            "dim_directions": new_codes(counts, old.directions, ["direction_of_travel"], "direction_id"),
            "dim_time": lacking(dim_time(counts), old.time, ["timestamp_id"]),
            ACCOUNTS: account_counts(counts, old.regions),
        }
        with ThreadPoolExecutor(max_workers=len(parts)) as pool:
            roads, directions, *_ = pool.map(self._grow, parts.values(), parts)

        nearest = self._warehouse.nearest_weather
        matches = ("category_type", "nearest") if nearest else ("category", "end_hour")
        all_roads, all_directions = old.road.unionByName(roads), old.directions.unionByName(directions)
        rows = with_year_month(fact_traffic(counts, old.regions, all_roads, old.weather, all_directions, *matches))
        if not nearest and not roads.isEmpty():
            rows = rows.unionByName(rows_of_new_roads(old.fact, old.road, roads))
        full = [month for (table, month), loads in self._loads.items() if table == "fact" and len(loads) >= MERGE_LOADS]
        if full:
            in_full = F.col("year_month").isin(full)
            rows = rows.where(~in_full).unionByName(merged_sums(rows.where(in_full).unionByName(old.fact.where(in_full))))
        written = self._add(clustered_by_month(rows), "fact")
        for (month,) in written.select("year_month").distinct().collect():
            earlier = () if month in full else self._loads.get(("fact", month), ())
            self._loads["fact", month] = (*earlier, self._load)
        return self._loads


def apply_delivery(spark: SparkSession, raw: DataFrame, batch: int, warehouse: Warehouse, stream: str) -> None:
    """Bring one batch of raw counts into the warehouse, unless ``stream`` has brought it already.

    One stream at a time may extend a warehouse.
    """
    if not warehouse.fact_by_month:
        raise ValueError("deliveries need a warehouse whose fact is stored by month")
    snapshot = warehouse.snapshot(spark)
    if snapshot.number == 0:
        raise ValueError(f"there is no warehouse at {warehouse.root}; refresh it first")
    if batch <= snapshot.applied.get(stream, -1):
        return
    loads = Delivery(spark, warehouse, snapshot).loads(raw)
    warehouse.publish(spark, Snapshot(snapshot.number + 1, loads, snapshot.applied | {stream: batch}))


def start_deliveries(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    fmt: str = "csv",
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Extend ``warehouse`` by the count files that arrive in ``landing``, one batch of files at a time."""
    writer = (
        count_files_stream(spark, landing, fmt, max_files)
        .writeStream.foreachBatch(lambda df, batch: apply_delivery(spark, df, batch, warehouse, checkpoint))
        .option("checkpointLocation", checkpoint)
        .queryName("deliveries")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_accounts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(load, year_month, reason, rows): what became of the counts of each delivery in the current snapshot."""
    loads = warehouse.snapshot(spark).loads.get((ACCOUNTS, ""), ())
    return warehouse.read_loads(spark, ACCOUNTS, loads).select("load", *schemas.ACCOUNTS.names)


def start_ledger(
    spark: SparkSession, landing: str, ledger: str, checkpoint: str, regions: DataFrame, fmt: str = "csv", available_now: bool = True
) -> StreamingQuery:
    """Keep account of the count files that arrive in ``landing``, without loading them.

    Each batch has a folder of its own in ``ledger``; a batch that comes again after a failure replaces it.
    """

    def enter(df: DataFrame, batch: int) -> None:
        account_counts(counts_typed(df), regions).write.mode("overwrite").parquet(f"{ledger}/batch={batch}")

    writer = count_files_stream(spark, landing, fmt).writeStream.foreachBatch(enter).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("ledger").start()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(year_month, reason, rows, batch) as ``start_ledger`` wrote them."""
    return spark.read.schema(StructType([*schemas.ACCOUNTS.fields, StructField("batch", LongType())])).parquet(ledger)


def lateness(accounts: DataFrame, order: str) -> DataFrame:
    """Per delivery, how many counts came late, and how many stored counts a rewrite of their months touches.

    ``accounts`` has one or more rows per delivery, numbered by the column ``order``:
    rows of each month and reason.  A month is stored once an earlier delivery has a
    count in it that the fact holds.  Columns: counts, late_counts (those in stored
    months), late_months (how many such months), stored_counts (what these held
    before).  Deliveries of which the fact holds nothing have zeros.
    """
    held = F.when(F.col("reason").isNull(), F.col("rows")).otherwise(0)
    monthly = accounts.groupBy(order, "year_month").agg(F.sum(held).alias("counts"))
    before = Window.partitionBy("year_month").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.withColumn("stored", F.coalesce(F.sum("counts").over(before), F.lit(0)))
    late = (F.col("stored") > 0) & (F.col("counts") > 0)
    return monthly.groupBy(order).agg(
        F.sum("counts").alias("counts"),
        F.sum(F.when(late, F.col("counts")).otherwise(0)).alias("late_counts"),
        F.count(F.when(late, True)).alias("late_months"),
        F.sum(F.when(late, F.col("stored")).otherwise(0)).alias("stored_counts"),
    )
