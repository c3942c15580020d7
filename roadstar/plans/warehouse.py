"""Warehouse storage: tables in loads, snapshots that say which loads count, and the refresh.

The warehouse is six tables under one root folder (plus typed copies of the raw
inputs), in any table format that Spark knows.  A refresh writes every table into a
load, a folder of its own; nothing that others may be reading is touched.  When all
tables are complete, one small file publishes the new snapshot.  So a reader keeps
the tables that it opened, a stopped refresh leaves the old snapshot in force, and
two applications can refresh from the same inputs at once.  Loads that no snapshot
in use names any more can be deleted whenever their readers are done.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadstar import schemas
from roadstar.plans import dimensions as D
from roadstar.plans import sites as S
from roadstar.plans.facts import clustered_by_month, fact_traffic, merged_sums, traffic, with_year_month
from roadstar.sources.readers import Sources, counts_typed, weather_observations

TABLES = ("dim_regions", "dim_weather", "dim_road", "dim_directions", "dim_time", "fact")
# Typed copies of the raw inputs: every other table and check reads these
# columnar tables instead of parsing the raw text again.
STAGED_COUNTS = "counts_typed"
STAGED_OBSERVATIONS = "weather_observations"
# The counted sites; only a refresh that repairs counts has them.
SITES = "dim_sites"
# The fact summed over its weather; only written for reports that need no more.
TRAFFIC = "traffic"
# What became of every delivered count, per load of deliveries.
ACCOUNTS = "accounts"

# Formats whose readers accept a declared schema (which spares a footer-reading job per table).
SCHEMA_ON_READ = ("parquet", "orc")

SNAPSHOTS = "snapshot long, name string, part string, value string"
STREAM = "stream"


@dataclass(frozen=True)
class Snapshot:
    """Which loads hold the current rows of each table.

    ``loads`` maps (table, part) to loads whose rows add up; the part is a month of
    a fact in month folders, else empty.  The loads of a month may share keys, whose
    sums a reader adds; a single load holds each key once.  ``applied`` maps each stream that feeds
    the warehouse to its last batch in this snapshot.
    """

    number: int = 0
    loads: dict[tuple[str, str], tuple[str, ...]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def rows(self) -> list[tuple[int, str, str, str]]:
        loads = [(self.number, table, part, load) for (table, part), names in self.loads.items() for load in names]
        return loads + [(self.number, STREAM, stream, str(batch)) for stream, batch in self.applied.items()]

    @classmethod
    def of(cls, number: int, rows: Iterable[tuple[str, str, str]]) -> Snapshot:
        loads, applied = {}, {}
        for name, part, value in sorted(rows):
            if name == STREAM:
                applied[part] = int(value)
            else:
                loads[name, part] = (*loads.get((name, part), ()), value)
        return cls(number, loads, applied)


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root.

    ``nearest_weather`` marks a warehouse whose weather dimension is the
    reduced one (one row per weather id and authority); ``fact_by_month`` one
    whose fact is stored in ``year_month`` folders.
    """

    root: str
    fmt: str = "parquet"
    nearest_weather: bool = False
    fact_by_month: bool = False

    def path(self, table: str, load: str = "") -> str:
        return f"{self.root.rstrip('/')}/{table}" + (f"/load={load}" if load else "")

    def schema(self, table: str) -> StructType:
        return {
            "dim_regions": schemas.DIM_REGIONS,
            "dim_weather": schemas.DIM_WEATHER_NEAREST if self.nearest_weather else schemas.DIM_WEATHER,
            "dim_road": schemas.DIM_ROAD,
            "dim_directions": schemas.DIM_DIRECTIONS,
            "dim_time": schemas.DIM_TIME,
            "fact": schemas.FACT_BY_MONTH if self.fact_by_month else schemas.FACT,
            STAGED_COUNTS: schemas.COUNTS_TYPED,
            STAGED_OBSERVATIONS: schemas.WEATHER_OBSERVATIONS,
            SITES: schemas.DIM_SITES,
            TRAFFIC: schemas.TRAFFIC,
            ACCOUNTS: schemas.ACCOUNTS,
        }[table]

    def write(self, df: DataFrame, table: str, load: str) -> None:
        """Write ``df`` as one load of ``table``; a stopped attempt at the same load is replaced."""
        # Static: the whole load is replaced, whatever the session's overwrite mode.
        writer = df.write.format(self.fmt).mode("overwrite").option("partitionOverwriteMode", "static")
        if table == "fact" and self.fact_by_month:
            writer = writer.partitionBy("year_month")
        writer.save(self.path(table, load))

    def read_loads(self, spark: SparkSession, table: str, loads: Iterable[str]) -> DataFrame:
        """The rows of some loads of ``table``, with their ``load``."""
        declared = StructType([*self.schema(table).fields, StructField("load", StringType())])
        reader = spark.read.format(self.fmt).option("basePath", self.path(table))
        if self.fmt in SCHEMA_ON_READ:
            reader = reader.schema(declared)
        paths = [self.path(table, load) for load in sorted(set(loads))]
        return reader.load(paths).select(declared.names) if paths else spark.createDataFrame([], declared)

    def read(self, spark: SparkSession, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """``table`` as of ``snapshot``, by default the current one."""
        snapshot = snapshot or self.snapshot(spark)
        parts: dict[str, list[str]] = {}
        for (name, part), loads in snapshot.loads.items():
            if name == table:
                for load in loads:
                    parts.setdefault(load, []).append(part)
        df = self.read_loads(spark, table, parts)
        if table == "fact" and self.fact_by_month and len(parts) > 1:
            # A condition on folder columns alone, so months of other loads are never opened.
            current = ((F.col("load") == load) & F.col("year_month").isin(months) for load, months in parts.items())
            df = df.where(reduce(lambda a, b: a | b, current))
            several = [part for (name, part), loads in snapshot.loads.items() if name == table and len(loads) > 1]
            if several:
                merged = F.col("year_month").isin(several)
                df = df.where(~merged).drop("load").unionByName(merged_sums(df.where(merged)))
        return df.drop("load")

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """The last published snapshot; an empty one if there is none."""
        try:
            published = spark.read.schema(SNAPSHOTS).parquet(self.path("snapshots"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot()
        last = published.agg(F.max("snapshot")).first()[0]
        rows = published.where(F.col("snapshot") == last).drop("snapshot").collect()
        return Snapshot.of(last, map(tuple, rows)) if rows else Snapshot()

    def publish(self, spark: SparkSession, snapshot: Snapshot) -> None:
        """Make ``snapshot`` the current one: a single file, so readers see all of it or nothing."""
        spark.createDataFrame(snapshot.rows(), SNAPSHOTS).coalesce(1).write.mode("append").parquet(self.path("snapshots"))

    def tables(self, spark: SparkSession) -> Tables:
        """The tables of the current snapshot; later refreshes don't change them."""
        snapshot = self.snapshot(spark)
        return Tables(lambda table: self.read(spark, "fact" if table == TRAFFIC else table, snapshot))


class Tables:
    """The warehouse tables as DataFrames, each opened on first use.

    Opening a table lists its files (for a fact in month folders, every
    folder), so a job opens only the tables it reads.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open = open_table

    @cached_property
    def regions(self) -> DataFrame:
        return self._open("dim_regions")

    @cached_property
    def weather(self) -> DataFrame:
        return self._open("dim_weather")

    @cached_property
    def road(self) -> DataFrame:
        return self._open("dim_road")

    @cached_property
    def directions(self) -> DataFrame:
        return self._open("dim_directions")

    @cached_property
    def time(self) -> DataFrame:
        return self._open("dim_time")

    @cached_property
    def fact(self) -> DataFrame:
        return self._open("fact")

    @cached_property
    def traffic(self) -> DataFrame:
        """The fact for sums that don't ask about the weather, which may be left out and summed over.

        The standard fact has a row for every weather id that a count meets, far
        more than there are counts where many spans end in one hour.
        """
        return self._open(TRAFFIC)

    @cached_property
    def sites(self) -> DataFrame:
        return self._open(SITES)

    @cached_property
    def typed_counts(self) -> DataFrame:
        """The typed counts that the warehouse was built from."""
        return self._open(STAGED_COUNTS)

    @cached_property
    def observations(self) -> DataFrame:
        """The parsed weather observations that the warehouse was built from."""
        return self._open(STAGED_OBSERVATIONS)


class Refresh:
    """One load of all tables from the raw inputs, each written when it is first asked for.

    A table brings the tables that it is made from, and no others, so a question
    about regions reads two lookups.  The other tables read the typed copies as
    stored, which cuts the lineage back to the raw text: a lost executor recomputes
    from stored files.  ``shared`` is another refresh of the same inputs; tables
    that don't depend on the matching are taken from there.

    With ``repair``, a dimension of the counted sites is built first, and all else
    from the counts as repaired from it; ``sources`` must hold every column then.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        warehouse: Warehouse,
        road_match: str = "category",
        shared: Refresh | None = None,
        repair: bool = False,
    ) -> None:
        self._spark, self._sources, self.warehouse = spark, sources, warehouse
        self._road_match, self._shared, self._repair = road_match, shared, repair
        self.load = uuid.uuid4().hex
        self._locks = {table: threading.Lock() for table in (*TABLES, STAGED_COUNTS, STAGED_OBSERVATIONS, *[SITES] * repair)}
        self._tables = tuple(self._locks)
        self._locks[TRAFFIC] = threading.Lock()
        self._written: set[str] = set()

    def table(self, name: str) -> DataFrame:
        """The stored ``name``, written first if this is the first call for it."""
        if name == TRAFFIC and (self.warehouse.nearest_weather or "fact" in self._written):
            return self.table("fact")  # as good, and either no larger or there already
        alike = name in ("dim_regions", STAGED_OBSERVATIONS) if self._repair else name not in ("dim_weather", "fact", TRAFFIC)
        if self._shared and alike:
            return self._shared.table(name)
        with self._locks[name]:
            if name not in self._written:
                self.warehouse.write(self._content(Tables(self.table), name), name, self.load)
                self._written.add(name)
        return self.warehouse.read_loads(self._spark, name, [self.load]).drop("load")

    def _content(self, t: Tables, name: str) -> DataFrame:
        nearest = self.warehouse.nearest_weather
        if name == SITES:
            return S.dim_sites(self._sources.counts, t.regions)
        if name == STAGED_COUNTS:
            if self._repair:
                return S.counts_repaired(self._sources.counts, t.regions, t.sites).select(*schemas.COUNTS_TYPED.names)
            return counts_typed(self._sources.counts)
        if name == STAGED_OBSERVATIONS:
            return weather_observations(self._sources.weather)
        if name == "dim_regions":
            return D.dim_regions(self._sources.authorities, self._sources.regions).orderBy("region_auth_id")
        if name == "dim_weather":
            return (D.dim_weather_nearest if nearest else D.dim_weather)(t.observations, t.regions)
        if name == TRAFFIC:
            return traffic(t.typed_counts, t.regions, t.road, t.weather, t.directions, self._road_match)
        if name != "fact":
            return {"dim_road": D.dim_road, "dim_directions": D.dim_directions, "dim_time": D.dim_time}[name](t.typed_counts)
        weather_match = "nearest" if nearest else "end_hour"
        fact = fact_traffic(t.typed_counts, t.regions, t.road, t.weather, t.directions, self._road_match, weather_match)
        return clustered_by_month(with_year_month(fact)) if self.warehouse.fact_by_month else fact

    def publish(self) -> DataFrame:
        """Write what is still missing, publish it all as the new snapshot, and count the rows per table.

        Tables that don't depend on each other are written by concurrent jobs.
        """
        with ThreadPoolExecutor(max_workers=len(self._tables)) as pool:
            tables = dict(zip(self._tables, pool.map(self.table, self._tables), strict=True))
        parts = dict.fromkeys(((name, "") for name in tables), (self.load,))
        if self.warehouse.fact_by_month:
            del parts["fact", ""]
            parts |= {("fact", row[0]): (self.load,) for row in tables["fact"].select("year_month").distinct().collect()}
        number = self.warehouse.snapshot(self._spark).number + 1
        self.warehouse.publish(self._spark, Snapshot(number, parts))
        return row_counts({name: tables[name] for name in TABLES})


def build_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse: Warehouse,
    road_match: str = "category",
    weather_match: str = "end_hour",
    partition_fact: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Refresh all six tables from the raw inputs; return (table_name, rows) as stored.

    With ``weather_match="nearest"`` the stored weather dimension is the
    reduced one (one row per weather id and authority), so reports joined
    on the id never multiply a count.  With ``partition_fact`` the fact is
    stored in ``year_month`` folders, so month slices read only their month.  With ``repair`` the counts are
    repaired first (see :mod:`roadstar.plans.sites`).
    """
    if (weather_match == "nearest") != warehouse.nearest_weather or partition_fact != warehouse.fact_by_month:
        raise ValueError("the warehouse's nearest_weather and fact_by_month must match the build options")
    return Refresh(spark, sources, warehouse, road_match, repair=repair).publish()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
