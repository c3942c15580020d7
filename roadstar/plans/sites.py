"""The counted sites, and the repair of delivered counts from what is known of their sites.

A count without a known authority code, road category or road type drops out of the
warehouse or counts for no road, and a lost or impossible measure distorts totals.
A site keeps its road and authority, so its other rows tell what was lost; measures
follow from the sums that they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import parsing as P
from roadstar.sources.readers import counts_typed

SITE_TEXTS = ("road_name", "road_category", "road_type", "local_authority_ons_code")
# What a count can take over from its site.
LOOKED_UP = ("local_authority_ons_code", "road_category", "road_type")


def known_codes(regions: DataFrame) -> DataFrame:
    """(local_authority_ons_code, known): each authority code of the region dimension once."""
    codes = regions.where("local_authority_ons_code IS NOT NULL").select("local_authority_ons_code").distinct()
    return codes.withColumn("known", F.lit(True))


def dim_sites(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per count point with its road, link length, authority and span of dates.

    Each attribute is settled on its own: the value on most of the site's rows, the
    smallest on a tie.  Missing values, and authority codes that ``regions`` lacks,
    don't compete.  Rows are counted per site and set of values before anything else
    is shuffled, so a site with very many counts takes few rows.
    """
    typed = counts_typed(raw, keep=("road_name", "link_length_km")).withColumn("link_length_km", P.parse_length("link_length_km"))
    sets = typed.groupBy("count_point_id", "link_length_km", *SITE_TEXTS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("count_date").alias("first_date"), F.max("count_date").alias("last_date")
    )
    sets = sets.join(known_codes(regions), "local_authority_ons_code", "left")
    sets = sets.withColumn("local_authority_ons_code", F.when(F.col("known"), F.col("local_authority_ons_code")))

    def value(name: str) -> Column:
        """Texts and the length in one type; lengths compare as numbers."""
        text, number = (F.col(name), F.lit(None)) if name in SITE_TEXTS else (F.lit(None), F.col(name))
        return F.struct(F.lit(name).alias("name"), text.cast("string").alias("text"), number.cast("double").alias("number"))

    names = (*SITE_TEXTS, "link_length_km")
    votes = sets.select("count_point_id", "rows", "first_date", "last_date", F.explode(F.array(*map(value, names))).alias("value"))
    votes = votes.groupBy("count_point_id", "value").agg(
        F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    text, number = F.col("value.text"), F.col("value.number")
    vote = F.struct((-F.col("rows")).alias("fewer"), text.alias("text"), number.alias("number"))
    most = [F.min(F.when((F.col("value.name") == name) & F.coalesce(text, number.cast("string")).isNotNull(), vote)).alias(name) for name in names]
    sites = votes.groupBy("count_point_id").agg(*most, F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    settled = {name: F.col(name)["number" if name == "link_length_km" else "text"] for name in names}
    return sites.withColumns(settled).select(*schemas.DIM_SITES.names)


def mend_sum(counts: DataFrame, total: str, parts: Sequence[str]) -> DataFrame:
    """``counts`` where ``total`` is the sum of ``parts`` wherever one lost number among them can be worked out.

    A number is lost if it is missing, or is a part above the total.  If exactly one
    is, it takes the value that makes the sum hold, unless that is negative or beyond
    64 bits.
    """
    wide = lambda name: F.col(name).cast("decimal(20, 0)")
    lost = {name: F.col(name).isNull() | F.coalesce(F.col(name) > F.col(total), F.lit(False)) for name in parts}
    lost[total] = F.col(total).isNull()
    counts = counts.withColumns(
        {
            "_lost": F.array_compact(F.array(*(F.when(is_lost, F.lit(name)) for name, is_lost in lost.items()))),
            "_known": reduce(add, (F.when(lost[name], F.lit(0).cast("decimal(20, 0)")).otherwise(wide(name)) for name in parts)),
        }
    )
    counts = counts.withColumns(
        {"_lost": F.when(F.size("_lost") == 1, F.col("_lost")[0]), "_value": F.when(F.col(total).isNull(), F.col("_known")).otherwise(wide(total) - F.col("_known"))}
    )
    counts = counts.withColumn("_value", F.when(F.col("_value") >= 0, F.col("_value").try_cast("bigint")))
    mended = {name: F.when(F.col("_lost") == name, F.coalesce("_value", name)).otherwise(F.col(name)) for name in lost}
    return counts.withColumns(mended).drop("_lost", "_known", "_value")


def counts_repaired(raw: DataFrame, regions: DataFrame, sites: DataFrame) -> DataFrame:
    """Typed counts with their axle classes, repaired; one row per raw row.

    ``repaired`` names the columns that differ from what was delivered.  An authority
    code that ``regions`` lacks, and a missing road category or type, come from
    ``sites`` (see ``dim_sites``).  Then the sums of trucks and of motor vehicles are
    mended, and the trucks again, as the motor total may have given their number.
    Only rows that lack something meet the sites; all others stay where they are read.
    """
    typed = counts_typed(raw, keep=schemas.AXLE_CLASSES).withColumns({name: P.parse_measure(name) for name in schemas.AXLE_CLASSES})
    may_change = sorted((*LOOKED_UP, *schemas.AXLE_CLASSES, *schemas.MOTOR_CLASSES, "all_motor_vehicles"))
    typed = typed.withColumn("_typed", F.struct(*may_change)).join(known_codes(regions), "local_authority_ons_code", "left")
    lacking = F.col("known").isNull() | F.col("road_category").isNull() | F.col("road_type").isNull()
    found = sites.select("count_point_id", *(F.col(name).alias(f"_{name}") for name in LOOKED_UP))
    looked_up = {name: F.coalesce(name, f"_{name}") for name in LOOKED_UP}
    looked_up["local_authority_ons_code"] = F.when(F.col("known"), F.col("local_authority_ons_code")).otherwise(
        F.coalesce("_local_authority_ons_code", "local_authority_ons_code")
    )
    completed = typed.where(lacking).join(found, "count_point_id", "left").withColumns(looked_up)
    counts = typed.where(~lacking).unionByName(completed.select(*typed.columns))
    for total, parts in (("all_hgvs", schemas.AXLE_CLASSES), ("all_motor_vehicles", schemas.MOTOR_CLASSES), ("all_hgvs", schemas.AXLE_CLASSES)):
        counts = mend_sum(counts, total, parts)
    changed = [F.when(~F.col(name).eqNullSafe(F.col("_typed")[name]), F.lit(name)) for name in may_change]
    measures = (*schemas.MEASURES[:5], *schemas.AXLE_CLASSES, *schemas.MEASURES[5:])
    keys = [name for name in schemas.COUNTS_TYPED.names if name not in schemas.MEASURES]
    return counts.select(*keys, *measures, F.array_compact(F.array(*changed)).alias("repaired"))
