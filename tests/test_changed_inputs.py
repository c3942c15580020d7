"""A stored warehouse follows its inputs within one session, and a refresh leaves nothing of the old ones."""

from __future__ import annotations

from roadstar import jobs

# Made-up inputs: one authority, one weather report and one count.
COUNT = {"count_point_id": "1", "hour": "8", "local_authoirty_ons_code": "W01", "direction_of_travel": "N", "road_category": "PA", "road_type": "Major"}


def write_inputs(spark, folder: str, date: str, trucks: str) -> None:
    count = COUNT | {"count_date": date, "all_hgvs": trucks, "all_motor_vehicles": trucks}
    names = spark.read.parquet(f"{folder}/template").columns
    tables = {
        "traffic_counts": spark.createDataFrame([tuple(count.get(x) for x in names)], ", ".join(f"{x} string" for x in names)),
        "traffic_authorities": spark.createDataFrame([(1, "Cardiff", "W01", "R1")], "local_authority_id long, local_authority_name string, local_authority_ons_code string, region_ons_code string"),
        "traffic_regions": spark.createDataFrame([(1, "Wales", "R1")], "region_id long, region_name string, region_ons_code string"),
        "weather_reports": spark.createDataFrame([("Region of W01 on 01/04/2006 at 08:15 the weather was reported: Other",)], "value string"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_new_inputs_replace_old_results(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/traffic_counts.parquet").limit(0).write.parquet(f"{scratch}/template")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_inputs(spark, scratch, "2006-04-03", "5")
        assert [row["sum_hgvs"] for row in jobs.fact_traffic(spark, scratch).collect()] == [5]
        write_inputs(spark, scratch, "2007-05-03", "77")
        assert [row["sum_hgvs"] for row in jobs.fact_traffic(spark, scratch).collect()] == [77]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
