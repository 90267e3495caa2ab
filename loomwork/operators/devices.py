"""Nested device readings and home-device documents flattened into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING = "struct<description:string,ip:string,id:bigint,temp:double,c02_level:bigint,geo:struct<lat:double,long:double>>"
READINGS_SCHEMA = f"dc_id string, source map<string,{READING}>"

THERMOSTAT = "struct<device_id:string,name:string,locale:string,temperature_c:double,humidity:double,last_connection:string>"
CAMERA = "struct<device_id:string,name:string,is_streaming:boolean,last_event:struct<start_time:string,has_motion:boolean>>"
SMOKE_ALARM = "struct<device_id:string,name:string,battery_health:string,co_alarm_state:string,smoke_alarm_state:string>"
HOME_SCHEMA = (
    f"home_id string, devices struct<thermostats:map<string,{THERMOSTAT}>,"
    f"cameras:map<string,{CAMERA}>,smoke_co_alarms:map<string,{SMOKE_ALARM}>>"
)


def flatten_readings(df: DataFrame) -> DataFrame:
    """One row per (data centre, device) with the reading's fields and lat/lon as columns."""
    ex = df.select("dc_id", F.explode("source").alias("device", "r"))
    return ex.select(
        "dc_id", "device",
        F.col("r.description").alias("description"), F.col("r.ip").alias("ip"), F.col("r.id").alias("id"),
        F.col("r.temp").alias("temp"), F.col("r.c02_level").alias("c02_level"),
        F.col("r.geo.lat").alias("lat"), F.col("r.geo.long").alias("lon"),
    )


def read_home_documents(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line JSON home documents read with a declared schema (no inference pass)."""
    return spark.read.schema(HOME_SCHEMA).option("multiLine", True).json(path)


def split_devices(homes: DataFrame) -> dict[str, DataFrame]:
    """Thermostat, camera and smoke-alarm tables, one row per device."""
    t = homes.select("home_id", F.explode("devices.thermostats").alias("key", "d")).select("home_id", "key", "d.*")
    c = homes.select("home_id", F.explode("devices.cameras").alias("key", "d")).select(
        "home_id", "key", "d.device_id", "d.name", "d.is_streaming",
        F.col("d.last_event.start_time").alias("last_event_start"), F.col("d.last_event.has_motion").alias("has_motion"),
    )
    s = homes.select("home_id", F.explode("devices.smoke_co_alarms").alias("key", "d")).select("home_id", "key", "d.*")
    return {"thermostats": t, "cameras": c, "smoke_co_alarms": s}


def write_device_tables(tables: dict[str, DataFrame], out: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
