"""Declared schemas of the trip tables.

Reading with a declared schema skips the extra pass of schema inference over
the largest file, and binds types up front. CSV binds a declared schema by
position, so readers check header names against these before using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the coordinate trip file, in file order; every one is text.
GEO_TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RateCodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

GEO_TRIPS_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in GEO_TRIP_COLUMNS])

ZONED_TRIPS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType(), True),
        StructField("VendorID", IntegerType(), True),
        StructField("tpep_pickup_datetime", TimestampNTZType(), True),
        StructField("tpep_dropoff_datetime", TimestampNTZType(), True),
        StructField("passenger_count", LongType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("RatecodeID", LongType(), True),
        StructField("store_and_fwd_flag", StringType(), True),
        StructField("PULocationID", IntegerType(), True),
        StructField("DOLocationID", IntegerType(), True),
        StructField("payment_type", LongType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("extra", DoubleType(), True),
        StructField("mta_tax", DoubleType(), True),
        StructField("tip_amount", DoubleType(), True),
        StructField("tolls_amount", DoubleType(), True),
        StructField("improvement_surcharge", DoubleType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("congestion_surcharge", DoubleType(), True),
        StructField("airport_fee", DoubleType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

ZONED_TRIP_COLUMNS = [f.name for f in ZONED_TRIPS_SCHEMA.fields]

ZONES_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

TRIP_LINES_SCHEMA = StructType(
    [StructField("line_no", LongType(), True), StructField("value", StringType(), True)]
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Columns missing from ``df`` raise an error; extra columns are dropped.
    Casts use ``try_cast`` so a value that does not fit becomes NULL. Inferred
    CSV timestamps (session-zoned) become wall-clock timestamp_ntz.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)
