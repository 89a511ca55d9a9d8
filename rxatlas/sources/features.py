"""Feature-record JSON documents and GeoJSON boundary collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rxatlas.schemas import BOUNDARY_SCHEMA, DEPRIVATION_SCHEMA


def _upper_fields(schema: StructType) -> StructType:
    return StructType([StructField(f.name.upper(), f.dataType, True) for f in schema.fields])


def read_feature_records(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType = DEPRIVATION_SCHEMA
) -> DataFrame:
    """Flatten ``{"features": [{"attributes": {...}}]}`` documents to typed rows.

    Attribute names are matched upper-case and returned lower-case with the
    declared types.  A document set without any feature is an error.
    """
    envelope = StructType(
        [StructField("features", ArrayType(StructType([StructField("attributes", _upper_fields(schema))])))]
    )
    docs = spark.read.schema(envelope).option("multiLine", "true").json(
        list(paths) if not isinstance(paths, str) else paths
    )
    rows = docs.select(F.explode("features").alias("f")).select(
        *[F.col(f"f.attributes.{f.name.upper()}").cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    if rows.isEmpty():
        raise ValueError(f"no feature records in {paths}")
    return rows


def read_boundaries(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """GeoJSON FeatureCollection -> (lsoa21cd, lsoa21nm, geometry as GeoJSON text).

    Declaring ``geometry`` as a string makes the JSON reader keep the raw
    object text, so polygons pass through unparsed.
    """
    feature = StructType(
        [
            StructField(
                "properties",
                StructType([StructField("LSOA21CD", StringType()), StructField("LSOA21NM", StringType())]),
            ),
            StructField("geometry", StringType()),
        ]
    )
    envelope = StructType([StructField("features", ArrayType(feature))])
    docs = spark.read.schema(envelope).option("multiLine", "true").json(path)
    out = docs.select(F.explode("features").alias("f")).select(
        F.col("f.properties.LSOA21CD").alias("lsoa21cd"),
        F.col("f.properties.LSOA21NM").alias("lsoa21nm"),
        F.col("f.geometry").alias("geometry"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in BOUNDARY_SCHEMA.fields])
