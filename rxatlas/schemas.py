"""Declared schemas of the inputs and of every published table.

Nothing is inferred: drug codes, postcodes and periods stay text, and each
table is cast to its declared types before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        dtype = {
            "string": StringType(),
            "int": IntegerType(),
            "bigint": LongType(),
            "double": DoubleType(),
            "boolean": BooleanType(),
        }[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


PRESCRIPTION_SCHEMA = _schema(
    "extract_name string, year_month string, icb_code string, icb_name string, pco_name string, "
    "practice_code string, practice_name string, address_1 string, address_2 string, address_3 string, "
    "address_4 string, postcode string, bnf_chemical_substance_code string, bnf_chemical_substance string, "
    "bnf_chapter_plus_code string, snomed_code string, items bigint, quantity double, nic double, "
    "actual_cost double"
)

FACT_SCHEMA = _schema(
    "year_month string, year int, month int, practice_code string, practice_name string, postcode string, "
    "icb_name string, icb_code string, bnf_chemical_substance_code string, bnf_chemical_substance string, "
    "bnf_chapter_plus_code string, drug_category string, items bigint, nic double, actual_cost double, "
    "quantity double, snomed_code string"
)

REGISTER_SCHEMA = _schema(
    "organisation_code string, name string, address_1 string, address_2 string, address_3 string, "
    "address_4 string, postcode string, icb_name string, icb_code string, pco_name string, "
    "prescribing_rows bigint"
)

DEPRIVATION_SCHEMA = _schema(
    "fid bigint, lsoa11cd string, lsoa11nm string, lad19cd string, lad19nm string, imd19 int"
)

AREA_DEPRIVATION_SCHEMA = _schema(
    "fid bigint, lsoa11cd string, lsoa11nm string, lad19cd string, lad19nm string, imd19 int, lsoa21cd string"
)

AREA_BANDS_SCHEMA = _schema(
    "lsoa11cd string, lsoa11nm string, lsoa21cd string, imd19 int, lsoa21nm string, imd_quintile int"
)

BOUNDARY_SCHEMA = _schema("lsoa21cd string, lsoa21nm string, geometry string")

PRACTICE_BANDS_SCHEMA = _schema("organisation_code string, lsoa21cd string, imd19 int, imd_quintile int")

AIR_QUALITY_SCHEMA = _schema(
    "station string, pollutant string, year int, month int, mean_concentration double, is_synthetic boolean"
)

ROLLUP_SCHEMA = _schema(
    "year int, month int, practice_code string, drug_category string, practice_name string, postcode string, "
    "icb_name string, icb_code string, items bigint, nic double, actual_cost double, unique_substances bigint"
)

ATLAS_SCHEMA = _schema(
    "year int, month int, practice_code string, practice_name string, postcode string, icb_name string, "
    "icb_code string, drug_category string, items bigint, nic double, actual_cost double, "
    "unique_substances bigint, est_list_size double, items_per_1000 double, lsoa21cd string, imd19 int, "
    "imd_quintile int, mean_no2 double, no2_synthetic boolean, mean_pm25 double, pm25_synthetic boolean"
)

PROXY_ATLAS_SCHEMA = _schema(
    "year int, month int, practice_code string, practice_name string, postcode string, icb_name string, "
    "icb_code string, drug_category string, items bigint, nic double, actual_cost double, "
    "unique_substances bigint, est_list_size double, items_per_1000 double, lsoa21cd string, "
    "median_imd19 double, imd_quintile int, mean_no2 double, no2_synthetic boolean, mean_pm25 double, "
    "pm25_synthetic boolean"
)

ANALYSIS_QUINTILE_SCHEMA = _schema("imd_quintile int, drug_category string, avg_rate double")

OUTLIER_SCHEMA = _schema(
    "practice_code string, practice_name string, antidep_rate_per_1000 double, z_score double, "
    "imd19 int, imd_quintile int"
)

ATLAS_KEY = ("year", "month", "practice_code", "drug_category")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``: declared order, names and types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
