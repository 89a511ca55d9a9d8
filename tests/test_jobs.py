"""The area and band steps list what they could not match."""

from __future__ import annotations

from rxatlas.plans import jobs
from rxatlas.plans.inputs import Inputs
from rxatlas.sources.sinks import replace_table


def test_steps_list_unmatched_areas_and_practices(spark, sf001, tmp_path):
    t, out = Inputs(spark, sf001), str(tmp_path)
    some = t.deprivation_2011.limit(1).collect()
    # A made-up area code that no crosswalk row has.
    odd = spark.createDataFrame([{**some[0].asDict(), "lsoa11cd": "X00"}], t.deprivation_2011.schema)
    report = jobs.build_area_deprivation(
        spark, t.deprivation_2011.union(odd), t.area_crosswalk, t.area_boundaries, t.district_lookup, out
    )
    listed = {r["lsoa11cd"] for r in spark.table("unmatched_areas").collect()}
    assert "X00" in listed and report["unmatched_2011_areas"] == len(listed)

    known = t.prescriptions.where("postcode is not null").select("postcode").distinct().limit(3).collect()
    practices = [(f"P{i}", r["postcode"]) for i, r in enumerate(known)] + [("P8", "ZZ99 9ZZ"), ("P9", None)]
    replace_table(spark, spark.createDataFrame(practices, "organisation_code string, postcode string"), "gp_practices", out)
    report = jobs.locate_and_band(spark, t.postcode_areas, out)
    listed = {r["organisation_code"] for r in spark.table("unlocated_practices").collect()}
    assert {"P8", "P9"} <= listed
    assert report["unlocated_keys"] == len(listed) == report["practices"] - report["located"]
