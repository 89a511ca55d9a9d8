"""Command-line entry points: ``python -m rxatlas <step> [options]``.

Each step is one standalone job with its constants as options.  Tables live
under ``--out`` as committed version folders; a step registers the newest
committed version of each input table before it runs.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import functions as F

from rxatlas.plans import jobs, study_jobs
from rxatlas.plans.inputs import Inputs
from rxatlas.session import build_session
from rxatlas.sources.sinks import register_latest

BUILT_TABLES = (
    "prescribing_raw",
    "imd_lsoa",
    "boundaries",
    "air_quality_monthly",
    "gp_practices",
    "practice_imd",
    "atlas_monthly",
    "practice_exposure",
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rxatlas", description=__doc__)
    p.add_argument("step", choices=[
        "ingest-extracts", "area-deprivation", "air-quality", "register", "bands",
        "atlas", "proxy-atlas", "analyse", "train", "explain", "publish", "refresh",
        "land-files", "registered-atlas", "station-exposure", "linkage-gaps", "compare-releases", "score-months",
        "audit-extracts", "hotspots", "disparity-confidence", "lagged-exposure", "apply-reissues", "compare-regions",
    ])
    p.add_argument("--data", help="folder of landed input tables (one Parquet dataset each)")
    p.add_argument("--out", required=True, help="root folder of the built tables")
    p.add_argument("--landing", help="landing folder of extract units")
    p.add_argument("--keywords", default="staffordshire,qnc", help="region keywords, comma-separated")
    p.add_argument("--extracts", type=int, default=3, help="newest extracts to land")
    p.add_argument("--districts", default="", help="district codes, comma-separated (default: all)")
    p.add_argument("--csv", help="register CSV export folder")
    p.add_argument("--extract-dir", help="folder of fetched extract CSVs named <extract name>.csv")
    p.add_argument("--records", help="deprivation feature-record JSON documents (instead of --data)")
    p.add_argument("--boundary-file", help="GeoJSON boundary collection (instead of --data)")
    p.add_argument("--sensor-dir", help="folder of raw station CSV files (instead of --data)")
    p.add_argument("--model", help="model folder")
    p.add_argument("--trees", type=int, default=200)
    p.add_argument("--depth", type=int, default=3)
    p.add_argument("--rate", type=float, default=0.05)
    p.add_argument("--min-rows", type=int, default=50)
    p.add_argument("--run", default="refresh", help="name of a refresh; one that was stopped goes on under its name")
    p.add_argument("--first-month", default="2025-11", help="first month to score, as YYYY-MM")
    p.add_argument("--radius", type=float, default=20.0, help="how far neighbouring areas are apart at most, in km")
    p.add_argument("--threshold", type=float, default=2.0, help="score from which an area is a hot spot or a practice an outlier")
    p.add_argument("--draws", type=int, default=2000, help="draws behind a confidence interval")
    p.add_argument("--seed", type=int, default=1)
    p.add_argument("--lags", default="0,1,2,3", help="months between air and prescribing, comma-separated")
    p.add_argument("--master", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("rxatlas-" + args.step, master=args.master)
    for name in BUILT_TABLES:
        register_latest(spark, args.out, name)
    t = Inputs(spark, args.data) if args.data else None
    if args.step in ("ingest-extracts", "apply-reissues"):
        if args.extract_dir:
            from rxatlas.functions.codes import sanitize_name
            from rxatlas.sources.extracts import read_extract_columns

            def reader(name, _loc):
                return read_extract_columns(spark, f"{args.extract_dir}/{sanitize_name(name)}.csv")
        else:
            raw = t.prescriptions

            def reader(name, _loc):
                return raw.where(F.col("extract_name") == name)

        common = (spark, t.extract_resources, reader, args.landing, args.out, args.keywords.split(","))
        if args.step == "apply-reissues":
            report = study_jobs.apply_reissued_extracts(*common)
        else:
            report = jobs.ingest_prescribing(*common, args.extracts)
    elif args.step == "area-deprivation":
        from rxatlas.sources.features import read_boundaries, read_feature_records

        districts = [d for d in args.districts.split(",") if d] or None
        records = read_feature_records(spark, args.records) if args.records else t.deprivation_2011
        boundaries = read_boundaries(spark, args.boundary_file) if args.boundary_file else t.area_boundaries
        report = jobs.build_area_deprivation(
            spark, records, t.area_crosswalk, boundaries, t.district_lookup, args.out, districts
        )
    elif args.step == "air-quality":
        from rxatlas.sources.sensors import read_sensor_directory

        files = read_sensor_directory(spark, args.sensor_dir) if args.sensor_dir else t.sensor_files
        report = jobs.ingest_air_quality(spark, files, t.exposure_fallback, args.out)
    elif args.step == "refresh":
        from rxatlas.plans.refresh import refresh_region_atlas

        districts = [d for d in args.districts.split(",") if d] or None
        report = refresh_region_atlas(
            spark, t, args.landing, args.out, args.run, args.keywords.split(","), args.extracts, districts
        )
    elif args.step == "land-files":
        from rxatlas.sources.files import child_files

        files = child_files(spark, args.extract_dir, ".csv")
        report = study_jobs.land_files(spark, files, args.landing, args.out, args.keywords.split(","))
    elif args.step == "registered-atlas":
        report = study_jobs.build_registered_atlas(spark, t.list_sizes, args.out)
    elif args.step == "station-exposure":
        report = study_jobs.locate_exposure(spark, t.station_sites, args.out)
    elif args.step == "linkage-gaps":
        report = study_jobs.list_linkage_gaps(spark, t.postcode_areas, args.out)
    elif args.step == "compare-releases":
        report = study_jobs.compare_releases(spark, t.deprivation_2021, args.out)
    elif args.step == "score-months":
        year, month = map(int, args.first_month.split("-"))
        report = study_jobs.score_months(
            spark, year, month, args.model, args.out, trees=args.trees, depth=args.depth, rate=args.rate
        )
    elif args.step == "audit-extracts":
        report = study_jobs.audit_extracts(spark, t.prescriptions, args.out)
    elif args.step == "hotspots":
        report = study_jobs.find_hotspots(spark, args.out, args.radius, args.threshold)
    elif args.step == "disparity-confidence":
        report = study_jobs.bound_disparity(spark, args.out, args.draws, args.seed)
    elif args.step == "lagged-exposure":
        report = study_jobs.measure_lagged_effects(spark, args.out, [int(x) for x in args.lags.split(",")])
    elif args.step == "compare-regions":
        report = study_jobs.compare_regions(spark, args.out, threshold=args.threshold)
    elif args.step == "register":
        report = jobs.build_practice_register(spark, args.out, args.csv or f"{args.out}/gp_practices_csv")
    elif args.step == "bands":
        report = jobs.locate_and_band(spark, t.postcode_areas, args.out)
    elif args.step == "atlas":
        report = jobs.build_atlas(spark, args.out)
    elif args.step == "proxy-atlas":
        report = jobs.build_proxy_atlas(spark, args.out)
    elif args.step == "analyse":
        report = jobs.analyse_atlas(spark, args.out)
    elif args.step == "train":
        report = jobs.train_model(spark, args.model, args.min_rows, trees=args.trees, depth=args.depth, rate=args.rate)
    elif args.step == "explain":
        report = jobs.explain_model(spark, args.model, args.out)
    else:
        from rxatlas.operators import aggregate

        atlas = spark.table("atlas_monthly")
        report = [
            r.asDict()
            for r in jobs.publish_tables(
                spark, f"{args.out}/published", atlas, aggregate.band_category_means(atlas), spark.table("gp_practices")
            ).collect()
        ]
    print(json.dumps(report, default=str))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
