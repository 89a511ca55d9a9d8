"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant reads the input tables registered as views under their own
names.  The statements are written independently of the Spark plans and are
used by the tests to check them; shared steps (the fact, the practice bands,
the air-quality means, the atlas) are composed as common table expressions.
Rounding is half away from zero on the double value, as in the library; means of
rates are taken over whole hundredths, whose sums are exact.
"""

from __future__ import annotations

CATEGORY_CASE = """CASE
    WHEN starts_with(code, '0403') THEN 'antidepressants'
    WHEN starts_with(code, '0402') THEN 'antipsychotics'
    WHEN starts_with(code, '0401') THEN 'hypnotics_anxiolytics'
    WHEN starts_with(code, '0404') THEN 'cns_stimulants'
    WHEN starts_with(code, '0408') THEN 'antiepileptics'
    WHEN starts_with(code, '0407') THEN 'analgesics'
    WHEN starts_with(code, '02') THEN 'cardiovascular'
    WHEN starts_with(code, '0601') THEN 'diabetes'
    WHEN starts_with(code, '06') THEN 'endocrine'
    WHEN starts_with(code, '03') THEN 'respiratory'
    WHEN starts_with(code, '01') THEN 'gastro_intestinal'
    WHEN starts_with(code, '10') THEN 'musculoskeletal'
    WHEN starts_with(code, '05') THEN 'infections'
    WHEN starts_with(code, '09') THEN 'nutrition_blood'
    WHEN starts_with(code, '13') THEN 'dermatology'
    ELSE 'other' END"""

CLASSIFY_DRUG_CATEGORY_SQL = f"""
SELECT code AS bnf_chemical_substance_code, {CATEGORY_CASE} AS drug_category
FROM (SELECT DISTINCT bnf_chemical_substance_code AS code FROM prescriptions)
"""

SPLIT_PERIOD_SQL = """
SELECT year_month, CAST(left(year_month, 4) AS INTEGER) AS year, CAST(right(year_month, 2) AS INTEGER) AS month
FROM (SELECT DISTINCT year_month FROM prescriptions WHERE year_month IS NOT NULL)
"""

FACT_SQL = f"""
SELECT year_month,
       CAST(left(year_month, 4) AS INTEGER) AS year,
       CAST(right(year_month, 2) AS INTEGER) AS month,
       practice_code, practice_name, postcode, icb_name, icb_code,
       bnf_chemical_substance_code, bnf_chemical_substance, bnf_chapter_plus_code,
       (SELECT {CATEGORY_CASE} FROM (SELECT bnf_chemical_substance_code AS code)) AS drug_category,
       items, nic, actual_cost, quantity, snomed_code
FROM prescriptions
"""

BUILD_PRESCRIBING_FACT_SQL = FACT_SQL

FILTER_REGION_ROWS_SQL = """
SELECT * FROM prescriptions
WHERE coalesce(contains(lower(icb_code), 'mercia') OR contains(lower(icb_code), 'q9m')
            OR contains(lower(icb_name), 'mercia') OR contains(lower(icb_name), 'q9m'), false)
"""

POSTCODE_KEY = "nullif(upper(regexp_replace(postcode, '^\\s+|\\s+$', '', 'g')), '')"

NORMALIZED_POSTCODES_SQL = f"""
SELECT DISTINCT {POSTCODE_KEY} AS postcode_key FROM prescriptions WHERE {POSTCODE_KEY} IS NOT NULL
"""

MONTHLY_ROLLUP_SQL = f"""
SELECT year, month, practice_code, drug_category,
       max(practice_name) AS practice_name, max(postcode) AS postcode,
       max(icb_name) AS icb_name, max(icb_code) AS icb_code,
       CAST(sum(items) AS BIGINT) AS items, sum(nic) AS nic, sum(actual_cost) AS actual_cost,
       count(DISTINCT bnf_chemical_substance_code) AS unique_substances
FROM ({FACT_SQL}) f
GROUP BY year, month, practice_code, drug_category
"""

ESTIMATE_LIST_SIZE_SQL = """
SELECT practice_code, CAST(sum(items) AS BIGINT) AS total_items,
       CAST(round(sum(items) / 3.0 / 0.7) AS DOUBLE) AS est_list_size
FROM prescriptions GROUP BY practice_code
"""

RATED_SQL = f"""
SELECT r.*, coalesce(e.est_list_size, 6500.0) AS est_list_size,
       round(CASE WHEN coalesce(e.est_list_size, 6500.0) = 0 THEN NULL
                  ELSE r.items / coalesce(e.est_list_size, 6500.0) * 1000 END, 2) AS items_per_1000
FROM ({MONTHLY_ROLLUP_SQL}) r LEFT JOIN ({ESTIMATE_LIST_SIZE_SQL}) e ON r.practice_code = e.practice_code
"""

PRACTICE_RATES_SQL = f"""
SELECT year, month, practice_code, drug_category, items, est_list_size, items_per_1000 FROM ({RATED_SQL})
"""

REGISTER_SQL = """
SELECT practice_code AS organisation_code, max(practice_name) AS name,
       max(address_1) AS address_1, max(address_2) AS address_2, max(address_3) AS address_3,
       max(address_4) AS address_4, max(postcode) AS postcode, max(icb_name) AS icb_name,
       max(icb_code) AS icb_code, max(pco_name) AS pco_name, count(*) AS prescribing_rows
FROM prescriptions WHERE practice_code IS NOT NULL GROUP BY practice_code
"""

BUILD_PRACTICE_REGISTER_SQL = REGISTER_SQL
EXPORT_PRACTICES_CSV_SQL = REGISTER_SQL

PRACTICE_DIRECTORY_SQL = f"""
SELECT name, min(organisation_code) AS organisation_code FROM ({REGISTER_SQL})
WHERE name IS NOT NULL GROUP BY name ORDER BY name
"""

SELECT_DISTRICTS_SQL = """
SELECT fid, lsoa11cd, lsoa11nm, lad19cd, lad19nm, imd19 FROM deprivation_2011
WHERE lad19cd IN ('X06100001', 'X06100002', 'X06100003')
"""

IMD_LSOA_SQL = """
SELECT d.fid, d.lsoa11cd, d.lsoa11nm, d.lad19cd, d.lad19nm, d.imd19, c.lsoa21cd
FROM deprivation_2011 d LEFT JOIN area_crosswalk c ON d.lsoa11cd = c.lsoa11cd
"""

BUILD_AREA_DEPRIVATION_SQL = IMD_LSOA_SQL

UNMATCHED_CROSSWALK_AREAS_SQL = """
SELECT DISTINCT lsoa11cd FROM deprivation_2011
WHERE lsoa11cd NOT IN (SELECT lsoa11cd FROM area_crosswalk WHERE lsoa11cd IS NOT NULL)
"""

IMD_SUMMARY_SQL = f"""
SELECT i.lsoa11cd, i.lsoa11nm, i.lsoa21cd, i.imd19, b.lsoa21nm,
       CAST(ntile(5) OVER (ORDER BY i.imd19 DESC NULLS LAST, i.lsoa11cd, i.lsoa21cd) AS INTEGER) AS imd_quintile
FROM ({IMD_LSOA_SQL}) i LEFT JOIN area_boundaries b ON i.lsoa21cd = b.lsoa21cd
"""

MEDIAN_CONTEXT_SQL = f"""
SELECT CAST(median(imd_quintile) AS DOUBLE) AS median_imd_quintile, CAST(median(imd19) AS DOUBLE) AS median_imd19
FROM ({IMD_SUMMARY_SQL})
"""

MOST_DEPRIVED_AREA_SQL = f"""
SELECT lsoa21cd, imd19 FROM ({IMD_SUMMARY_SQL}) WHERE imd19 IS NOT NULL
ORDER BY imd19, lsoa21cd NULLS LAST LIMIT 1
"""

RESTRICT_BOUNDARIES_TO_DISTRICTS_SQL = """
SELECT lsoa21cd, lsoa21nm, geometry FROM area_boundaries
WHERE lsoa21cd IN (SELECT lsoa21cd FROM district_lookup WHERE ltla22cd IN ('X06100001', 'X06100002', 'X06100003'))
"""

RESTRICT_POSTCODES_TO_PRACTICES_SQL = f"""
SELECT pcds, lsoa21cd FROM postcode_areas
WHERE pcds IN (SELECT {POSTCODE_KEY} FROM prescriptions)
"""

UNLOCATED_PRACTICES_SQL = f"""
SELECT organisation_code, {POSTCODE_KEY} AS postcode_key FROM ({REGISTER_SQL})
WHERE {POSTCODE_KEY} IS NULL OR {POSTCODE_KEY} NOT IN (SELECT pcds FROM postcode_areas)
"""

# Quantile bands: with the n ranked values sorted, a value lies above the
# interpolated edge k when more than floor(k * (n - 1) / 5) values are below it.
BANDS_SQL = f"""
WITH reg AS ({REGISTER_SQL}),
located AS (
    SELECT reg.organisation_code, p.lsoa21cd
    FROM reg LEFT JOIN postcode_areas p ON {POSTCODE_KEY.replace('postcode', 'reg.postcode')} = p.pcds
),
area_rank AS (SELECT lsoa21cd, min(imd19) AS imd19 FROM ({IMD_LSOA_SQL}) WHERE lsoa21cd IS NOT NULL GROUP BY lsoa21cd),
ranked AS (SELECT l.organisation_code, l.lsoa21cd, a.imd19 FROM located l LEFT JOIN area_rank a ON l.lsoa21cd = a.lsoa21cd),
n AS (SELECT count(imd19) AS n FROM ranked),
below AS (
    SELECT r.organisation_code,
           (SELECT count(*) FROM ranked r2 WHERE r2.imd19 < r.imd19) AS b
    FROM ranked r WHERE r.imd19 IS NOT NULL
)
SELECT r.organisation_code, r.lsoa21cd, r.imd19,
       CAST(CASE WHEN r.imd19 IS NULL THEN 3 ELSE
            1 + (b.b > (1 * ((SELECT n FROM n) - 1)) // 5)::INT + (b.b > (2 * ((SELECT n FROM n) - 1)) // 5)::INT
              + (b.b > (3 * ((SELECT n FROM n) - 1)) // 5)::INT + (b.b > (4 * ((SELECT n FROM n) - 1)) // 5)::INT END AS INTEGER) AS imd_quintile
FROM ranked r LEFT JOIN below b ON r.organisation_code = b.organisation_code
"""

LOCATE_AND_BAND_PRACTICES_SQL = BANDS_SQL

BAND_DISTRIBUTION_SQL = f"""
SELECT imd_quintile, count(*) AS practices FROM ({BANDS_SQL}) GROUP BY imd_quintile
"""

LATEST_EXTRACTS_SQL = """
SELECT resource_id, name, coalesce(nullif(url, ''), download_url) AS location FROM extract_resources
WHERE upper(format) = 'CSV' ORDER BY name DESC, resource_id LIMIT 3
"""

# Sensor files: usable files, header fields, first alias match per pollutant,
# then one reading per data line with a day-first date.
SENSOR_USABLE_SQL = """
WITH f AS (
    SELECT file_name, coalesce(body, '') AS body,
           list_filter(string_split_regex(coalesce(body, ''), '\\r?\\n'), lambda x: regexp_matches(x, '\\S')) AS lines
    FROM sensor_files
)
SELECT file_name, lines,
       list_transform(string_split(lines[5], ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS header
FROM f
WHERE length(regexp_replace(body, '^\\s+|\\s+$', '', 'g')) > 0
  AND NOT starts_with(lower(regexp_replace(body, '^\\s+|\\s+$', '', 'g')), '<!')
  AND len(lines) > 5 AND len(string_split(lines[5], ',')) >= 2
"""

READ_SENSOR_FILES_SQL = f"""
SELECT file_name, CAST(pos AS INTEGER) AS position, header[pos] AS column_name
FROM ({SENSOR_USABLE_SQL}) u, range(1, len(u.header) + 1) t(pos)
"""

NO2_MATCH = "(contains(lower(h), 'no2') OR contains(lower(h), 'nitrogen dioxide'))"
PM25_MATCH = (
    "(contains(lower(h), 'pm2.5') OR contains(lower(h), 'pm25') OR contains(lower(h), 'particulate matter < 2.5') "
    "OR contains(lower(h), 'pm2.5 particulate'))"
)

SENSOR_POSITIONS_SQL = f"""
SELECT u.*,
  (SELECT min(pos) FROM (SELECT pos, u.header[pos] AS h FROM range(2, len(u.header) + 1) t(pos)) WHERE {NO2_MATCH}) AS pos_no2,
  (SELECT min(pos) FROM (SELECT pos, u.header[pos] AS h FROM range(2, len(u.header) + 1) t(pos)) WHERE {PM25_MATCH}) AS pos_pm25
FROM ({SENSOR_USABLE_SQL}) u
"""

RESOLVE_POLLUTANT_COLUMNS_SQL = f"""
SELECT file_name, 'NO2' AS pollutant, CAST(pos_no2 AS INTEGER) AS position, header[pos_no2] AS column_name
FROM ({SENSOR_POSITIONS_SQL}) WHERE pos_no2 IS NOT NULL
UNION ALL
SELECT file_name, 'PM25', CAST(pos_pm25 AS INTEGER), header[pos_pm25]
FROM ({SENSOR_POSITIONS_SQL}) WHERE pos_pm25 IS NOT NULL
"""

DAY_FIRST = "'^\\s*(\\d{1,2})[-/](\\d{1,2})[-/](\\d{4})(?:[ T]\\d{1,2}:\\d{2}(?::\\d{2})?)?\\s*$'"

PARSE_SENSOR_READINGS_SQL = f"""
WITH lines AS (
    SELECT p.file_name, p.pos_no2, p.pos_pm25, string_split(line, ',') AS fields
    FROM ({SENSOR_POSITIONS_SQL}) p, unnest(p.lines[6:]) t(line)
),
parsed AS (
    SELECT file_name,
           CAST(try_strptime(regexp_extract(fields[1], {DAY_FIRST}, 3) || '-' ||
                             lpad(regexp_extract(fields[1], {DAY_FIRST}, 2), 2, '0') || '-' ||
                             lpad(regexp_extract(fields[1], {DAY_FIRST}, 1), 2, '0'), '%Y-%m-%d') AS DATE) AS reading_date,
           TRY_CAST(trim(fields[pos_no2]) AS DOUBLE) AS no2,
           TRY_CAST(trim(fields[pos_pm25]) AS DOUBLE) AS pm25
    FROM lines
)
SELECT file_name, split_part(file_name, '_', 1) AS station, reading_date,
       CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
       CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25
FROM parsed WHERE reading_date IS NOT NULL
"""

MEASURED_MEANS_SQL = f"""
SELECT station, pollutant, year, month, round(avg(value), 2) AS mean_concentration, false AS is_synthetic
FROM (
    SELECT station, year, month, 'NO2' AS pollutant, no2 AS value FROM ({PARSE_SENSOR_READINGS_SQL})
    UNION ALL
    SELECT station, year, month, 'PM25', pm25 FROM ({PARSE_SENSOR_READINGS_SQL})
) WHERE value IS NOT NULL
GROUP BY station, pollutant, year, month
"""

AIR_SQL = f"""
WITH m AS ({MEASURED_MEANS_SQL})
SELECT * FROM m
UNION ALL
SELECT station, pollutant, year, month, mean_concentration, true FROM exposure_fallback
WHERE NOT EXISTS (SELECT 1 FROM m)
"""

INGEST_AIR_QUALITY_SQL = AIR_SQL
EXPOSURE_WITH_FALLBACK_SQL = AIR_SQL

EXPOSURE_BY_MONTH_SQL = f"""
SELECT year, month,
       avg(CASE WHEN pollutant = 'NO2' THEN mean_concentration END) AS mean_no2,
       bool_or(CASE WHEN pollutant = 'NO2' THEN is_synthetic END) AS no2_synthetic,
       avg(CASE WHEN pollutant = 'PM25' THEN mean_concentration END) AS mean_pm25,
       bool_or(CASE WHEN pollutant = 'PM25' THEN is_synthetic END) AS pm25_synthetic
FROM ({AIR_SQL}) GROUP BY year, month
"""

ATLAS_SQL = f"""
SELECT r.year, r.month, r.practice_code, r.practice_name, r.postcode, r.icb_name, r.icb_code,
       r.drug_category, r.items, r.nic, r.actual_cost, r.unique_substances, r.est_list_size,
       r.items_per_1000, b.lsoa21cd, b.imd19, b.imd_quintile,
       e.mean_no2, e.no2_synthetic, e.mean_pm25, e.pm25_synthetic
FROM ({RATED_SQL}) r
LEFT JOIN ({BANDS_SQL}) b ON r.practice_code = b.organisation_code
LEFT JOIN ({EXPOSURE_BY_MONTH_SQL}) e ON r.year = e.year AND r.month = e.month
"""

BUILD_ATLAS_MONTHLY_SQL = ATLAS_SQL
READ_SERVING_TABLE_SQL = ATLAS_SQL

MATCH_REPORT_SQL = f"""
WITH a AS ({ATLAS_SQL})
SELECT 'lsoa21cd' AS column_name, count(*) AS total_rows, count(lsoa21cd) AS matched_rows, count(*) - count(lsoa21cd) AS unmatched_rows FROM a
UNION ALL SELECT 'imd19', count(*), count(imd19), count(*) - count(imd19) FROM a
UNION ALL SELECT 'mean_no2', count(*), count(mean_no2), count(*) - count(mean_no2) FROM a
UNION ALL SELECT 'mean_pm25', count(*), count(mean_pm25), count(*) - count(mean_pm25) FROM a
"""

COVERAGE_COUNTS_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT practice_code) AS practices, count(DISTINCT lsoa21cd) AS areas,
       count(DISTINCT month) AS month_numbers, count(DISTINCT (year, month)) AS year_months,
       count(imd19) AS real_rows, count(DISTINCT CASE WHEN imd19 IS NOT NULL THEN practice_code END) AS real_practices
FROM ({ATLAS_SQL})
"""

BAND_PROFILE_SQL = f"""
SELECT imd_quintile, count(DISTINCT practice_code) AS practices,
       round(avg(round(items_per_1000 * 100)) / 10) / 10 AS avg_rate, round(min(items_per_1000), 1) AS min_rate,
       round(max(items_per_1000), 1) AS max_rate
FROM ({ATLAS_SQL}) WHERE drug_category = 'antidepressants' GROUP BY imd_quintile
"""

COHORT_SQL = f"SELECT * FROM ({ATLAS_SQL}) WHERE imd19 IS NOT NULL AND drug_category = 'antidepressants'"
ANALYSIS_COHORT_SQL = COHORT_SQL

ANALYSE_ATLAS_SQL = f"""
SELECT imd_quintile, drug_category, round(avg(round(items_per_1000 * 100))) / 100 AS avg_rate
FROM ({ATLAS_SQL}) WHERE imd19 IS NOT NULL GROUP BY imd_quintile, drug_category
"""

PRACTICE_MEANS_SQL = f"""
SELECT practice_code, avg(items_per_1000) AS rate, min(imd19) AS imd19, min(imd_quintile) AS imd_quintile
FROM ({COHORT_SQL}) GROUP BY practice_code HAVING avg(items_per_1000) IS NOT NULL
"""

MONTHLY_BAND_TREND_SQL = f"""
SELECT year, month, imd_quintile, count(DISTINCT practice_code) AS practices, round(avg(round(items_per_1000 * 100))) / 100 AS avg_rate
FROM ({COHORT_SQL}) GROUP BY year, month, imd_quintile
"""

SCATTER_POINTS_SQL = f"""
SELECT year, month, practice_code, practice_name, imd19, items_per_1000, 'Q' || imd_quintile AS band_label
FROM ({COHORT_SQL})
"""

DISPARITY_RATIO_SQL = f"""
SELECT round(q1 / 10) / 10 AS q1_mean, round(q5 / 10) / 10 AS q5_mean,
       round(CASE WHEN q5 = 0 THEN NULL ELSE q1 / q5 END, 2) AS ad_ratio
FROM (SELECT avg(CASE WHEN imd_quintile = 1 THEN round(items_per_1000 * 100) END) AS q1,
             avg(CASE WHEN imd_quintile = 5 THEN round(items_per_1000 * 100) END) AS q5 FROM ({COHORT_SQL}))
"""

CATEGORY_DISPARITY_RATIOS_SQL = f"""
SELECT drug_category, round(lo / 10) / 10 AS low_mean, round(hi / 10) / 10 AS high_mean,
       round(CASE WHEN hi = 0 THEN NULL ELSE lo / hi END, 2) AS ratio
FROM (SELECT drug_category, avg(CASE WHEN imd_quintile = 1 THEN round(items_per_1000 * 100) END) AS lo,
             avg(CASE WHEN imd_quintile = 5 THEN round(items_per_1000 * 100) END) AS hi
      FROM ({ATLAS_SQL}) WHERE imd19 IS NOT NULL GROUP BY drug_category)
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH g AS (
    SELECT practice_code, practice_name, avg(items_per_1000) AS rate, min(imd19) AS imd19, min(imd_quintile) AS imd_quintile
    FROM ({COHORT_SQL}) GROUP BY practice_code, practice_name HAVING avg(items_per_1000) IS NOT NULL
), s AS (SELECT avg(rate) AS mu, stddev_samp(rate) AS sd FROM g)
SELECT practice_code, practice_name, rate AS antidep_rate_per_1000,
       (rate - (SELECT mu FROM s)) / (SELECT sd FROM s) AS z_score, imd19, imd_quintile
FROM g WHERE (SELECT sd FROM s) > 0 AND (rate - (SELECT mu FROM s)) / (SELECT sd FROM s) > 2.0 ORDER BY z_score DESC
"""

EXCLUDE_OUTLIER_PRACTICES_SQL = f"""
WITH c AS ({COHORT_SQL}),
m AS (SELECT practice_code, avg(items_per_1000) AS rate FROM c GROUP BY practice_code),
s AS (SELECT avg(rate) AS mu, stddev_samp(rate) AS sd FROM m),
o AS (SELECT practice_code FROM m WHERE (SELECT sd FROM s) > 0 AND (rate - (SELECT mu FROM s)) / (SELECT sd FROM s) > 2.0)
SELECT c.* FROM c WHERE c.practice_code NOT IN (SELECT practice_code FROM o)
"""

AREA_METRIC_SQL = f"""
SELECT lsoa21cd, round(avg(round(items_per_1000 * 100))) / 100 AS value FROM ({ATLAS_SQL})
WHERE drug_category = 'antidepressants' AND lsoa21cd IS NOT NULL
GROUP BY lsoa21cd HAVING avg(items_per_1000) IS NOT NULL
"""

AREA_LAYER_SQL = f"""
SELECT b.lsoa21cd, b.lsoa21nm, coalesce(m.value, 0.0) AS value, m.value IS NOT NULL AS has_data
FROM area_boundaries b LEFT JOIN ({AREA_METRIC_SQL}) m ON b.lsoa21cd = m.lsoa21cd
"""

MAP_CLASSES_SQL = f"""
WITH m AS ({AREA_METRIC_SQL}), r AS (SELECT min(value) AS lo, max(value) AS hi FROM m)
SELECT lsoa21cd, value, CAST(CASE WHEN value IS NULL THEN NULL WHEN (SELECT hi FROM r) = (SELECT lo FROM r) THEN 1
       ELSE least(1 + floor((value - (SELECT lo FROM r)) / (((SELECT hi FROM r) - (SELECT lo FROM r)) / 6.0)), 6) END AS INTEGER) AS map_class
FROM m
"""

BAND_GRADIENT_SQL = f"""
SELECT imd_quintile, avg(avg_rate) AS avg_rate FROM ({ANALYSE_ATLAS_SQL})
WHERE drug_category = 'antidepressants' GROUP BY imd_quintile ORDER BY imd_quintile
"""

PRACTICE_TREND_SQL = f"""
SELECT year, month, drug_category, avg(items_per_1000) AS avg_rate FROM ({ATLAS_SQL})
WHERE practice_code = 'ZZ0001' GROUP BY year, month, drug_category ORDER BY year, month, drug_category
"""

OLS_TREND_BY_BAND_SQL = f"""
SELECT band_label, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(imd19) > 0 THEN regr_slope(items_per_1000, imd19) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(imd19) > 0 THEN regr_intercept(items_per_1000, imd19) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(imd19) > 0 AND var_pop(items_per_1000) > 0
            THEN power(corr(items_per_1000, imd19), 2) END AS r2
FROM ({SCATTER_POINTS_SQL}) WHERE items_per_1000 IS NOT NULL GROUP BY band_label
"""

TABLE_INVENTORY_SQL = f"""
SELECT 'prescriptions' AS table_name, count(*) AS row_count, 20 AS column_count, CAST(NULL AS BIGINT) AS synthetic_rows FROM prescriptions
UNION ALL SELECT 'prescribing_fact', count(*), 17, NULL FROM ({FACT_SQL})
UNION ALL SELECT 'imd_summary', count(*), 6, NULL FROM ({IMD_SUMMARY_SQL})
UNION ALL SELECT 'atlas_monthly', count(*), 21, NULL FROM ({ATLAS_SQL})
UNION ALL SELECT 'air_quality_monthly', count(*), 6, count(*) FILTER (WHERE is_synthetic) FROM ({AIR_SQL})
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every ``<QUERY>_SQL`` constant of this module."""
    return {k[: -len("_SQL")].lower(): v for k, v in globals().items() if k.endswith("_SQL") and k.isupper() and k[: -len("_SQL")].lower() in QUERIES_WITH_SQL}


QUERIES_WITH_SQL = frozenset(
    """classify_drug_category split_period build_prescribing_fact filter_region_rows normalized_postcodes
    monthly_rollup estimate_list_size practice_rates build_practice_register export_practices_csv
    practice_directory select_districts build_area_deprivation unmatched_crosswalk_areas median_context
    most_deprived_area restrict_boundaries_to_districts restrict_postcodes_to_practices unlocated_practices
    locate_and_band_practices band_distribution latest_extracts read_sensor_files resolve_pollutant_columns
    parse_sensor_readings ingest_air_quality exposure_with_fallback exposure_by_month build_atlas_monthly
    read_serving_table match_report coverage_counts band_profile analysis_cohort analyse_atlas practice_means
    monthly_band_trend scatter_points disparity_ratio category_disparity_ratios zscore_outliers
    exclude_outlier_practices area_metric area_layer map_classes band_gradient practice_trend ols_trend_by_band
    table_inventory""".split()
)

INGEST_PRESCRIBING_EXTRACTS_SQL = f"""
SELECT * FROM ({FILTER_REGION_ROWS_SQL}) WHERE extract_name IN (SELECT name FROM ({LATEST_EXTRACTS_SQL}))
"""

FEATURE_TABLE_SQL = f"""
SELECT year, month, practice_code, CAST(imd19 AS DOUBLE) AS imd19, CAST(imd_quintile AS DOUBLE) AS imd_quintile,
       mean_no2, mean_pm25, ln(1 + items_per_1000) AS label
FROM ({EXCLUDE_OUTLIER_PRACTICES_SQL})
WHERE items_per_1000 IS NOT NULL AND imd19 IS NOT NULL AND mean_no2 IS NOT NULL AND mean_pm25 IS NOT NULL
"""

QUERIES_WITH_SQL = QUERIES_WITH_SQL | {"ingest_prescribing_extracts", "feature_table"}

BUILD_PROXY_ATLAS_SQL = f"""
WITH s AS ({IMD_SUMMARY_SQL}),
ctx AS (SELECT CAST(median(imd19) AS DOUBLE) AS median_imd19, CAST(round_even(median(imd_quintile), 0) AS INTEGER) AS q FROM s),
worst AS (SELECT lsoa21cd FROM s WHERE imd19 IS NOT NULL ORDER BY imd19, lsoa21cd NULLS LAST LIMIT 1)
SELECT r.year, r.month, r.practice_code, r.practice_name, r.postcode, r.icb_name, r.icb_code,
       r.drug_category, r.items, r.nic, r.actual_cost, r.unique_substances, r.est_list_size,
       r.items_per_1000, (SELECT lsoa21cd FROM worst) AS lsoa21cd, (SELECT median_imd19 FROM ctx) AS median_imd19,
       (SELECT q FROM ctx) AS imd_quintile, e.mean_no2, e.no2_synthetic, e.mean_pm25, e.pm25_synthetic
FROM ({RATED_SQL}) r
LEFT JOIN ({EXPOSURE_BY_MONTH_SQL}) e ON r.year = e.year AND r.month = e.month
"""

# Spearman's rho: Pearson correlation of average ranks (ties share the mean rank).
SPEARMAN_CORRELATION_SQL = f"""
WITH p AS (
    SELECT practice_code, round(avg(mean_no2), 6) AS x, avg(items_per_1000) AS y
    FROM ({ATLAS_SQL}) WHERE imd19 IS NOT NULL AND drug_category = 'respiratory' GROUP BY practice_code
), q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (
    SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
    FROM q
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN round(covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)), 3) END AS r
FROM r
"""

QUERIES_WITH_SQL = QUERIES_WITH_SQL | {"build_proxy_atlas", "spearman_correlation"}

DISTRICT_PROFILE_SQL = f"""
SELECT d.ltla22cd, d.ltla22nm, count(DISTINCT a.practice_code) AS practices,
       count(DISTINCT CASE WHEN a.imd19 IS NOT NULL THEN a.practice_code END) AS ranked_practices,
       round(avg(round(a.items_per_1000 * 100))) / 100 AS avg_rate
FROM ({ATLAS_SQL}) a JOIN district_lookup d ON a.lsoa21cd = d.lsoa21cd
WHERE a.drug_category = 'antidepressants' GROUP BY d.ltla22cd, d.ltla22nm
"""

BAND_COST_PROFILE_SQL = f"""
SELECT imd_quintile, drug_category, CAST(sum(items) AS BIGINT) AS items, sum(actual_cost) AS actual_cost,
       round(sum(actual_cost) / sum(items), 2) AS cost_per_item
FROM ({ATLAS_SQL}) WHERE imd19 IS NOT NULL GROUP BY imd_quintile, drug_category
"""

QUERIES_WITH_SQL = QUERIES_WITH_SQL | {"district_profile", "band_cost_profile"}
