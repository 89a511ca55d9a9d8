"""Reference SQL (DuckDB dialect) of the queries in :mod:`rxatlas.plans.studies`.

Like :mod:`rxatlas.plans.reference_sql`, whose statements these build on, it
serves the tests as an independent statement of what each query returns.
"""

from __future__ import annotations

from rxatlas.plans.reference_sql import (
    AIR_SQL,
    ATLAS_SQL,
    BANDS_SQL,
    ESTIMATE_LIST_SIZE_SQL,
    FACT_SQL,
    IMD_LSOA_SQL,
    INGEST_PRESCRIBING_EXTRACTS_SQL,
    POSTCODE_KEY,
    PRACTICE_RATES_SQL,
    REGISTER_SQL,
)

# The landed rows stand in for the prescriptions table.
REFRESHED_ATLAS_SQL = f"""
WITH prescriptions AS ({INGEST_PRESCRIBING_EXTRACTS_SQL.replace("FROM prescriptions", "FROM main.prescriptions")})
{ATLAS_SQL}
"""

REGISTERED_ATLAS_SQL = f"""
WITH a AS (SELECT *, year * 12 + month AS p FROM ({ATLAS_SQL})),
l AS (SELECT practice_code, year * 12 + month AS p, patients FROM list_sizes),
sized AS (
    SELECT a.*, coalesce(CAST(l.patients AS DOUBLE), a.est_list_size) AS list_size,
           CASE WHEN l.p IS NULL THEN 'estimate' WHEN l.p = a.p THEN 'month' ELSE 'earlier' END AS size_source
    FROM a ASOF LEFT JOIN l ON a.practice_code = l.practice_code AND a.p >= l.p
)
SELECT year, month, practice_code, practice_name, postcode, icb_name, icb_code, drug_category, items, nic, actual_cost,
       unique_substances, list_size, size_source,
       round(CASE WHEN list_size = 0 THEN NULL ELSE items / list_size * 1000 END, 2) AS items_per_1000,
       lsoa21cd, imd19, imd_quintile, mean_no2, no2_synthetic, mean_pm25, pm25_synthetic
FROM sized
"""

AREA_POINTS_SQL = """
SELECT lsoa21cd, list_avg(list_transform(corners, lambda c: c[1])) AS lon, list_avg(list_transform(corners, lambda c: c[2])) AS lat
FROM (SELECT lsoa21cd, CASE WHEN ring[1] = ring[-1] THEN ring[:-2] ELSE ring END AS corners
      FROM (SELECT lsoa21cd, CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE[][]) AS ring FROM area_boundaries))
"""

NEAREST_STATION_EXPOSURE_SQL = f"""
WITH placed AS (
    SELECT b.organisation_code, p.lon, p.lat FROM ({BANDS_SQL}) b JOIN ({AREA_POINTS_SQL}) p ON b.lsoa21cd = p.lsoa21cd
), measured AS (
    SELECT a.pollutant, a.year, a.month, a.station, a.mean_concentration, s.longitude, s.latitude
    FROM ({AIR_SQL}) a JOIN station_sites s ON a.station = s.station
), pairs AS (
    SELECT p.organisation_code, m.pollutant, m.year, m.month, m.station, m.mean_concentration,
           2 * 6371.0 * asin(sqrt(power(sin(radians(m.latitude - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(m.latitude)) * power(sin(radians(m.longitude - p.lon) / 2), 2))) AS distance_km
    FROM placed p, measured m
)
SELECT organisation_code, pollutant, year, month, station, distance_km, mean_concentration FROM pairs
QUALIFY row_number() OVER (PARTITION BY organisation_code, pollutant, year, month ORDER BY distance_km, station) = 1
"""

LINKAGE_GAPS_SQL = f"""
WITH p AS (
    SELECT b.lsoa21cd, b.imd19, {POSTCODE_KEY.replace('postcode', 'r.postcode')} AS postcode_key, i.items
    FROM ({BANDS_SQL}) b JOIN ({REGISTER_SQL}) r USING (organisation_code)
    JOIN (SELECT practice_code, sum(items) AS items FROM prescriptions GROUP BY practice_code) i ON i.practice_code = b.organisation_code
), losses AS (
    SELECT 'postcode_without_area' AS gap, postcode_key AS missing_key, items FROM p WHERE lsoa21cd IS NULL
    UNION ALL SELECT 'area_without_rank', lsoa21cd, items FROM p WHERE lsoa21cd IS NOT NULL AND imd19 IS NULL
    UNION ALL SELECT 'area_without_boundary', lsoa21cd, items FROM p
              WHERE lsoa21cd IS NOT NULL AND lsoa21cd NOT IN (SELECT lsoa21cd FROM area_boundaries)
)
SELECT gap, missing_key, count(*) AS practices, CAST(sum(items) AS BIGINT) AS items FROM losses GROUP BY gap, missing_key
UNION ALL
SELECT DISTINCT 'area_without_2021_code', lsoa11cd, 0, 0 FROM ({IMD_LSOA_SQL}) WHERE lsoa21cd IS NULL
"""

DISPARITY_DRIVERS_SQL = f"""
WITH f AS (
    SELECT f.*, b.imd_quintile AS band, e.est_list_size FROM ({FACT_SQL}) f
    JOIN ({BANDS_SQL}) b ON f.practice_code = b.organisation_code JOIN ({ESTIMATE_LIST_SIZE_SQL}) e ON f.practice_code = e.practice_code
    WHERE b.imd19 IS NOT NULL AND b.imd_quintile IN (1, 5)
), months AS (
    SELECT sum(est_list_size) FILTER (WHERE band = 1) AS m1, sum(est_list_size) FILTER (WHERE band = 5) AS m5
    FROM (SELECT DISTINCT band, practice_code, year, month, est_list_size FROM f)
), g AS (
    SELECT drug_category, bnf_chemical_substance_code,
           CAST(coalesce(sum(items) FILTER (WHERE band = 1), 0) AS BIGINT) AS items_band1,
           CAST(coalesce(sum(items) FILTER (WHERE band = 5), 0) AS BIGINT) AS items_band5
    FROM f GROUP BY drug_category, bnf_chemical_substance_code
)
SELECT g.*, items_band1 / nullif(m1, 0) * 1000 AS rate_band1, items_band5 / nullif(m5, 0) * 1000 AS rate_band5,
       items_band1 / nullif(m1, 0) * 1000 - items_band5 / nullif(m5, 0) * 1000 AS gap
FROM g, months
"""

BAND_CHANGES_SQL = f"""
WITH r AS (SELECT b.*, d.imd25 FROM ({BANDS_SQL}) b LEFT JOIN deprivation_2021 d ON b.lsoa21cd = d.lsoa21cd),
n AS (SELECT count(imd25) AS n FROM r),
second AS (
    SELECT organisation_code, (SELECT count(*) FROM r o WHERE o.imd25 < r.imd25) AS below FROM r WHERE imd25 IS NOT NULL
), pairs AS (
    SELECT r.imd_quintile AS first_band,
           1 + (below > (n - 1) // 5)::INT + (below > 2 * (n - 1) // 5)::INT + (below > 3 * (n - 1) // 5)::INT
             + (below > 4 * (n - 1) // 5)::INT AS second_band
    FROM r JOIN second USING (organisation_code), n WHERE r.imd19 IS NOT NULL
)
SELECT first_band, second_band, count(*) AS practices, count(*) / sum(count(*)) OVER (PARTITION BY first_band) AS share
FROM pairs GROUP BY first_band, second_band
"""

AUDIT_EXTRACTS_SQL = """
WITH p AS (
    SELECT *, CASE WHEN regexp_full_match(replace(year_month, '-', ''), '[0-9]{4}(0[1-9]|1[0-2])') THEN replace(year_month, '-', '') END AS period,
           CASE WHEN regexp_full_match(replace(right(extract_name, 6), '-', ''), '[0-9]{4}(0[1-9]|1[0-2])') THEN right(extract_name, 6) END AS own
    FROM prescriptions
), e AS (
    SELECT extract_name, count(*) AS n_rows, count(*) - count(period) AS unreadable_rows,
           CASE WHEN any_value(own) IS NOT NULL THEN count(*) FILTER (period < own) END AS late_rows,
           count(DISTINCT practice_code) AS practices, CAST(sum(items) AS BIGINT) AS items, lag(extract_name) OVER (ORDER BY extract_name) AS before
    FROM p GROUP BY extract_name
), once AS (SELECT extract_name, count(*) AS n FROM (SELECT DISTINCT * FROM prescriptions) GROUP BY extract_name)
SELECT e.extract_name, e.n_rows, e.unreadable_rows, e.late_rows, e.n_rows - once.n AS repeated_rows, e.practices,
       CASE WHEN e.before IS NOT NULL THEN (
           SELECT count(*) FROM (SELECT practice_code FROM prescriptions WHERE extract_name = e.before AND practice_code IS NOT NULL
                                 EXCEPT SELECT practice_code FROM prescriptions WHERE extract_name = e.extract_name)) END AS missing_practices,
       e.items, e.items / nullif(b.items, 0) - 1 AS items_change
FROM e JOIN once USING (extract_name) LEFT JOIN e b ON b.extract_name = e.before
"""

HOTSPOTS_SQL = f"""
WITH v AS (
    SELECT r.drug_category, b.lsoa21cd, round(avg(round(r.items_per_1000 * 100))) / 100 AS value
    FROM ({PRACTICE_RATES_SQL}) r JOIN ({BANDS_SQL}) b ON r.practice_code = b.organisation_code
    WHERE r.items_per_1000 IS NOT NULL AND b.lsoa21cd IS NOT NULL GROUP BY ALL
), p AS (SELECT v.*, a.lon, a.lat FROM v JOIN (SELECT DISTINCT * FROM ({AREA_POINTS_SQL})) a USING (lsoa21cd)),
t AS (SELECT drug_category, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s, min(value) = max(value) AS flat FROM p GROUP BY drug_category),
k AS (
    SELECT a.drug_category, a.lsoa21cd, a.value, count(*) AS neighbours, avg(b.value) AS neighbour_mean
    FROM p a JOIN p b ON a.drug_category = b.drug_category
        AND 2 * 6371.0 * asin(sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2))) <= 20
    GROUP BY ALL
), z AS (
    SELECT k.*, CASE WHEN neighbours < n AND NOT flat
                     THEN (neighbour_mean - m) * neighbours / (s * sqrt(neighbours * (n - neighbours) / (n - 1))) END AS z_score
    FROM k JOIN t USING (drug_category)
)
SELECT *, coalesce(z_score > 2, false) AS hot_spot FROM z
"""

# All figures but the p-value, which SQL has no function for.
REGION_COMPARISON_SQL = f"""
WITH p AS (SELECT organisation_code AS practice_code, icb_code, b.imd19 FROM ({REGISTER_SQL}) r JOIN ({BANDS_SQL}) b USING (organisation_code)),
edges AS (
    SELECT icb_code, len(list_distinct(quantile_cont(imd19, [0.2, 0.4, 0.6, 0.8]))) = 4 AS apart, count(*) AS n
    FROM p WHERE imd19 IS NOT NULL GROUP BY icb_code
), placed AS (SELECT *, rank() OVER (PARTITION BY icb_code ORDER BY imd19) - 1 AS below FROM p WHERE imd19 IS NOT NULL),
banded AS (
    SELECT practice_code, CASE WHEN apart THEN 1 + (below > (n - 1) // 5)::INT + (below > 2 * (n - 1) // 5)::INT
                                    + (below > 3 * (n - 1) // 5)::INT + (below > 4 * (n - 1) // 5)::INT END AS band
    FROM placed JOIN edges ON placed.icb_code IS NOT DISTINCT FROM edges.icb_code
), m AS (
    SELECT p.*, band, drug_category, round(items_per_1000 * 100) AS rate
    FROM ({PRACTICE_RATES_SQL}) r JOIN p USING (practice_code) LEFT JOIN banded USING (practice_code)
), means AS (
    SELECT icb_code, drug_category, avg(rate) FILTER (band = 1) AS lo, avg(rate) FILTER (band = 5) AS hi FROM m GROUP BY ALL
), points AS (
    SELECT icb_code, drug_category, practice_code, imd19, avg(rate) AS rate FROM m WHERE imd19 IS NOT NULL GROUP BY ALL HAVING avg(rate) IS NOT NULL
), ranks AS (
    SELECT *, rank() OVER (PARTITION BY icb_code, drug_category ORDER BY imd19) + count(*) OVER (PARTITION BY icb_code, drug_category, imd19) / 2 AS rx,
           rank() OVER (PARTITION BY icb_code, drug_category ORDER BY rate) + count(*) OVER (PARTITION BY icb_code, drug_category, rate) / 2 AS ry,
           avg(rate) OVER g + 2 * stddev_samp(rate) OVER g AS high
    FROM points WINDOW g AS (PARTITION BY icb_code, drug_category)
), tests AS (
    SELECT icb_code, drug_category, count(*) AS n,
           CASE WHEN count(*) > 2 AND min(rx) < max(rx) AND min(ry) < max(ry) THEN round(corr(rx, ry), 3) END AS r,
           count(*) FILTER (rate > high) AS outliers
    FROM ranks GROUP BY icb_code, drug_category
)
SELECT means.icb_code, means.drug_category, round(lo / 10) / 10 AS low_mean, round(hi / 10) / 10 AS high_mean,
       round(lo / nullif(hi, 0), 2) AS ratio, coalesce(n, 0) AS n, r, coalesce(outliers, 0) AS outliers
FROM means LEFT JOIN tests ON means.icb_code IS NOT DISTINCT FROM tests.icb_code AND means.drug_category = tests.drug_category
"""
