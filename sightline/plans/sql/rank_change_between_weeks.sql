WITH deduped AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY geographical_location_oid NULLS LAST, item_name NULLS LAST, detected_at NULLS LAST,
             received_at NULLS LAST, confidence NULLS LAST) = 1
), counts AS (
  SELECT geographical_location_oid, item_name, count(*) AS item_count
  FROM deduped GROUP BY geographical_location_oid, item_name
), dim AS (
  SELECT geographical_location_oid, geographical_location, load_seq FROM locations
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY load_seq DESC) = 1
), ranked AS (
  SELECT geographical_location_oid, item_name, item_count,
         CAST(row_number() OVER (PARTITION BY geographical_location_oid
                                 ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank
  FROM counts
), labelled AS (
  SELECT r.*, d.geographical_location AS location_name, d.geographical_location_oid IS NOT NULL AS is_known,
         CASE WHEN d.geographical_location_oid IS NOT NULL THEN d.geographical_location
              ELSE 'Unknown(' || coalesce(CAST(r.geographical_location_oid AS VARCHAR), 'null') || ')'
         END AS location_label
  FROM ranked r LEFT JOIN dim d ON r.geographical_location_oid = d.geographical_location_oid
)
, week_a AS (
  SELECT * FROM (
    SELECT geographical_location_oid, item_name,
           CAST(row_number() OVER (PARTITION BY geographical_location_oid
                                   ORDER BY count(*) DESC, item_name NULLS LAST) AS INTEGER) AS rank_a
    FROM deduped
    WHERE detected_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND detected_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
    GROUP BY geographical_location_oid, item_name) WHERE rank_a <= 10
), week_b AS (
  SELECT * FROM (
    SELECT geographical_location_oid, item_name,
           CAST(row_number() OVER (PARTITION BY geographical_location_oid
                                   ORDER BY count(*) DESC, item_name NULLS LAST) AS INTEGER) AS rank_b
    FROM deduped
    WHERE detected_at >= TIMESTAMPTZ '2026-04-20 00:00:00+00' AND detected_at < TIMESTAMPTZ '2026-04-27 00:00:00+00'
    GROUP BY geographical_location_oid, item_name) WHERE rank_b <= 10
)
SELECT coalesce(a.geographical_location_oid, b.geographical_location_oid) AS geographical_location_oid,
       CASE WHEN a.rank_a IS NOT NULL THEN a.item_name ELSE b.item_name END AS item_name,
       a.rank_a, b.rank_b,
       CASE WHEN a.rank_a IS NOT NULL AND b.rank_b IS NOT NULL THEN 'stayed'
            WHEN b.rank_b IS NOT NULL THEN 'entered' ELSE 'left' END AS status
FROM week_a a FULL OUTER JOIN week_b b
  ON a.geographical_location_oid IS NOT DISTINCT FROM b.geographical_location_oid
 AND a.item_name IS NOT DISTINCT FROM b.item_name
