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
SELECT geographical_location_oid, geographical_location, load_seq FROM dim
