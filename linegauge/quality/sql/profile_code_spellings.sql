SELECT code, count(*) AS row_count, count(DISTINCT defect_id) AS spellings,
       first(defect_id ORDER BY uses DESC, defect_id) AS top_spelling,
       count(DISTINCT station_id) AS station_count,
       coalesce(code <> 'NONE' AND code NOT IN (SELECT upper(defect_id) FROM defects), false) AS is_orphan
FROM (SELECT *, upper(defect_id) AS code, count(*) OVER (PARTITION BY defect_id) AS uses FROM inspection_logs)
GROUP BY code
