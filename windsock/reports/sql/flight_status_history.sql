WITH marked AS (
    SELECT *, row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
              AS opens
    FROM valid_sightings
    WHERE dedup_key IS NOT NULL
    WINDOW in_order AS (PARTITION BY dedup_key ORDER BY msg_offset)
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY dedup_key ORDER BY msg_offset))::INTEGER
              AS version_no
    FROM marked
), versions AS (
    SELECT dedup_key, version_no, status, min(msg_offset) AS first_offset,
           arg_min(fetched_at, msg_offset) AS first_fetched_at, count(*) AS sightings
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(first_offset) OVER (PARTITION BY dedup_key ORDER BY version_no) AS next_offset,
       next_offset IS NULL AS is_current
FROM versions
