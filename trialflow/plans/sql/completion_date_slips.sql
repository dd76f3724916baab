SELECT nct_id, first(completion ORDER BY n) AS first_date, last(completion ORDER BY n) AS latest_date,
       count(*) FILTER (completion <> before) AS changes,
       CAST(last(completion ORDER BY n) - first(completion ORDER BY n) AS INTEGER) AS days_moved
FROM (
    SELECT nct_id, completion, row_number() OVER w AS n, lag(completion) OVER w AS before
    FROM (SELECT *, {date_of_text('ps.statusModule.completionDateStruct.date')} AS completion FROM identified)
    WHERE completion IS NOT NULL
    WINDOW w AS (PARTITION BY nct_id ORDER BY version_date NULLS FIRST, received_at, record_id)
)
GROUP BY nct_id
