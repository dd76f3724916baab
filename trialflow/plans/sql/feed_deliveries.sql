-- The study change feed reduced to one row per delivery, in DuckDB SQL.
deliveries AS (
    SELECT record_id, any_value(received_at) AS received_at,
           any_value(protocolSection) AS ps, any_value(hasResults) AS has_results, count(*) AS deliveries
    FROM study_records GROUP BY record_id
),
dated AS (
    SELECT record_id, received_at, ps, has_results, deliveries,
           ps.identificationModule.nctId AS nct_id,
           {date_of_text('ps.statusModule.lastUpdatePostDateStruct.date')} AS version_date
    FROM deliveries
),
identified AS (
    SELECT * FROM dated WHERE length(nct_id) > 0
)
