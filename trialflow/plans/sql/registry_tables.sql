-- The registry load restated in DuckDB SQL over the raw registry_pages table:
-- page elements, validation, and the six normalised tables.  Each CTE is named
-- for what it holds; report queries select from them.
elements AS (
    SELECT page_file, CAST(o - 1 AS INTEGER) AS study_pos, e AS s
    FROM registry_pages, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) WITH ORDINALITY AS u(e, o)
),
typed AS (
    SELECT
        page_file, study_pos, s,
        json_type(s) = 'OBJECT' AS is_object,
        CASE WHEN json_type(s, '$.protocolSection.identificationModule.nctId') = 'VARCHAR'
             THEN json_extract_string(s, '$.protocolSection.identificationModule.nctId') END AS nct_id,
        json_extract(s, '$.protocolSection') AS ps
    FROM elements
),
checks AS (
    SELECT *,
        (
            coalesce(json_type(s, '$.protocolSection') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.identificationModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.startDateStruct') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.completionDateStruct') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.primaryCompletionDateStruct') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.designModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.designModule.enrollmentInfo') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.armsInterventionsModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.sponsorCollaboratorsModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.sponsorCollaboratorsModule.leadSponsor') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.conditionsModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.contactsLocationsModule') IN ('OBJECT', 'NULL'), true)
            AND coalesce(json_type(ps, '$.identificationModule.briefTitle') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.identificationModule.officialTitle') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.overallStatus') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.whyStopped') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.startDateStruct.date') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.completionDateStruct.date') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.statusModule.primaryCompletionDateStruct.date') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.designModule.studyType') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.sponsorCollaboratorsModule.leadSponsor.name') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(ps, '$.sponsorCollaboratorsModule.leadSponsor.class') IN ('VARCHAR', 'NULL'), true)
            AND coalesce(json_type(s, '$.hasResults') IN ('BOOLEAN', 'NULL'), true)
            AND CASE json_type(ps, '$.designModule.enrollmentInfo.count')
                    WHEN 'NULL' THEN true
                    WHEN 'BIGINT' THEN CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS HUGEINT)
                        BETWEEN -2147483648 AND 2147483647
                    WHEN 'UBIGINT' THEN CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS HUGEINT)
                        BETWEEN -2147483648 AND 2147483647
                    WHEN 'DOUBLE' THEN
                        CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS DOUBLE)
                            = floor(CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS DOUBLE))
                        AND CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS DOUBLE)
                            BETWEEN -2147483648 AND 2147483647
                    WHEN NULL THEN true
                    ELSE coalesce(json_type(ps, '$.designModule.enrollmentInfo.count') IS NULL, false)
                END
            AND coalesce(json_type(ps, '$.designModule.phases') IN ('ARRAY', 'NULL'), true)
            AND coalesce(len(list_filter(CAST(json_extract(ps, '$.designModule.phases[*]') AS JSON[]),
                lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0, true)
            AND coalesce(json_type(ps, '$.conditionsModule.conditions') IN ('ARRAY', 'NULL'), true)
            AND coalesce(len(list_filter(CAST(json_extract(ps, '$.conditionsModule.conditions[*]') AS JSON[]),
                lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0, true)
            AND coalesce(json_type(ps, '$.armsInterventionsModule.interventions') IN ('ARRAY', 'NULL'), true)
            AND coalesce(len(list_filter(CAST(json_extract(ps, '$.armsInterventionsModule.interventions[*]') AS JSON[]),
                lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')
                     OR coalesce(json_type(x, '$.type') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.name') NOT IN ('VARCHAR', 'NULL'), false))) = 0, true)
            AND coalesce(json_type(ps, '$.sponsorCollaboratorsModule.collaborators') IN ('ARRAY', 'NULL'), true)
            AND coalesce(len(list_filter(CAST(json_extract(ps, '$.sponsorCollaboratorsModule.collaborators[*]') AS JSON[]),
                lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')
                     OR coalesce(json_type(x, '$.name') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.class') NOT IN ('VARCHAR', 'NULL'), false))) = 0, true)
            AND coalesce(json_type(ps, '$.contactsLocationsModule.locations') IN ('ARRAY', 'NULL'), true)
            AND coalesce(len(list_filter(CAST(json_extract(ps, '$.contactsLocationsModule.locations[*]') AS JSON[]),
                lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')
                     OR coalesce(json_type(x, '$.facility') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.city') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.state') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.country') NOT IN ('VARCHAR', 'NULL'), false)
                     OR coalesce(json_type(x, '$.status') NOT IN ('VARCHAR', 'NULL'), false))) = 0, true)
        ) AS types_ok
    FROM typed
),
phase_lists AS (
    SELECT *, CAST(json_extract_string(ps, '$.designModule.phases[*]') AS VARCHAR[]) AS phases
    FROM checks
),
reduced AS (
    SELECT *,
        CASE WHEN list_contains(phases, 'PHASE4') THEN 'PHASE4'
             WHEN list_contains(phases, 'PHASE3') THEN 'PHASE3'
             WHEN list_contains(phases, 'PHASE2') THEN 'PHASE2'
             WHEN list_contains(phases, 'PHASE1') THEN 'PHASE1'
             WHEN list_contains(phases, 'EARLY_PHASE1') THEN 'EARLY_PHASE1'
             WHEN list_contains(phases, 'NA') THEN 'NA'
             ELSE phases[1] END AS phase
    FROM phase_lists
),
mention_names AS (
    SELECT page_file, study_pos, 0 AS mention_pos,
           json_extract_string(ps, '$.sponsorCollaboratorsModule.leadSponsor.name') AS raw_name,
           json_extract_string(ps, '$.sponsorCollaboratorsModule.leadSponsor.class') AS sponsor_class,
           'LEAD' AS role
    FROM checks WHERE is_object AND types_ok
    UNION ALL
    SELECT page_file, study_pos, CAST(o AS INTEGER) AS mention_pos,
           json_extract_string(c, '$.name'), json_extract_string(c, '$.class'), 'COLLABORATOR'
    FROM checks, unnest(CAST(json_extract(ps, '$.sponsorCollaboratorsModule.collaborators[*]') AS JSON[]))
         WITH ORDINALITY AS u(c, o)
    WHERE is_object AND types_ok
),
cleaned_mentions AS (
    SELECT *,
        regexp_replace(
            regexp_replace(
                regexp_replace(raw_name,
                    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''),
                '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''),
            '[.,;]+$', '') AS sponsor_name
    FROM mention_names
    WHERE raw_name IS NOT NULL AND raw_name <> ''
),
site_rows AS (
    SELECT page_file, study_pos, CAST(o - 1 AS INTEGER) AS site_pos,
           json_extract_string(l, '$.facility') AS facility_name,
           json_extract_string(l, '$.city') AS city,
           json_extract_string(l, '$.state') AS state,
           json_extract_string(l, '$.country') AS country,
           json_extract_string(l, '$.status') AS status
    FROM checks, unnest(CAST(json_extract(ps, '$.contactsLocationsModule.locations[*]') AS JSON[]))
         WITH ORDINALITY AS u(l, o)
    WHERE is_object AND types_ok
),
condition_rows AS (
    SELECT page_file, study_pos, CAST(o - 1 AS INTEGER) AS cond_pos,
           json_extract_string(c, '$') AS condition_name
    FROM checks, unnest(CAST(json_extract(ps, '$.conditionsModule.conditions[*]') AS JSON[]))
         WITH ORDINALITY AS u(c, o)
    WHERE is_object AND types_ok
),
too_long AS (
    SELECT page_file, study_pos FROM reduced
    WHERE is_object AND types_ok AND (
        length(nct_id) > 20
        OR length(json_extract_string(ps, '$.statusModule.overallStatus')) > 50
        OR length(json_extract_string(ps, '$.designModule.studyType')) > 50
        OR length(phase) > 50
        OR length(json_extract_string(ps, '$.armsInterventionsModule.interventions[0].type')) > 50)
    UNION
    SELECT page_file, study_pos FROM cleaned_mentions
    WHERE length(sponsor_name) > 0 AND (length(sponsor_name) > 500 OR length(sponsor_class) > 50)
    UNION
    SELECT page_file, study_pos FROM condition_rows WHERE length(condition_name) > 500
    UNION
    SELECT page_file, study_pos FROM site_rows
    WHERE length(city) > 200 OR length(state) > 200 OR length(country) > 100 OR length(status) > 50
),
validated AS (
    SELECT r.page_file, r.study_pos, r.nct_id, r.s, r.ps, r.phase,
        CASE WHEN NOT coalesce(r.is_object, false) THEN 'not_object'
             WHEN r.nct_id IS NULL OR length(r.nct_id) < 1 THEN 'missing_id'
             WHEN NOT r.types_ok THEN 'bad_type'
             WHEN t.page_file IS NOT NULL THEN 'too_long' END AS reason
    FROM reduced r LEFT JOIN too_long t USING (page_file, study_pos)
),
valid AS (
    SELECT * FROM validated WHERE reason IS NULL
),
flat_trials AS (
    SELECT page_file, study_pos, nct_id,
        json_extract_string(ps, '$.identificationModule.briefTitle') AS brief_title,
        json_extract_string(ps, '$.identificationModule.officialTitle') AS official_title,
        json_extract_string(ps, '$.statusModule.overallStatus') AS overall_status,
        phase,
        json_extract_string(ps, '$.designModule.studyType') AS study_type,
        CAST(CAST(json_extract_string(ps, '$.designModule.enrollmentInfo.count') AS DOUBLE) AS INTEGER) AS enrollment_count,
        {date_of('$.statusModule.startDateStruct.date')} AS start_date,
        {date_of('$.statusModule.completionDateStruct.date')} AS completion_date,
        {date_of('$.statusModule.primaryCompletionDateStruct.date')} AS primary_completion_date,
        json_extract_string(ps, '$.statusModule.whyStopped') AS why_stopped,
        CASE WHEN json_type(s, '$.hasResults') IS NULL THEN false
             WHEN json_type(s, '$.hasResults') = 'NULL' THEN NULL
             ELSE CAST(json_extract_string(s, '$.hasResults') AS BOOLEAN) END AS has_results,
        json_extract_string(ps, '$.armsInterventionsModule.interventions[0].type') AS primary_intervention_type,
        json_extract_string(ps, '$.armsInterventionsModule.interventions[0].name') AS primary_intervention_name
    FROM valid
),
trials AS (
    SELECT * EXCLUDE (page_file, study_pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY page_file, study_pos) AS rn FROM flat_trials
    ) WHERE rn = 1
),
valid_mentions AS (
    SELECT m.*, v.nct_id FROM cleaned_mentions m JOIN valid v USING (page_file, study_pos)
),
named_mentions AS (
    SELECT * FROM valid_mentions WHERE length(sponsor_name) > 0
),
sponsor_firsts AS (
    SELECT sponsor_name, sponsor_class, page_file, study_pos, mention_pos FROM (
        SELECT *, row_number() OVER (PARTITION BY sponsor_name ORDER BY page_file, study_pos, mention_pos) AS rn
        FROM named_mentions
    ) WHERE rn = 1
),
sponsors AS (
    SELECT CAST(row_number() OVER (ORDER BY page_file, study_pos, mention_pos) AS BIGINT) AS sponsor_id,
           sponsor_name, sponsor_class
    FROM sponsor_firsts
),
valid_conditions AS (
    SELECT c.*, v.nct_id FROM condition_rows c JOIN valid v USING (page_file, study_pos)
),
named_conditions AS (
    SELECT * FROM valid_conditions WHERE condition_name IS NOT NULL AND condition_name <> ''
),
conditions AS (
    SELECT CAST(row_number() OVER (ORDER BY page_file, study_pos, cond_pos) AS BIGINT) AS condition_id, condition_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY condition_name ORDER BY page_file, study_pos, cond_pos) AS rn
        FROM named_conditions
    ) WHERE rn = 1
),
trial_sponsors AS (
    SELECT DISTINCT m.nct_id, s.sponsor_id, m.role AS lead_or_collaborator
    FROM named_mentions m JOIN sponsors s USING (sponsor_name)
),
trial_conditions AS (
    SELECT DISTINCT c.nct_id, d.condition_id
    FROM named_conditions c JOIN conditions d USING (condition_name)
),
valid_sites AS (
    SELECT r.*, v.nct_id FROM site_rows r JOIN valid v USING (page_file, study_pos)
),
locations AS (
    SELECT CAST(row_number() OVER (ORDER BY page_file, study_pos, site_pos) AS BIGINT) AS location_id,
           nct_id, facility_name, city, state, country, status
    FROM valid_sites
)
