SELECT nct_id,
       ps.identificationModule.briefTitle AS brief_title,
       ps.identificationModule.officialTitle AS official_title,
       ps.statusModule.overallStatus AS overall_status,
       CASE WHEN list_contains(ps.designModule.phases, 'PHASE4') THEN 'PHASE4'
            WHEN list_contains(ps.designModule.phases, 'PHASE3') THEN 'PHASE3'
            WHEN list_contains(ps.designModule.phases, 'PHASE2') THEN 'PHASE2'
            WHEN list_contains(ps.designModule.phases, 'PHASE1') THEN 'PHASE1'
            WHEN list_contains(ps.designModule.phases, 'EARLY_PHASE1') THEN 'EARLY_PHASE1'
            WHEN list_contains(ps.designModule.phases, 'NA') THEN 'NA'
            ELSE ps.designModule.phases[1] END AS phase,
       ps.designModule.studyType AS study_type,
       ps.designModule.enrollmentInfo.count AS enrollment_count,
       {date_of_text('ps.statusModule.startDateStruct.date')} AS start_date,
       {date_of_text('ps.statusModule.completionDateStruct.date')} AS completion_date,
       {date_of_text('ps.statusModule.primaryCompletionDateStruct.date')} AS primary_completion_date,
       ps.statusModule.whyStopped AS why_stopped,
       has_results,
       ps.armsInterventionsModule.interventions[1].type AS primary_intervention_type,
       ps.armsInterventionsModule.interventions[1].name AS primary_intervention_name,
       version_date, record_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY nct_id
                                 ORDER BY version_date DESC NULLS LAST, received_at DESC, record_id DESC) AS rn
    FROM identified
) WHERE rn = 1
