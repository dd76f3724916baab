"""Schemas of the raw study object and of the six registry tables."""

from __future__ import annotations

# The fields of a study object that the load reads, as a Spark DDL struct.  Unknown
# keys in the JSON are ignored by this schema but kept in the study's JSON text.
PROTOCOL_SECTION_DDL = (
    "struct<"
    "identificationModule: struct<nctId: string, briefTitle: string, officialTitle: string>, "
    "statusModule: struct<overallStatus: string, whyStopped: string, "
    "startDateStruct: struct<date: string>, completionDateStruct: struct<date: string>, "
    "primaryCompletionDateStruct: struct<date: string>, lastUpdatePostDateStruct: struct<date: string>>, "
    "designModule: struct<phases: array<string>, studyType: string, enrollmentInfo: struct<count: int>>, "
    "armsInterventionsModule: struct<interventions: array<struct<type: string, name: string>>>, "
    "sponsorCollaboratorsModule: struct<leadSponsor: struct<name: string, class: string>, "
    "collaborators: array<struct<name: string, class: string>>>, "
    "conditionsModule: struct<conditions: array<string>>, "
    "contactsLocationsModule: struct<locations: array<struct<facility: string, city: string, "
    "state: string, country: string, status: string>>>"
    ">"
)

TRIALS_DDL = (
    "nct_id string, brief_title string, official_title string, overall_status string, phase string, "
    "study_type string, enrollment_count int, start_date date, completion_date date, "
    "primary_completion_date date, why_stopped string, has_results boolean, "
    "primary_intervention_type string, primary_intervention_name string"
)
SPONSORS_DDL = "sponsor_id bigint, sponsor_name string, sponsor_class string"
CONDITIONS_DDL = "condition_id bigint, condition_name string"
LOCATIONS_DDL = (
    "location_id bigint, nct_id string, facility_name string, city string, state string, "
    "country string, status string"
)
TRIAL_SPONSORS_DDL = "nct_id string, sponsor_id bigint, lead_or_collaborator string"
TRIAL_CONDITIONS_DDL = "nct_id string, condition_id bigint"

# The six registry tables in load order, with their column types.
TABLE_DDL = {
    "trials": TRIALS_DDL,
    "sponsors": SPONSORS_DDL,
    "conditions": CONDITIONS_DDL,
    "locations": LOCATIONS_DDL,
    "trial_sponsors": TRIAL_SPONSORS_DDL,
    "trial_conditions": TRIAL_CONDITIONS_DDL,
}

TRIAL_COLUMNS = [c.strip().split(" ")[0] for c in TRIALS_DDL.split(",")]

QUARANTINE_DDL = "page_file string, study_pos int, nct_id string, reason string, study_json string"
AUDIT_DDL = "page_file string, loaded bigint, skipped bigint, running_loaded bigint"
