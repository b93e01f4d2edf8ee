"""Table descriptions shown as comments in the catalog."""

from fnmatch import fnmatch

# Keys are glob patterns for table names. The first match is used.
DESCRIPTIONS = {
    "ext_beneficiary_2008": "The enrolment snapshot of 2008 as delivered.",
    "ext_beneficiary_2009": "The enrolment snapshot of 2009 as delivered.",
    "ext_beneficiary_2010": "The enrolment snapshot of 2010 as delivered.",
    "ext_inpatient_2008_2010": "Hospital claims as delivered.",
    "ext_carrier_2008_2010_a": "The first batch of physician claims as delivered.",
    "ext_carrier_2008_2010_b": "The second batch of physician claims as delivered.",
    "ext_*_fields": "The records of a source's CSV files, as text by position.",
    "icd9_codes": "Diagnosis codes and their descriptions.",
    "registered_files": "The CSV files behind the raw tables, with their layout and any fault.",
    "held_back_samples": "The samples that still lack a source.",
    "stg_beneficiary_2008": "The enrolment snapshot of 2008, with business names and types.",
    "stg_beneficiary_2009": "The enrolment snapshot of 2009, with business names and types.",
    "stg_beneficiary_2010": "The enrolment snapshot of 2010, with business names and types.",
    "stg_beneficiaries": "The latest enrolment snapshot of each patient.",
    "stg_inpatient": "Hospital claims, with business names and types.",
    "stg_carrier_2008_2010_a": "The first batch of physician claims, renamed and typed by their first service line.",
    "stg_carrier_2008_2010_b": "The second batch of physician claims, renamed and typed by their first service line.",
    "stg_carrier": "Both batches of physician claims, renamed and typed by their first service line.",
    "fct_medical_claims*": "The primary fact table for claims analysis.",
    "dim_providers": "One row per provider number on any claim.",
    "dim_date": "One row per day, with its month, quarter and weekday.",
    "test_results": "The outcome of each data test on the marts.",
    "claim_provider_bridge": "The providers named on each claim, with the share of the claim that falls to each.",
    "new_diagnosis_cohorts": "Newly diagnosed patients, with their spending in the year before and the year after.",
    "research_claims_extract": "Claims under pseudonyms, with coarse dates and ages and no small groups of patients.",
}


def get_table_description(table_name: str) -> str:
    return next(
        (
            description
            for pattern, description in DESCRIPTIONS.items()
            if fnmatch(table_name, pattern)
        ),
        "",
    )
