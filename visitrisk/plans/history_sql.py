"""DuckDB SQL for the history queries."""

from visitrisk.plans.cohort_sql import COHORT_VISITS, LABELLED_VISIT_IDS
from visitrisk.plans.mappings_sql import DISPENSED_PREDICTORS, SOURCE_VALUE_PREDICTORS

HISTORY_DIAGNOSES = f"""
SELECT c.condition_occurrence_id, c.person_id, v.visit_occurrence_id AS visit_id,
       v.visit_concept_id AS healthcare_concept_id,
       c.condition_source_value AS condition_icd_code, c.condition_start_date
FROM condition_occurrence c
JOIN visit_occurrence v USING (visit_occurrence_id)
JOIN person p ON p.person_id = c.person_id
WHERE c.person_id IN (SELECT person_id FROM ({COHORT_VISITS}))
  AND year(v.visit_start_date) - p.year_of_birth >= 18
"""

PATIENT_HISTORY = f"""
SELECT DISTINCT h.person_id, condition_icd_code, condition_start_date, healthcare_concept_id,
       observation_source_value AS observation, atc, cause_concept_id AS death_cause_concept_id
FROM ({HISTORY_DIAGNOSES}) h
LEFT JOIN observation ON visit_occurrence_id = visit_id
LEFT JOIN (
    SELECT DISTINCT person_id, concept_code AS atc
    FROM drug_exposure LEFT JOIN concept ON concept_id = drug_concept_id
) drugs ON drugs.person_id = h.person_id
LEFT JOIN death ON death.person_id = h.person_id
"""

CONDITION_FACTS = f"""
WITH history AS ({HISTORY_DIAGNOSES})
SELECT DISTINCT person_id, condition_start_date AS fact_date, predictor
FROM (
    SELECT person_id, condition_start_date, condition_icd_code AS source_value FROM history
    UNION
    SELECT history.person_id, condition_start_date, observation_source_value
    FROM history JOIN observation ON visit_occurrence_id = visit_id
)
JOIN ({SOURCE_VALUE_PREDICTORS}) USING (source_value)
WHERE condition_start_date IS NOT NULL
"""

DRUG_FACTS = f"""
SELECT person_id, condition_start_date AS fact_date, predictor
FROM (SELECT DISTINCT person_id, condition_start_date FROM ({HISTORY_DIAGNOSES}))
JOIN (SELECT DISTINCT person_id, predictor FROM ({DISPENSED_PREDICTORS})) USING (person_id)
WHERE condition_start_date IS NOT NULL
"""

OUTCOME_DIAGNOSES = f"""
SELECT * FROM (
    SELECT *, visit_id IN ({LABELLED_VISIT_IDS}) AS labelled,
           person_id IN (SELECT person_id FROM death WHERE cause_concept_id = 4303690) AS suicide
    FROM ({HISTORY_DIAGNOSES})
)
WHERE condition_start_date IS NOT NULL AND (labelled OR suicide)
"""

EVENT_AND_OUTCOME_DATES = f"""
SELECT person_id, condition_start_date AS fact_date,
       bool_or((labelled AND healthcare_concept_id = 9203) IS TRUE) AS is_event,
       bool_or(labelled) AS by_label, bool_or(suicide) AS by_death
FROM ({OUTCOME_DIAGNOSES})
GROUP BY ALL
"""
