"""DuckDB SQL for the export queries."""

from visitrisk.plans.cohort_sql import CASE_LABELS, STUDY_PERIOD
from visitrisk.plans.mappings_sql import (
    CONDITION_LOOKUP,
    DRUG_LOOKUP,
    SOURCE_VALUES_WITH_KEYS,
)
from visitrisk.plans.windows_sql import BEFORE_VISIT, IN_FOLLOW_UP, IN_LOOKBACK

SPLIT_LINES = """
SELECT *, [nullif(piece, '') FOR piece IN string_split(line, chr(9))] AS f
FROM extraction
WHERE line <> '' AND NOT starts_with(line, 'visit_id' || chr(9))
"""

EXTRACTION_QUARANTINE = f"""
WITH lines AS ({SPLIT_LINES}), formats (place, field, digits) AS (
    VALUES (1, 'visit_id', 18), (2, 'person_id', 18), (4, 'year_of_birth', 4),
           (6, 'healthcare_concept_id', 18), (7, 'visit_start_date', NULL),
           (8, 'visit_end_date', NULL), (10, 'condition_start_date', NULL),
           (12, 'death_cause_concept_id', 18)
)
SELECT line_id, file_name, 'field_count' AS reason, NULL AS field, line
FROM lines WHERE len(f) <> 12
UNION ALL
SELECT line_id, file_name, if(digits IS NULL, 'bad_date', 'bad_integer'), field, line
FROM lines, formats
WHERE len(f) = 12 AND f[place] IS NOT NULL AND NOT if(
    digits IS NULL,
    regexp_full_match(f[place], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND f[place] >= '0001' AND try_cast(f[place] AS DATE) IS NOT NULL,
    regexp_full_match(f[place], '[0-9]+') AND length(f[place]) <= digits)
QUALIFY place = min(place) OVER (PARTITION BY line_id)
"""

EXTRACTION_TYPED_ROWS = f"""
SELECT line_id, try_cast(f[1] AS BIGINT) AS visit_id, try_cast(f[2] AS BIGINT) AS person_id,
       f[3] AS gender, try_cast(f[4] AS INT) AS year_of_birth, f[5] AS observation,
       try_cast(f[6] AS BIGINT) AS healthcare_concept_id,
       try_cast(f[7] AS DATE) AS visit_start_date, try_cast(f[8] AS DATE) AS visit_end_date,
       f[9] AS condition_icd_code, try_cast(f[10] AS DATE) AS condition_start_date, f[11] AS atc,
       try_cast(f[12] AS BIGINT) AS death_cause_concept_id
FROM ({SPLIT_LINES}) ANTI JOIN ({EXTRACTION_QUARANTINE}) USING (line_id)
"""

IS_EVENT = f"(observation IN {CASE_LABELS} AND healthcare_concept_id = 9203)"

EXTRACTION_COHORT_VISITS = f"""
SELECT DISTINCT visit_id, person_id, gender, year_of_birth, observation, healthcare_concept_id,
       visit_start_date, visit_end_date
FROM ({EXTRACTION_TYPED_ROWS})
WHERE {IS_EVENT} AND visit_end_date {STUDY_PERIOD}
"""

EXTRACTION_VISIT_CONFLICTS = f"""
SELECT visit_id,
       [name FOR name IN [
           if(count(DISTINCT [person_id]) > 1, 'person_id', NULL),
           if(count(DISTINCT [gender]) > 1, 'gender', NULL),
           if(count(DISTINCT [year_of_birth]) > 1, 'year_of_birth', NULL),
           if(count(DISTINCT [visit_start_date]) > 1, 'visit_start_date', NULL),
           if(count(DISTINCT [visit_end_date]) > 1, 'visit_end_date', NULL)
       ] IF name IS NOT NULL] AS fields,
       count(*) AS lines
FROM ({EXTRACTION_TYPED_ROWS})
WHERE visit_id IS NOT NULL
GROUP BY visit_id
HAVING count(DISTINCT (person_id, gender, year_of_birth, visit_start_date, visit_end_date)) > 1
"""

EXPORT_FACTS = f"""
WITH lines AS (
    SELECT *, condition_start_date AS fact_date FROM ({EXTRACTION_TYPED_ROWS})
    WHERE condition_start_date IS NOT NULL
), texts AS (
    SELECT person_id, fact_date, unnest([condition_icd_code, observation]) AS source_value
    FROM lines
)
SELECT person_id, fact_date, 'condition' AS kind, predictor
FROM ({SOURCE_VALUES_WITH_KEYS}) JOIN ({CONDITION_LOOKUP}) USING (code_key)
UNION
SELECT person_id, fact_date, 'drug', predictor FROM lines JOIN ({DRUG_LOOKUP}) ON atc_code = atc
UNION
SELECT person_id, fact_date, 'event', NULL FROM lines WHERE {IS_EVENT}
UNION
SELECT person_id, fact_date, 'outcome', NULL FROM lines
WHERE observation IN {CASE_LABELS} OR death_cause_concept_id = 4303690
"""

EXTRACTION_PATIENT_COLLECTION = f"""
SELECT person_id,
       count(*) FILTER (kind = 'condition') AS n_conditions,
       count(*) FILTER (kind = 'drug') AS n_drugs,
       coalesce(list_sort(list(fact_date) FILTER (kind = 'event')), []) AS event_dates,
       coalesce(list_sort(list(fact_date) FILTER (kind = 'outcome')), []) AS outcome_dates
FROM (SELECT DISTINCT person_id FROM ({EXTRACTION_COHORT_VISITS}) WHERE person_id IS NOT NULL)
LEFT JOIN ({EXPORT_FACTS}) USING (person_id)
GROUP BY person_id
"""

EXTRACTION_TO_MATRIX = f"""
SELECT visit_id, person_id, observation, visit_start_date, visit_end_date,
       if(gender = 'MALE', 1, 0)::BIGINT AS sex,
       year(visit_start_date) - year_of_birth AS age,
       count(*) FILTER (kind = 'event' AND {BEFORE_VISIT}) AS events,
       coalesce(list_sort(list(DISTINCT predictor) FILTER (kind = 'drug' AND {IN_LOOKBACK})), [])
           AS drugs,
       coalesce(
           list_sort(list(DISTINCT predictor) FILTER (kind = 'condition' AND {IN_LOOKBACK})), []
       ) AS conditions,
       (count(*) FILTER (kind = 'outcome' AND {IN_FOLLOW_UP}) > 0)::SMALLINT AS outcome
FROM ({EXTRACTION_COHORT_VISITS}) LEFT JOIN ({EXPORT_FACTS}) USING (person_id)
GROUP BY visit_id, person_id, observation, visit_start_date, visit_end_date, gender, year_of_birth
"""
