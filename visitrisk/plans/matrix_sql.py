"""DuckDB SQL for the matrix queries."""

from visitrisk.plans.cohort_sql import COHORT_VISITS, STUDY_PERIOD
from visitrisk.plans.export_sql import EXTRACTION_COHORT_VISITS, EXTRACTION_TYPED_ROWS
from visitrisk.plans.history_sql import PATIENT_HISTORY
from visitrisk.plans.mappings_sql import PREDICTOR_CATALOGUE
from visitrisk.plans.windows_sql import (
    CONDITION_FLAGS,
    DRUG_FLAGS,
    OUTCOME_WITHIN_YEAR,
    PRIOR_EVENT_COUNTS,
)

DATABASE_TO_MATRIX = f"""
SELECT visit_id, observation, person_id,
       if(gender = 'MALE', 1, 0)::BIGINT AS sex, year(visit_start_date) - year_of_birth AS age,
       events, coalesce(drugs, []) AS drugs, coalesce(conditions, []) AS conditions, outcome
FROM ({COHORT_VISITS})
JOIN ({PRIOR_EVENT_COUNTS}) USING (visit_id, person_id)
JOIN ({OUTCOME_WITHIN_YEAR}) USING (visit_id, person_id)
LEFT JOIN (
    SELECT visit_id, list_sort(list(predictor)) AS drugs FROM ({DRUG_FLAGS}) GROUP BY ALL
) USING (visit_id)
LEFT JOIN (
    SELECT visit_id, list_sort(list(predictor)) AS conditions FROM ({CONDITION_FLAGS}) GROUP BY ALL
) USING (visit_id)
"""

WARD_MATRIX = (
    DATABASE_TO_MATRIX.replace("= 9203", "= 9201")
    .replace("= 4303690", "= 2100000100")
    .replace("potential_cases_fin: 3", "potential_cases_fin: 4")
    .replace(STUDY_PERIOD, "BETWEEN DATE '2013-01-01' AND DATE '2020-12-31'")
    .replace(">= 18", ">= 16")
)

PARTNER_PROTOCOL_RELEASE = f"""
SELECT 'standard' AS partner, sex, age, events, drugs, conditions, outcome FROM ({DATABASE_TO_MATRIX})
UNION ALL
SELECT 'ward', sex, age, events, drugs, conditions, outcome FROM ({WARD_MATRIX})
"""

MATRIX_CELLS = f"""
WITH matrix AS ({DATABASE_TO_MATRIX})
SELECT visit_id, observation, outcome, 'generic' AS kind, unnest(['sex', 'age', 'events']) AS name,
       unnest([sex, age, events]) AS cell
FROM matrix
UNION ALL SELECT visit_id, observation, outcome, 'drugs', unnest(drugs), 1 FROM matrix
UNION ALL SELECT visit_id, observation, outcome, 'conditions', unnest(conditions), 1 FROM matrix
UNION ALL SELECT visit_id, observation, outcome, 'outcome', 'outcome', outcome FROM matrix
"""

MATRIX_SPARSE_VECTORS = f"""
WITH catalogue AS ({PREDICTOR_CATALOGUE})
SELECT visit_id, observation, (SELECT count(*) FROM catalogue)::INT AS size,
       list(position ORDER BY position) AS indices, list(cell ORDER BY position) AS cells, outcome
FROM ({MATRIX_CELLS}) JOIN catalogue USING (kind, name)
WHERE cell <> 0
GROUP BY visit_id, observation, outcome
"""

MATRIX_COLUMN_SUMS = f"""
SELECT kind, name, coalesce(sum(cell), 0)::BIGINT AS total,
       coalesce(sum(cell) FILTER (outcome = 1), 0)::BIGINT AS positive_total
FROM (SELECT kind, name FROM ({PREDICTOR_CATALOGUE}) UNION ALL SELECT 'outcome', 'outcome')
LEFT JOIN ({MATRIX_CELLS}) USING (kind, name)
GROUP BY kind, name
"""

IN_INITIAL_LOAD = "loaded_at < TIMESTAMPTZ '2019-07-01 00:00:00+00'"

MATRIX_INCREMENTAL_REFRESH = f"""
WITH early_visits AS (SELECT * FROM visit_occurrence WHERE {IN_INITIAL_LOAD}),
     early_diagnoses AS (SELECT * FROM condition_occurrence WHERE {IN_INITIAL_LOAD}),
     early_observations AS (SELECT * FROM observation WHERE {IN_INITIAL_LOAD}),
     early_deaths AS (SELECT * FROM death WHERE {IN_INITIAL_LOAD}),
     early_drugs AS (SELECT * FROM drug_exposure WHERE {IN_INITIAL_LOAD})
SELECT latest.*,
       CASE WHEN earlier.visit_id IS NULL THEN 'inserted'
            WHEN earlier = latest THEN 'unchanged'
            ELSE 'updated' END AS change
FROM ({DATABASE_TO_MATRIX}) latest
LEFT JOIN (
    WITH visit_occurrence AS (FROM early_visits), condition_occurrence AS (FROM early_diagnoses),
         observation AS (FROM early_observations), death AS (FROM early_deaths),
         drug_exposure AS (FROM early_drugs)
    {DATABASE_TO_MATRIX}
) earlier ON earlier.visit_id = latest.visit_id AND earlier.observation = latest.observation
"""

MATRIX_RUN_SUMMARY = f"""
WITH export_cohort AS ({EXTRACTION_COHORT_VISITS})
SELECT * FROM (
    SELECT 'database' AS source, count(*) AS visits, count(DISTINCT person_id) AS patients,
           (SELECT count(*) FROM ({PATIENT_HISTORY})) AS history_rows
    FROM ({COHORT_VISITS})
    UNION ALL
    SELECT 'extraction', count(*), count(DISTINCT person_id), (
        SELECT count(*) FROM ({EXTRACTION_TYPED_ROWS}) SEMI JOIN export_cohort USING (person_id))
    FROM export_cohort
), (
    SELECT (count(*) FILTER (kind = 'drugs'))::INT AS drug_predictors,
           (count(*) FILTER (kind = 'conditions'))::INT AS condition_predictors,
           count(*)::INT AS predictors
    FROM ({PREDICTOR_CATALOGUE})
)
"""

COHORT_CHARACTERISTICS = f"""
SELECT sex,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
       count(*) AS n, count(DISTINCT person_id) AS patients, avg(events) AS mean_events,
       avg(len(drugs)) AS mean_drugs, avg(len(conditions)) AS mean_conditions,
       sum(outcome)::BIGINT AS positives, avg(outcome) AS outcome_rate
FROM ({DATABASE_TO_MATRIX})
GROUP BY ALL
"""

PREDICTOR_COOCCURRENCE = f"""
WITH flags AS (
    SELECT *, count(*) OVER (PARTITION BY predictor) AS visits FROM ({CONDITION_FLAGS})
)
SELECT a.predictor AS predictor_a, b.predictor AS predictor_b, a.visits AS visits_a,
       b.visits AS visits_b, count(*) AS visits_both,
       count(*) / (a.visits + b.visits - count(*)) AS jaccard
FROM flags a JOIN flags b ON a.visit_id = b.visit_id AND a.predictor < b.predictor
GROUP BY 1, 2, 3, 4
"""
