"""DuckDB SQL for the cohort queries."""

CASE_LABELS = (
    "('potential_cases_fin: 1', 'potential_cases_fin: 2', 'potential_cases_fin: 3')"
)
STUDY_PERIOD = "BETWEEN DATE '2014-01-01' AND DATE '2019-12-31'"

LABELLED_VISIT_IDS = f"""
SELECT visit_occurrence_id FROM observation
WHERE observation_source_value IN {CASE_LABELS} AND visit_occurrence_id IS NOT NULL
"""

COHORT_VISITS = f"""
SELECT DISTINCT
    v.visit_occurrence_id AS visit_id, o.observation_source_value AS observation, v.person_id,
    g.concept_name AS gender, p.year_of_birth, v.visit_start_date, v.visit_end_date
FROM visit_occurrence v
JOIN observation o USING (visit_occurrence_id)
JOIN person p ON p.person_id = v.person_id
LEFT JOIN concept g ON g.concept_id = p.gender_concept_id
WHERE v.visit_concept_id = 9203
  AND v.visit_end_date {STUDY_PERIOD}
  AND o.observation_source_value IN {CASE_LABELS}
  AND year(v.visit_start_date) - p.year_of_birth >= 18
"""

DISTINCT_VISITS = f"""
SELECT DISTINCT visit_id, person_id, visit_start_date, visit_end_date FROM ({COHORT_VISITS})
"""

COHORT_PATIENTS = f"""
SELECT person_id, count(*) AS matrix_rows, count(DISTINCT visit_id) AS visits,
       min(visit_start_date) AS first_start, max(visit_end_date) AS last_end
FROM ({COHORT_VISITS})
GROUP BY person_id
"""

COHORT_ATTRITION = f"""
WITH reached AS (
    SELECT v.person_id,
           CASE WHEN p.person_id IS NULL THEN 1
                WHEN (v.visit_concept_id = 9203) IS NOT TRUE THEN 2
                WHEN v.visit_occurrence_id NOT IN ({LABELLED_VISIT_IDS}) THEN 3
                WHEN (v.visit_end_date {STUDY_PERIOD}) IS NOT TRUE THEN 4
                WHEN (year(v.visit_start_date) - p.year_of_birth >= 18) IS NOT TRUE THEN 5
                ELSE 6 END AS last_step
    FROM visit_occurrence v LEFT JOIN person p ON p.person_id = v.person_id
), steps (step, criterion) AS (
    VALUES (1, 'all_visits'), (2, 'known_person'), (3, 'emergency'), (4, 'case_label'),
           (5, 'study_window'), (6, 'adult')
)
SELECT step, criterion, count(last_step) AS visits, count(DISTINCT person_id) AS persons
FROM steps LEFT JOIN reached ON last_step >= step
GROUP BY step, criterion
"""

WASHOUT_INDEX_VISITS = f"""
WITH RECURSIVE visits AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS total,
           row_number() OVER (PARTITION BY person_id ORDER BY visit_start_date, visit_id) AS place
    FROM ({DISTINCT_VISITS})
), linked AS (
    SELECT *, (SELECT min(later.place) FROM visits later
               WHERE later.person_id = v.person_id AND later.place > v.place
                 AND later.visit_start_date >= v.visit_end_date + INTERVAL 1 YEAR) AS next_place
    FROM visits v
), kept AS (
    SELECT *, 1 AS seq FROM linked WHERE place = 1
    UNION ALL
    SELECT linked.*, kept.seq + 1
    FROM kept JOIN linked ON linked.person_id = kept.person_id AND linked.place = kept.next_place
)
SELECT visit_id, person_id, seq, visit_start_date, visit_end_date,
       coalesce(next_place, total + 1) - place - 1 AS skipped
FROM kept
"""
