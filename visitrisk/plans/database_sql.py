"""DuckDB SQL for the database checks and reports."""

from visitrisk.plans.cohort_sql import COHORT_VISITS, LABELLED_VISIT_IDS

USER_COLUMNS = """
SELECT * FROM schema_columns WHERE table_schema NOT IN ('pg_catalog', 'information_schema')
"""

CHECK_DATABASE_SCHEMA = f"""
WITH required AS (
    SELECT true AS is_table, unnest([
        'person', 'condition_occurrence', 'concept', 'visit_occurrence', 'observation', 'death',
        'drug_exposure']) AS name
    UNION ALL
    SELECT false, unnest([
        'person_id', 'visit_occurrence_id', 'observation_source_value', 'year_of_birth',
        'concept_name', 'visit_concept_id', 'visit_start_date', 'visit_end_date',
        'condition_source_value', 'condition_start_date', 'cause_source_value', 'cause_concept_id'])
), checked AS (
    SELECT d.table_catalog, is_table, name, NOT EXISTS (
        SELECT 1 FROM ({USER_COLUMNS}) c
        WHERE c.table_catalog = d.table_catalog AND name = if(is_table, table_name, column_name)
    ) AS missing
    FROM (SELECT DISTINCT table_catalog FROM schema_columns) d, required
)
SELECT table_catalog,
       coalesce(list(name ORDER BY name) FILTER (missing AND is_table), []) AS missing_tables,
       coalesce(list(name ORDER BY name) FILTER (missing AND NOT is_table), []) AS missing_columns,
       NOT bool_or(missing) AS all_present
FROM checked
GROUP BY table_catalog
"""

CHECK_SCHEMA_PER_TABLE = f"""
WITH required AS (
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('person', ['person_id', 'gender_concept_id', 'year_of_birth']),
        ('visit_occurrence', ['visit_occurrence_id', 'person_id', 'visit_concept_id',
                              'visit_start_date', 'visit_end_date']),
        ('condition_occurrence', ['person_id', 'visit_occurrence_id', 'condition_source_value',
                                  'condition_start_date']),
        ('observation', ['visit_occurrence_id', 'observation_source_value']),
        ('death', ['person_id', 'cause_source_value', 'cause_concept_id']),
        ('drug_exposure', ['person_id', 'drug_concept_id']),
        ('concept', ['concept_id', 'concept_name', 'concept_code'])
    ) t (table_name, names)
), schemas AS (
    SELECT table_catalog, table_schema, list(DISTINCT table_name) AS present
    FROM ({USER_COLUMNS}) WHERE table_name IN (SELECT table_name FROM required)
    GROUP BY table_catalog, table_schema
)
SELECT table_catalog, table_schema, table_name, column_name,
       if(list_contains(present, table_name), 'missing_column', 'missing_table') AS problem
FROM (SELECT * FROM schemas, required)
ANTI JOIN schema_columns USING (table_catalog, table_schema, table_name, column_name)
"""

CLINICAL_TABLES_LOAD = """
WITH entries (table_name, day, person_id) AS (
    SELECT 'visit_occurrence', visit_start_date, person_id FROM visit_occurrence
    UNION ALL
    SELECT 'condition_occurrence', condition_start_date, person_id FROM condition_occurrence
    UNION ALL SELECT 'observation', observation_date, person_id FROM observation
    UNION ALL SELECT 'death', death_date, person_id FROM death
    UNION ALL SELECT 'drug_exposure', drug_exposure_start_date, person_id FROM drug_exposure
    UNION ALL SELECT 'person', NULL, person_id FROM person
    UNION ALL SELECT 'concept', NULL, NULL FROM concept
)
SELECT table_name, coalesce(year(day), 0)::INT AS year, count(*) AS n,
       count(DISTINCT person_id) AS persons
FROM entries
GROUP BY ALL
"""

SOURCE_INTEGRITY_REPORT = f"""
WITH diagnoses AS (
    SELECT c.*, v.person_id AS visit_person
    FROM condition_occurrence c LEFT JOIN visit_occurrence v USING (visit_occurrence_id)
)
SELECT 'person_no_birth_year' AS check_name, count(*) AS checked,
       count(*) FILTER (year_of_birth IS NULL) AS failing
FROM person
UNION ALL
SELECT 'visit_unknown_person', count(*), count(*) FILTER (p.person_id IS NULL)
FROM visit_occurrence v LEFT JOIN person p ON p.person_id = v.person_id
UNION ALL
SELECT 'visit_no_date', count(*),
       count(*) FILTER (visit_start_date IS NULL OR visit_end_date IS NULL)
FROM visit_occurrence
UNION ALL
SELECT 'visit_ends_before_start', count(*), count(*) FILTER (visit_end_date < visit_start_date)
FROM visit_occurrence
UNION ALL
SELECT 'case_visit_no_condition', count(*), count(*) FILTER (
    visit_occurrence_id IN (
        {LABELLED_VISIT_IDS} EXCEPT SELECT visit_occurrence_id FROM condition_occurrence))
FROM visit_occurrence
UNION ALL
SELECT 'condition_no_date', count(*), count(*) FILTER (condition_start_date IS NULL) FROM diagnoses
UNION ALL
SELECT 'condition_no_visit', count(*), count(*) FILTER (visit_person IS NULL) FROM diagnoses
UNION ALL
SELECT 'condition_other_person', count(*), count(*) FILTER (visit_person <> person_id)
FROM diagnoses
UNION ALL
SELECT 'observation_no_visit', count(*), count(*) FILTER (v.person_id IS NULL)
FROM observation LEFT JOIN visit_occurrence v USING (visit_occurrence_id)
UNION ALL
SELECT 'drug_no_concept', count(*), count(*) FILTER (concept_id IS NULL OR concept_id = 0)
FROM drug_exposure LEFT JOIN concept ON concept_id = drug_concept_id
UNION ALL
SELECT 'death_repeated_person', count(*), count(*) FILTER (certificates > 1)
FROM (SELECT count(*) OVER (PARTITION BY person_id) AS certificates FROM death)
"""

DEATH_CAUSES = f"""
SELECT if(cause_source_value = 'SuÃ¯cidis i autolesions', 'Suicidis i autolesions',
          cause_source_value) AS death_cause,
       cause_concept_id,
       count(DISTINCT person_id) AS persons,
       count(DISTINCT person_id) FILTER (person_id IN (SELECT person_id FROM ({COHORT_VISITS})))
           AS cohort_persons
FROM death
GROUP BY death_cause, cause_concept_id
"""
