"""DuckDB SQL for the mapping queries."""

DRUG_LOOKUP = """
SELECT atc_code, pred_vars_1 AS predictor, line_no
FROM drug_map
WHERE atc_code <> '' AND pred_vars_1 <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY atc_code)
"""

CONDITION_LINES = """
SELECT line_no,
       nullif(icd_system, '') || if(icd_system = 'ICD9CM' AND icd_code LIKE 'D%',
                                    icd_code[2:], nullif(icd_code, '')) AS code_key,
       [mdx_var1, mdx_var2, mdx_var3, ecd_var1, ccs_var1, ccs_var2, kes_var1, kes_var2, kes_var3,
        pai_var1, pai_var2] AS cells
FROM condition_map
"""

CONDITION_LOOKUP = f"""
SELECT DISTINCT code_key, predictor,
       ['mdx_var1', 'mdx_var2', 'mdx_var3', 'ecd_var1', 'ccs_var1', 'ccs_var2', 'kes_var1',
        'kes_var2', 'kes_var3', 'pai_var1', 'pai_var2'][list_position(cells, predictor)]
           AS source_column,
       line_no
FROM (
    SELECT *, unnest(cells) AS predictor FROM ({CONDITION_LINES})
    WHERE line_no IN (SELECT min(line_no) FROM ({CONDITION_LINES}) GROUP BY code_key)
)
WHERE code_key IS NOT NULL AND predictor <> ''
"""

PREDICTOR_CATALOGUE = f"""
SELECT kind, name, (row_number() OVER (ORDER BY block, name) - 1)::INT AS position
FROM (
    VALUES (0, 'generic', 'sex'), (1, 'generic', 'age'), (2, 'generic', 'events')
    UNION SELECT 3, 'drugs', pred_vars_1 FROM drug_map
    UNION SELECT 4, 'conditions', unnest(cells) FROM ({CONDITION_LINES})
) names (block, kind, name)
WHERE name <> ''
"""

# Adds status and code_key columns. Requires a table or CTE named texts with a source_value column.
SOURCE_VALUES_WITH_KEYS = """
SELECT * EXCLUDE (pieces, system),
       CASE WHEN source_value = 'No matching concept'
                 OR starts_with(source_value, 'potential_cases') THEN 'no_code'
            WHEN len(pieces) < 3 THEN 'too_few_parts'
            WHEN system IS NULL THEN 'unknown_system'
            ELSE 'ok' END AS status,
       if(status = 'ok', system || replace(pieces[1], '.', ''), NULL) AS code_key
FROM (
    SELECT *, string_split(source_value, '-') AS pieces,
           CASE pieces[3] WHEN 'CIM9MC' THEN 'ICD9CM' WHEN 'CIM10MC' THEN 'ICD10CM'
                          WHEN 'CIM10' THEN 'ICD10' END AS system
    FROM texts WHERE source_value IS NOT NULL
)
"""

CODED_RECORDS = f"""
WITH texts (source_table, record_id, person_id, source_value, day) AS (
    SELECT 'condition_occurrence', condition_occurrence_id, person_id, condition_source_value,
           condition_start_date
    FROM condition_occurrence
    UNION ALL
    SELECT 'observation', observation_id, person_id, observation_source_value, observation_date
    FROM observation
)
({SOURCE_VALUES_WITH_KEYS}) UNION ALL SELECT *, NULL, NULL FROM texts WHERE source_value IS NULL
"""

SOURCE_CODE_KEYS = f"""
SELECT source_value, status, code_key, count(*) AS n
FROM ({CODED_RECORDS}) WHERE source_value IS NOT NULL
GROUP BY ALL
"""

SOURCE_VALUE_PREDICTORS = f"""
SELECT source_value, predictor FROM ({SOURCE_CODE_KEYS}) JOIN ({CONDITION_LOOKUP}) USING (code_key)
"""

DISPENSED_PREDICTORS = f"""
SELECT person_id, drug_exposure_start_date, predictor
FROM drug_exposure
JOIN concept ON concept_id = drug_concept_id
JOIN ({DRUG_LOOKUP}) ON atc_code = concept_code
"""

CODE_QUARANTINE = f"""
SELECT source_table, record_id, person_id, source_value, status AS reason
FROM ({CODED_RECORDS}) WHERE status IN ('too_few_parts', 'unknown_system')
"""

KEYED_RECORDS = f"""
SELECT 'conditions' AS mapping, source_table, person_id, day, code_key,
       code_key IN (SELECT code_key FROM ({CONDITION_LOOKUP})) AS is_mapped
FROM ({CODED_RECORDS})
UNION ALL
SELECT 'drugs', 'drug_exposure', person_id, drug_exposure_start_date, concept_code,
       concept_code IN (SELECT atc_code FROM ({DRUG_LOOKUP}))
FROM drug_exposure LEFT JOIN concept ON concept_id = drug_concept_id
"""

MAPPING_CONFLICTS = f"""
WITH meanings (mapping, code_key, line_no, meaning) AS (
    SELECT 'conditions', code_key, line_no,
           list_sort(list_distinct([cell FOR cell IN cells IF cell <> '']))
    FROM ({CONDITION_LINES}) WHERE code_key IS NOT NULL
    UNION ALL
    SELECT 'drugs', atc_code, line_no, [pred_vars_1]
    FROM drug_map WHERE atc_code <> '' AND pred_vars_1 <> ''
)
SELECT mapping, code_key, count(*) AS lines, count(DISTINCT meaning) AS meanings,
       min(line_no) AS winning_line_no,
       (SELECT count(*) FROM ({KEYED_RECORDS}) r
        WHERE r.mapping = m.mapping AND r.code_key = m.code_key
          AND source_table <> 'observation') AS records
FROM meanings m
GROUP BY mapping, code_key
HAVING count(DISTINCT meaning) > 1
"""

MAPPING_COVERAGE = f"""
SELECT source_table, coalesce(year(day), 0)::INT AS year, count(*) AS n, count(code_key) AS coded,
       count(*) FILTER (is_mapped) AS mapped, mapped / nullif(coded, 0) AS mapped_share
FROM ({KEYED_RECORDS})
GROUP BY 1, 2
"""

TOP_UNMAPPED_CODES = f"""
SELECT mapping,
       (row_number() OVER (PARTITION BY mapping ORDER BY count(*) DESC, code_key))::INT AS rank,
       code_key, count(*) AS records, count(DISTINCT person_id) AS persons
FROM ({KEYED_RECORDS})
WHERE code_key IS NOT NULL AND NOT is_mapped
GROUP BY mapping, code_key
QUALIFY rank <= 50
"""

# Exact counts that patients_per_predictor_approx estimates.
PATIENTS_PER_PREDICTOR = f"""
SELECT predictor, year(condition_start_date)::INT AS year, count(*) AS records,
       count(DISTINCT person_id) AS patients
FROM condition_occurrence JOIN ({SOURCE_VALUE_PREDICTORS}) ON source_value = condition_source_value
WHERE condition_start_date IS NOT NULL
GROUP BY ALL
"""
