"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from visitrisk.plans.cohort_sql import CASE_LABELS, COHORT_VISITS, DISTINCT_VISITS
from visitrisk.plans.export_sql import (
    EXTRACTION_QUARANTINE,
    EXTRACTION_TYPED_ROWS,
    IS_EVENT,
)
from visitrisk.plans.history_sql import OUTCOME_DIAGNOSES
from visitrisk.plans.mappings_sql import SOURCE_VALUE_PREDICTORS
from visitrisk.plans.risk_sql import RISK_DECILE_MEMBERSHIP
from visitrisk.plans.windows_sql import IN_FOLLOW_UP

STREAM_EXTRACTION_INGEST = f"""
SELECT e.file_name, count(*) AS lines, count(*) - count(t.line_id) - count(q.line_id) AS skipped,
       count(t.line_id) AS good, count(q.line_id) AS bad, max(visit_end_date) AS last_visit_end
FROM extraction e
LEFT JOIN ({EXTRACTION_TYPED_ROWS}) t ON t.line_id = e.line_id
LEFT JOIN ({EXTRACTION_QUARANTINE}) q ON q.line_id = e.line_id
GROUP BY e.file_name
"""

STREAM_REPEAT_EVENTS = f"""
WITH dates AS (
    SELECT DISTINCT person_id, condition_start_date AS day FROM ({EXTRACTION_TYPED_ROWS})
    WHERE {IS_EVENT} AND person_id IS NOT NULL AND condition_start_date IS NOT NULL
)
SELECT e.person_id, e.day AS event_date,
       count(*) FILTER (e.day < earlier.day + INTERVAL 1 YEAR) AS prior_events,
       (e.day - max(earlier.day))::INT AS days_since_last
FROM dates e LEFT JOIN dates earlier ON earlier.person_id = e.person_id AND earlier.day < e.day
GROUP BY e.person_id, e.day
"""

STREAM_COHORT_VISITS = f"""
SELECT c.*, min(greatest(v.loaded_at, o.loaded_at)) AS known_at
FROM ({COHORT_VISITS}) c
JOIN visit_occurrence v ON v.visit_occurrence_id = c.visit_id
JOIN observation o
  ON o.visit_occurrence_id = c.visit_id AND o.observation_source_value = c.observation
GROUP BY ALL
"""

STREAM_CONDITION_PROFILE = f"""
SELECT person_id, predictor, count(*) AS records, min(condition_start_date) AS first_date,
       max(condition_start_date) AS last_date, (last_date + INTERVAL 1 YEAR)::DATE AS expires_on
FROM condition_occurrence JOIN ({SOURCE_VALUE_PREDICTORS}) ON source_value = condition_source_value
WHERE condition_start_date IS NOT NULL
GROUP BY person_id, predictor
"""

STREAM_OUTCOME_LABELS = f"""
WITH proofs AS (
    SELECT person_id, condition_start_date AS fact_date, loaded_at
    FROM condition_occurrence SEMI JOIN ({OUTCOME_DIAGNOSES}) USING (condition_occurrence_id)
)
SELECT visit_id, person_id, (count(*) FILTER {IN_FOLLOW_UP} > 0)::SMALLINT AS outcome,
       min(loaded_at) FILTER {IN_FOLLOW_UP} AS known_at
FROM ({DISTINCT_VISITS}) LEFT JOIN proofs USING (person_id)
GROUP BY visit_id, person_id
"""

STREAM_MONTHLY_CASES = f"""
SELECT date_trunc('month', observation_date)::DATE AS month, observation_source_value AS label,
       count(*) AS records, count(DISTINCT person_id) AS persons,
       count(*) FILTER (make_timestamp(epoch_us(loaded_at))::DATE - observation_date > 30) AS late
FROM observation
WHERE observation_date IS NOT NULL AND observation_source_value IN {CASE_LABELS}
GROUP BY ALL
"""

STREAM_DECILE_MONITOR = f"""
SELECT * FROM (
    SELECT site, decile, count(*) AS n, sum(outcome)::BIGINT AS positives,
           positives / n AS proportion, n / sum(n) OVER (PARTITION BY site) AS site_share
    FROM site_matrix JOIN ({RISK_DECILE_MEMBERSHIP}) USING (row_id)
    GROUP BY site, decile
)
WHERE decile IS NOT NULL
"""
