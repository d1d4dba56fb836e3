"""DuckDB SQL equivalents of the lookback and follow-up queries."""

from visitrisk.plans.cohort_sql import CASE_LABELS, DISTINCT_VISITS
from visitrisk.plans.history_sql import (
    CONDITION_FACTS,
    DRUG_FACTS,
    EVENT_AND_OUTCOME_DATES,
)
from visitrisk.plans.mappings_sql import DISPENSED_PREDICTORS

IN_LOOKBACK = (
    "(fact_date <= visit_start_date AND visit_start_date < fact_date + INTERVAL 1 YEAR)"
)
BEFORE_VISIT = (
    "(fact_date < visit_start_date AND visit_start_date < fact_date + INTERVAL 1 YEAR)"
)
IN_FOLLOW_UP = (
    "(visit_end_date + 1 < fact_date AND fact_date < visit_end_date + INTERVAL 1 YEAR)"
)

VISITS_BY_MONTHS = (
    f"SELECT *, unnest([1, 3, 6, 12, 24]) AS months FROM ({DISTINCT_VISITS})"
)

CONDITION_FLAGS = f"""
SELECT visit_id, predictor, max(fact_date) AS last_date
FROM ({DISTINCT_VISITS}) JOIN ({CONDITION_FACTS}) USING (person_id)
WHERE {IN_LOOKBACK}
GROUP BY ALL
"""

DRUG_FLAGS = f"""
SELECT DISTINCT visit_id, predictor
FROM ({DISTINCT_VISITS}) JOIN ({DRUG_FACTS}) USING (person_id)
WHERE {IN_LOOKBACK}
"""

DRUG_FLAGS_OWN_DATES = f"""
SELECT visit_id, predictor, count(DISTINCT fact_date) AS exposure_dates, max(fact_date) AS last_date
FROM ({DISTINCT_VISITS})
JOIN ({DISPENSED_PREDICTORS}) facts (person_id, fact_date, predictor) USING (person_id)
WHERE {IN_LOOKBACK}
GROUP BY ALL
"""

PRIOR_EVENT_COUNTS = f"""
SELECT visit_id, person_id, count(*) FILTER (is_event AND {BEFORE_VISIT}) AS events
FROM ({DISTINCT_VISITS}) LEFT JOIN ({EVENT_AND_OUTCOME_DATES}) USING (person_id)
GROUP BY ALL
"""

PREVALENCE_BY_LOOKBACK = f"""
SELECT months, predictor, count(DISTINCT visit_id) AS visits,
       visits / (SELECT count(*) FROM ({DISTINCT_VISITS})) AS share
FROM ({VISITS_BY_MONTHS}) JOIN ({CONDITION_FACTS}) USING (person_id)
WHERE fact_date <= visit_start_date AND visit_start_date < fact_date + to_months(months)
GROUP BY months, predictor
"""

OUTCOME_WITHIN_YEAR = f"""
SELECT visit_id, person_id, (count(*) FILTER {IN_FOLLOW_UP} > 0)::SMALLINT AS outcome,
       (min(fact_date - visit_end_date) FILTER {IN_FOLLOW_UP})::INT AS days_to_outcome
FROM ({DISTINCT_VISITS}) LEFT JOIN ({EVENT_AND_OUTCOME_DATES}) USING (person_id)
GROUP BY ALL
"""

OUTCOME_OWN_DATES = f"""
WITH facts (person_id, fact_date, is_death) AS (
    SELECT person_id, observation_date, false FROM observation
    WHERE observation_source_value IN {CASE_LABELS}
    UNION
    SELECT person_id, death_date, true FROM death WHERE cause_concept_id = 4303690
), own AS (
    SELECT visit_id, count(*) FILTER (NOT is_death AND {IN_FOLLOW_UP}) > 0 AS self_harm,
           count(*) FILTER (is_death AND {IN_FOLLOW_UP}) > 0 AS suicide
    FROM ({DISTINCT_VISITS}) LEFT JOIN facts USING (person_id)
    GROUP BY visit_id
)
SELECT visit_id, self_harm, suicide, (self_harm OR suicide)::SMALLINT AS own_outcome,
       outcome AS standard_outcome
FROM own JOIN ({OUTCOME_WITHIN_YEAR}) USING (visit_id)
"""

OUTCOME_BY_HORIZON = f"""
SELECT year(visit_end_date)::INT AS end_year, months, count(DISTINCT visit_id) AS visits,
       count(DISTINCT visit_id) FILTER (
           visit_end_date + 1 < fact_date AND fact_date < visit_end_date + to_months(months)
       ) AS positives,
       positives / visits AS rate
FROM ({VISITS_BY_MONTHS}) LEFT JOIN ({EVENT_AND_OUTCOME_DATES}) USING (person_id)
GROUP BY 1, 2
"""
