"""DuckDB SQL equivalents of the modelling queries that involve no randomness."""

from visitrisk.plans.risk_sql import PREDICTOR_VALUES

MATRIX_FILE_ROUND_TRIP = f"""
SELECT CASE role WHEN 'generic' THEN list_position(['sex', 'age', 'events'], name) - 1
                 WHEN 'drugs' THEN name[6:]::INT + 2
                 WHEN 'conditions' THEN name[6:]::INT + 22
                 ELSE 83 END AS position,
       name, role, count(value) AS n, sum(value)::BIGINT AS total, min(value) AS lowest,
       max(value) AS highest
FROM (
    SELECT predictor AS name, value,
           CASE predictor[:5] WHEN 'drug_' THEN 'drugs' WHEN 'cond_' THEN 'conditions'
                              ELSE 'generic' END AS role
    FROM ({PREDICTOR_VALUES})
    UNION ALL SELECT 'outcome', outcome, 'label' FROM site_matrix
)
GROUP BY name, role
"""

BALANCED_CLASS_WEIGHTS = """
SELECT row_id, outcome,
       count(*) OVER () / (count(DISTINCT outcome) OVER () * count(*) OVER (PARTITION BY outcome))
           AS weight
FROM site_matrix
"""

EXPLAINER_FEATURE_BINS = f"""
WITH cells AS ({PREDICTOR_VALUES}), quartiles AS (
    SELECT predictor, count(*) AS total,
           list_sort(list_distinct(quantile_cont(value, [0.25, 0.5, 0.75]))) AS edges
    FROM cells GROUP BY predictor
)
SELECT predictor AS feature, bin, if(bin > 0, edges[bin], NULL) AS lower_edge,
       edges[bin + 1] AS upper_edge, count(*) AS n, count(*) / total AS frequency,
       avg(value) AS mean, stddev_pop(value) AS std
FROM (
    SELECT *, len([edge FOR edge IN edges IF edge < value])::INT AS bin
    FROM cells JOIN quartiles USING (predictor)
)
GROUP BY predictor, bin, edges, total
"""
