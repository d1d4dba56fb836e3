"""DuckDB SQL equivalents of the risk statistics queries."""

SCORED = "SELECT row_id, site, screen_risk, outcome FROM site_matrix WHERE screen_risk BETWEEN 0 AND 1"
POOLED = f"SELECT * REPLACE ('' AS site) FROM ({SCORED})"

CONFUSION_COUNTS = """
count(*) FILTER (alert AND outcome = 1) AS tp, count(*) FILTER (alert AND outcome = 0) AS fp,
count(*) FILTER (NOT alert AND outcome = 0) AS tn, count(*) FILTER (NOT alert AND outcome = 1) AS fn
"""
RATES = """
coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
"""
MCC = """
coalesce((tp::HUGEINT * tn - fp::HUGEINT * fn)
         / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
"""

CLASSIFICATION_METRICS = f"""
SELECT *, (tp + tn) / n AS accuracy, {RATES},
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc, {MCC}
FROM (
    SELECT site, count(*) AS n, {CONFUSION_COUNTS}
    FROM (SELECT *, screen_risk > 0.5 AS alert FROM ({SCORED})) GROUP BY site
)
"""

SITE_CALIBRATION = f"""
SELECT site, count(*) AS n, sum(outcome)::BIGINT AS observed, sum(screen_risk) AS expected,
       observed / nullif(expected, 0) AS observed_to_expected,
       avg((screen_risk - outcome) * (screen_risk - outcome)) AS brier
FROM ({SCORED})
GROUP BY site
"""

RANK_AUC = f"""
WITH scores AS (
    SELECT site, screen_risk, count(*) FILTER (outcome = 1) AS pos,
           count(*) FILTER (outcome = 0) AS neg,
           sum(neg) OVER (PARTITION BY site ORDER BY screen_risk) - neg / 2 AS beaten
    FROM ({SCORED}) GROUP BY site, screen_risk
)
SELECT site, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       sum(pos * beaten) / nullif(positives * negatives, 0) AS rank_auc, auc AS label_auc
FROM scores JOIN ({CLASSIFICATION_METRICS}) USING (site)
GROUP BY site, auc
"""

THRESHOLD_SWEEP = f"""
SELECT *, {RATES}, coalesce(tp / nullif(tp + fp, 0), 0) AS ppv, {MCC}
FROM (
    SELECT step::INT AS "percent", {CONFUSION_COUNTS}
    FROM (
        SELECT *, screen_risk > step / 100 AS alert
        FROM range(1, 100) steps (step) LEFT JOIN ({SCORED}) ON true
    )
    GROUP BY step
)
"""

# Per-site percentiles of a table named scored; low is the score at or just below the cut point.
SITE_CUTS = """
SELECT site, percentile::INT AS percentile, low,
       low + (high - low) * (last_place * percentile % 100 / 100) AS cut
FROM (
    SELECT site, last_place, unnest(range(1, 100)) AS percentile,
           unnest([scores[1 + last_place * q // 100] FOR q IN range(1, 100)]) AS low,
           unnest([scores[1 + (last_place * q + 99) // 100] FOR q IN range(1, 100)]) AS high
    FROM (
        SELECT site, count(*) - 1 AS last_place, list_sort(list(screen_risk)) AS scores
        FROM scored GROUP BY site
    )
)
"""

SITE_MEMBERS = f"""
SELECT row_id, site, screen_risk, outcome,
       if(screen_risk > 0, 1 + count(*) FILTER (low < screen_risk), NULL)::INT AS decile
FROM scored JOIN ({SITE_CUTS}) USING (site)
WHERE percentile % 10 = 0
GROUP BY row_id, site, screen_risk, outcome
"""

SITE_DECILES = f"""
WITH cuts AS ({SITE_CUTS}), deciles AS (
    SELECT site, decile, count(*) AS n, sum(outcome)::BIGINT AS positives,
           (sum(positives) OVER by_site - positives) / nullif(sum(n) OVER by_site - n, 0) AS rest
    FROM ({SITE_MEMBERS})
    GROUP BY site, decile
    WINDOW by_site AS (PARTITION BY site)
)
SELECT d.site, 'D' || decile AS label, coalesce(a.cut, 0) AS pmin, coalesce(b.cut, 1) AS pmax, n,
       positives, positives / n AS proportion, proportion / rest AS relative_risk,
       if(positives = n, 0, positives / (n - positives) / (rest / (1 - rest))) AS odds_ratio,
       if(proportion = rest, 'infinity'::DOUBLE, 1 / (proportion - rest)) AS nnh
FROM deciles d
LEFT JOIN cuts a ON a.site = d.site AND a.percentile = 10 * (decile - 1)
LEFT JOIN cuts b ON b.site = d.site AND b.percentile = 10 * decile
WHERE decile IS NOT NULL AND rest > 0 AND rest < 1
"""

RISK_PERCENTILES = (
    f"WITH scored AS ({POOLED}) SELECT percentile, cut FROM ({SITE_CUTS})"
)

RISK_DECILE_MEMBERSHIP = f"""
WITH scored AS ({POOLED}) SELECT row_id, screen_risk, decile FROM ({SITE_MEMBERS})
"""

RISK_DECILE_TABLE = (
    f"WITH scored AS ({POOLED}) SELECT * EXCLUDE (site) FROM ({SITE_DECILES})"
)

SITE_HIGH_RISK_DECILES = f"""
WITH scored AS ({SCORED}) SELECT * FROM ({SITE_DECILES}) WHERE pmax >= 0.5
"""

PREDICTOR_VALUES = """
UNPIVOT (SELECT * EXCLUDE (row_id, site, screen_risk) FROM site_matrix)
ON COLUMNS(* EXCLUDE (outcome)) INTO NAME predictor VALUE value
"""

PREDICTOR_OUTCOME_ASSOCIATION = f"""
SELECT predictor, a AS exposed_pos, b AS exposed_neg, c AS unexposed_pos, d AS unexposed_neg,
       r1 / nullif(r0, 0) AS relative_risk, a * d / nullif(b * c, 0) AS odds_ratio,
       1 / nullif(r1 - r0, 0) AS nnh
FROM (
    SELECT predictor,
           count(*) FILTER (value = 1 AND outcome = 1) AS a,
           count(*) FILTER (value = 1 AND outcome = 0) AS b,
           count(*) FILTER (value = 0 AND outcome = 1) AS c,
           count(*) FILTER (value = 0 AND outcome = 0) AS d,
           a / nullif(a + b, 0) AS r1, c / nullif(c + d, 0) AS r0
    FROM ({PREDICTOR_VALUES}) WHERE predictor NOT IN ('age', 'events')
    GROUP BY predictor
)
"""
