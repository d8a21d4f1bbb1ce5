"""Reference SQL (DuckDB dialect) for the decision-log jobs.

AUCs here use the rank-sum (Mann-Whitney) form with averaged ranks for
ties, an independent route to the value the jobs compute from running
class totals.
"""

_SCORED = """
WITH s AS (
  SELECT DISTINCT decision_id, model_version, label, probability[2] AS p,
         raw_prediction[2] AS m, prediction, decided_at, application_id
  FROM decisions WHERE label IS NOT NULL AND probability IS NOT NULL AND probability[2] IS NOT NULL
)
"""

_CURRENT = """
cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
"""


def _rank_auc(source: str, groups: str) -> str:
    """Exact AUC per ``groups`` over rows of ``source`` (label, p), ties averaged."""
    return f"""
ranked AS (
  SELECT {groups}, label,
         rank() OVER (PARTITION BY {groups} ORDER BY p)
           + (count(*) OVER (PARTITION BY {groups}, p) - 1) / 2.0e0 AS r
  FROM {source}
),
auc AS (
  SELECT {groups}, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
              THEN (sum(r) FILTER (WHERE label = 1)
                    - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0e0)
                   / (count(*) FILTER (WHERE label = 1)::DOUBLE * count(*) FILTER (WHERE label = 0))
         END AS auc
  FROM ranked GROUP BY {groups}
)
"""


DECISION_AUC = _SCORED + "," + _rank_auc("s", "model_version") + """
SELECT model_version, n_rows, positives, auc FROM auc
"""

DECISION_AUC_GRADE = _SCORED + "," + _rank_auc("s", "model_version") + """
SELECT model_version, auc,
       CASE WHEN auc IS NULL THEN NULL WHEN auc > 0.85e0 THEN 'excellent'
            WHEN auc > 0.75e0 THEN 'good' ELSE 'needs tuning' END AS grade
FROM auc
"""

MONTHLY_AUC_BY_VERSION = _SCORED + """,
sm AS (SELECT *, date_trunc('month', CAST(decided_at AT TIME ZONE 'UTC' AS DATE))::DATE AS month FROM s),
""" + _rank_auc("sm", "model_version, month") + """
SELECT model_version, month, n_rows, positives, auc FROM auc
"""

AUC_BY_CHANNEL = _SCORED + "," + _CURRENT + """,
j AS (SELECT s.*, cur.channel FROM s JOIN cur USING (application_id)),
""" + _rank_auc("j", "model_version, channel") + """
SELECT model_version, channel, n_rows, positives, auc FROM auc
"""

AUC_BY_BROKER_TIER = _SCORED + "," + _CURRENT + """,
j AS (SELECT s.*, CASE WHEN cur.broker_id IS NULL THEN 'direct'
                       WHEN b.tier IS NULL THEN 'unknown' ELSE b.tier END AS tier
      FROM s JOIN cur USING (application_id) LEFT JOIN brokers b ON b.broker_id = cur.broker_id),
""" + _rank_auc("j", "model_version, tier") + """
SELECT model_version, tier, n_rows, positives, positives / n_rows AS good_rate, auc FROM auc
"""

_METRICS = """
sp AS (SELECT * FROM s WHERE prediction IS NOT NULL),
cells AS (
  SELECT model_version, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0) AS l0, count(*) FILTER (WHERE label = 1) AS l1,
         count(*) FILTER (WHERE prediction = 0) AS p0, count(*) FILTER (WHERE prediction = 1) AS p1,
         count(*) FILTER (WHERE prediction = label) AS correct
  FROM sp GROUP BY model_version
),
pc AS (
  SELECT *, CASE WHEN p0 > 0 THEN tn / p0 ELSE 0 END AS prec0,
            CASE WHEN p1 > 0 THEN tp / p1 ELSE 0 END AS prec1,
            CASE WHEN l0 > 0 THEN tn / l0 ELSE 0 END AS rec0,
            CASE WHEN l1 > 0 THEN tp / l1 ELSE 0 END AS rec1
  FROM cells
),
metrics AS (
  SELECT model_version, n::BIGINT AS n_rows, correct::BIGINT AS correct, correct / n AS accuracy,
         l0 / n * prec0 + l1 / n * prec1 AS weighted_precision,
         l0 / n * rec0 + l1 / n * rec1 AS weighted_recall,
         l0 / n * CASE WHEN prec0 + rec0 > 0 THEN 2 * prec0 * rec0 / (prec0 + rec0) ELSE 0 END
         + l1 / n * CASE WHEN prec1 + rec1 > 0 THEN 2 * prec1 * rec1 / (prec1 + rec1) ELSE 0 END
           AS weighted_f1
  FROM pc
)
"""

DECISION_ACCURACY = _SCORED + "," + _METRICS + """
SELECT model_version, n_rows, correct, accuracy FROM metrics
"""

DECISION_WEIGHTED_PRECISION = _SCORED + "," + _METRICS + """
SELECT model_version, n_rows, weighted_precision FROM metrics
"""

DECISION_WEIGHTED_RECALL = _SCORED + "," + _METRICS + """
SELECT model_version, n_rows, weighted_recall FROM metrics
"""

DECISION_WEIGHTED_F1 = _SCORED + "," + _METRICS + """
SELECT model_version, n_rows, weighted_f1 FROM metrics
"""

DECISION_METRICS_SUMMARY = _SCORED + "," + _METRICS + "," + _rank_auc("s", "model_version") + """
SELECT model_version, metric, value FROM (
  SELECT coalesce(m.model_version, a.model_version) AS model_version,
         a.auc, m.accuracy, m.weighted_precision, m.weighted_recall, m.weighted_f1,
         m.n_rows::DOUBLE AS n_rows
  FROM metrics m FULL OUTER JOIN auc a USING (model_version)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (auc, accuracy, weighted_precision,
                                              weighted_recall, weighted_f1, n_rows))
"""

_PREDICTED = """
WITH d AS (
  SELECT DISTINCT decision_id, model_version, label, prediction FROM decisions
  WHERE label IS NOT NULL AND prediction IS NOT NULL
)
"""

DECISION_CONFUSION_COUNTS = _PREDICTED + """
SELECT model_version, label, prediction, count(*)::BIGINT AS count
FROM d GROUP BY model_version, label, prediction
"""

DECISION_CONFUSION_MATRIX = _PREDICTED + """
SELECT model_version, 'Bad Credit' AS actual,
       count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS predicted_bad,
       count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS predicted_good
FROM d GROUP BY model_version
UNION ALL
SELECT model_version, 'Good Credit',
       count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT,
       count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT
FROM d GROUP BY model_version
"""

DECISION_POSITIVE_PROBABILITY = """
SELECT DISTINCT decision_id, model_version, probability[2] AS prob_good, prediction
FROM decisions WHERE probability IS NOT NULL
"""

DECISIONS_OF_CLASS = "SELECT * FROM decisions WHERE label = 1"

DECISION_PREVIEW = """
SELECT decision_id, model_version, label, prediction, probability[2] AS prob_good
FROM decisions ORDER BY decision_id LIMIT 10
"""

DECISION_ROC_CURVE = _SCORED + """,
c AS (
  SELECT model_version, p, count(*) FILTER (WHERE label = 1)::DOUBLE AS pos,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS neg
  FROM s GROUP BY model_version, p
),
r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         lead(pos) OVER o AS next_pos, lead(neg) OVER o AS next_neg,
         row_number() OVER o AS k,
         sum(pos) OVER (PARTITION BY model_version) AS total_pos,
         sum(neg) OVER (PARTITION BY model_version) AS total_neg
  FROM c
  WINDOW o AS (PARTITION BY model_version ORDER BY p DESC),
         w AS (PARTITION BY model_version ORDER BY p DESC ROWS UNBOUNDED PRECEDING)
),
kept AS (
  SELECT * FROM r
  WHERE total_pos > 0 AND total_neg > 0
    AND (k = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg)
)
SELECT model_version, 0 AS point_index, 'Infinity'::DOUBLE AS threshold, 0.0e0 AS fpr, 0.0e0 AS tpr
FROM (SELECT DISTINCT model_version FROM kept)
UNION ALL
SELECT model_version, (row_number() OVER (PARTITION BY model_version ORDER BY p DESC))::INTEGER,
       p, fp / total_neg, tp / total_pos
FROM kept
"""

DECISION_CURVE_AUC = """
WITH pts AS (""" + DECISION_ROC_CURVE + """),
steps AS (
  SELECT model_version, fpr, tpr,
         lag(fpr) OVER (PARTITION BY model_version ORDER BY point_index) AS fpr0,
         lag(tpr) OVER (PARTITION BY model_version ORDER BY point_index) AS tpr0
  FROM pts
)
SELECT model_version, count(*)::INTEGER AS n_points,
       coalesce(sum((fpr - fpr0) * (tpr + tpr0) / 2), 0) AS auc
FROM steps GROUP BY model_version
"""

DECISION_SCORE_HISTOGRAM = _SCORED + """,
rng AS (
  SELECT model_version, label,
         CASE WHEN min(p) = max(p) THEN min(p) - 0.5e0 ELSE min(p) END AS lo,
         CASE WHEN min(p) = max(p) THEN max(p) + 0.5e0 ELSE max(p) END AS hi
  FROM s GROUP BY model_version, label
),
v AS (
  SELECT s.model_version, s.label, s.p, rng.lo, rng.hi,
         least(greatest(CAST(floor((s.p - rng.lo) / (rng.hi - rng.lo) * 30) AS INTEGER), 0), 29) AS b0
  FROM s JOIN rng USING (model_version, label)
),
v1 AS (
  SELECT *, CASE WHEN p < b0 * ((hi - lo) / 30) + lo THEN b0 - 1 ELSE b0 END AS b1 FROM v
),
v2 AS (
  SELECT *, CASE WHEN b1 < 29 AND p >= (b1 + 1) * ((hi - lo) / 30) + lo THEN b1 + 1 ELSE b1 END AS b
  FROM v1
),
grid AS (SELECT model_version, label, lo, hi, range AS b FROM rng, range(30))
SELECT g.model_version, g.label, g.b::INTEGER AS bin,
       g.b * ((g.hi - g.lo) / 30) + g.lo AS bin_lower,
       CASE WHEN g.b = 29 THEN g.hi ELSE (g.b + 1) * ((g.hi - g.lo) / 30) + g.lo END AS bin_upper,
       count(v2.p)::BIGINT AS count
FROM grid g LEFT JOIN v2 ON v2.model_version = g.model_version AND v2.label = g.label AND v2.b = g.b
GROUP BY ALL
"""

CHAMPION_CHALLENGER_COMPARISON = """
WITH s AS (
  SELECT DISTINCT decision_id, model_version, label, probability[2] AS p,
         raw_prediction[2] AS m, prediction
  FROM decisions
  WHERE label IS NOT NULL AND probability IS NOT NULL AND probability[2] IS NOT NULL
    AND prediction IS NOT NULL AND decided_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
""" + _rank_auc("s", "model_version") + """,
per AS (
  SELECT a.model_version, a.n_rows, a.auc,
         (SELECT count(*) FILTER (WHERE prediction = label) / count(*) FROM s
          WHERE s.model_version = a.model_version) AS accuracy,
         (SELECT count(*) FILTER (WHERE prediction = 1) / count(*) FROM s
          WHERE s.model_version = a.model_version) AS approval_rate
  FROM auc a
)
SELECT model_version, n_rows, auc, accuracy, approval_rate,
       auc - (SELECT auc FROM per WHERE model_version = 'v1.4') AS auc_gap
FROM per
"""

DECISION_DAY_COUNTS = """
WITH d AS (
  SELECT DISTINCT decision_id, model_version, decided_at, label, prediction FROM decisions
  WHERE label IS NOT NULL AND prediction IS NOT NULL
)
SELECT model_version, CAST(decided_at AT TIME ZONE 'UTC' AS DATE) AS day, label, prediction,
       count(*)::BIGINT AS count
FROM d GROUP BY ALL
"""

INTAKE_COUNTS = """
WITH a AS (
  SELECT DISTINCT application_id, received_at, channel, applied_at,
         CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS day FROM applications
)
SELECT day, channel, count(*)::BIGINT AS versions,
       count(DISTINCT application_id)::BIGINT AS applications,
       count(*) FILTER (WHERE received_at > applied_at + INTERVAL 24 HOUR)::BIGINT AS late_versions
FROM a GROUP BY day, channel
"""

DECISION_CALIBRATION = _SCORED + """
SELECT model_version, band, band * 0.1e0 AS band_lower, (band + 1) * 0.1e0 AS band_upper,
       count(*)::BIGINT AS n_rows, avg(p) AS mean_prob_good, avg(label::DOUBLE) AS good_rate,
       avg(label::DOUBLE) - avg(p) AS gap
FROM (SELECT *, least(CAST(floor(p * 10) AS INTEGER), 9) AS band FROM s)
GROUP BY model_version, band
"""

SCORE_STABILITY_BY_MONTH = """
WITH d AS (
  SELECT DISTINCT decision_id, model_version, decided_at, probability[2] AS p
  FROM decisions WHERE probability IS NOT NULL
),
b AS (
  SELECT model_version, date_trunc('month', CAST(decided_at AT TIME ZONE 'UTC' AS DATE))::DATE AS month,
         least(CAST(floor(p * 10) AS INTEGER), 9) AS band
  FROM d
),
months AS (SELECT model_version, month, count(*) AS n_rows FROM b GROUP BY ALL),
shares AS (
  SELECT m.model_version, m.month, m.n_rows, g.band,
         greatest(coalesce((SELECT count(*) FROM b WHERE b.model_version = m.model_version
                             AND b.month = m.month AND b.band = g.band), 0) / m.n_rows, 1e-4) AS share
  FROM months m, (SELECT range AS band FROM range(10)) g
),
base AS (
  SELECT s.model_version, s.band, s.share AS base_share FROM shares s
  WHERE s.month = (SELECT min(month) FROM months m WHERE m.model_version = s.model_version)
)
SELECT s.model_version, s.month, s.n_rows::BIGINT AS n_rows,
       sum((s.share - base.base_share) * ln(s.share / base.base_share)) AS psi
FROM shares s JOIN base USING (model_version, band)
GROUP BY s.model_version, s.month, s.n_rows
"""
