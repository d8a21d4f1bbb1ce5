"""Reference SQL (DuckDB dialect) for the audits and the cleaning that SQL can state."""

_CURRENT = """
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
"""

APPROVAL_FAIRNESS_BY_AGE = _CURRENT + """
, logged AS (
  SELECT DISTINCT decision_id, application_id, model_version, prediction, label
  FROM decisions WHERE prediction IS NOT NULL
),
bands AS (
  SELECT model_version,
         CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS age_band,
         count(*) AS decisions, count(*) FILTER (WHERE prediction = 1) AS approved,
         count(*) FILTER (WHERE logged.label = 1) AS good,
         count(*) FILTER (WHERE logged.label = 1 AND prediction = 1) AS good_approved
  FROM logged JOIN cur USING (application_id) WHERE age IS NOT NULL GROUP BY ALL
)
SELECT model_version, age_band, decisions, approved, approved / decisions AS approval_rate,
       (approved / decisions) / nullif(max(approved / decisions) OVER (PARTITION BY model_version), 0),
       good, good_approved / nullif(good, 0)
FROM bands
"""

FEATURE_INFORMATION_VALUE = _CURRENT + """
, labelled AS (SELECT * FROM cur WHERE label IS NOT NULL),
numbers AS (
  SELECT * FROM (
    SELECT label, age::DOUBLE AS age, income::DOUBLE AS income, loan_amount::DOUBLE AS loan_amount,
           credit_utilization, repayment_history::DOUBLE AS repayment_history,
           num_existing_loans::DOUBLE AS num_existing_loans FROM labelled
  ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
    age, income, loan_amount, credit_utilization, repayment_history, num_existing_loans))
),
binned AS (
  SELECT feature, label, ((10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1))
                          // count(*) OVER (PARTITION BY feature))::VARCHAR AS bin
  FROM numbers WHERE value IS NOT NULL AND NOT isnan(value)
  UNION ALL SELECT feature, label, NULL FROM numbers WHERE value IS NULL OR isnan(value)
  UNION ALL SELECT 'employment_type', label, employment_type FROM labelled
  UNION ALL SELECT 'age_group', label, age_group FROM labelled
),
bins AS (
  SELECT feature, bin, count(*) FILTER (WHERE label = 1) AS good, count(*) FILTER (WHERE label = 0) AS bad
  FROM binned GROUP BY ALL
),
shares AS (
  SELECT *, nullif(sum(good) OVER (PARTITION BY feature), 0) AS g, nullif(sum(bad) OVER (PARTITION BY feature), 0) AS b
  FROM bins
),
weighed AS (SELECT *, ln(((good + 0.5) / g) / ((bad + 0.5) / b)) AS woe FROM shares)
SELECT feature, bin, good, bad, woe, sum((good / g - bad / b) * woe) OVER (PARTITION BY feature) FROM weighed
"""

CLEAN_APPLICANT_TABLE = _CURRENT + r"""
, plain AS (
  SELECT *, translate(regexp_replace(employment_type,
      '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\p{Pd}]', '', 'g'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind,
    CASE WHEN age BETWEEN 21 AND 64 THEN age END AS clean_age
  FROM cur
)
SELECT application_id, clean_age,
       CASE WHEN income BETWEEN 15000 AND 149999 THEN income END,
       CASE WHEN loan_amount BETWEEN 5000 AND 79999 THEN loan_amount END,
       CASE WHEN credit_utilization BETWEEN 0.05::DOUBLE AND 0.95::DOUBLE THEN credit_utilization END,
       CASE WHEN repayment_history BETWEEN 0 AND 9 THEN repayment_history END,
       CASE WHEN num_existing_loans BETWEEN 0 AND 5 THEN num_existing_loans END,
       CASE kind WHEN 'salaried' THEN 'Salaried' WHEN 'selfemployed' THEN 'Self-Employed'
                 WHEN 'unemployed' THEN 'Unemployed' END,
       CASE WHEN clean_age < 30 THEN 'Young' WHEN clean_age < 50 THEN 'Middle' WHEN clean_age >= 50 THEN 'Senior' END,
       label
FROM plain
"""

MATCHED_OUTCOMES = _CURRENT + """
SELECT DISTINCT decision_id, model_version, decided_at, prediction, cur.label, prediction = cur.label
FROM decisions JOIN cur USING (application_id) WHERE cur.label IS NOT NULL
"""
