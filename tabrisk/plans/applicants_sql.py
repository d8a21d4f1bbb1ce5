"""Reference SQL (DuckDB dialect) for the application-feed jobs.

Each constant computes, over views named after the tables, what the job
of the same name returns; tests compare the two.
"""

_CURRENT = """
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
"""

CURRENT_APPLICATIONS = _CURRENT + "SELECT * FROM cur"

APPLICANT_LABEL_DISTRIBUTION = _CURRENT + """
SELECT label, count(*)::BIGINT AS count FROM cur GROUP BY label
"""

APPLICANT_NUMERIC_SUMMARY = _CURRENT + """
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (
  SELECT 'income' AS column_name, income::DOUBLE AS v FROM cur
  UNION ALL SELECT 'loan_amount', loan_amount::DOUBLE FROM cur
  UNION ALL SELECT 'credit_utilization', credit_utilization FROM cur
  UNION ALL SELECT 'repayment_history', repayment_history::DOUBLE FROM cur
) GROUP BY column_name
"""

APPLICANT_MISSING_COUNTS = _CURRENT + """
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS missing FROM cur
UNION ALL SELECT 'income', count(*) FILTER (WHERE income IS NULL) FROM cur
UNION ALL SELECT 'loan_amount', count(*) FILTER (WHERE loan_amount IS NULL) FROM cur
UNION ALL SELECT 'credit_utilization',
  count(*) FILTER (WHERE credit_utilization IS NULL OR isnan(credit_utilization)) FROM cur
UNION ALL SELECT 'repayment_history', count(*) FILTER (WHERE repayment_history IS NULL) FROM cur
UNION ALL SELECT 'num_existing_loans', count(*) FILTER (WHERE num_existing_loans IS NULL) FROM cur
"""

APPLICANT_FEATURE_PROJECTION = _CURRENT + """
SELECT application_id, age, income, loan_amount, credit_utilization, repayment_history,
       num_existing_loans, employment_type, age_group, label
FROM cur
"""

APPLICANT_AGE_BAND = _CURRENT + """
SELECT application_id, age, band AS age_band, age_group = band AS matches
FROM (SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 'Young'
                     WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS band FROM cur)
"""

EMPLOYMENT_POINTS = _CURRENT + """
SELECT application_id, employment_type,
       CASE WHEN employment_type = 'Salaried' THEN 0.8e0
            WHEN employment_type = 'Self-Employed' THEN 0.2e0 ELSE -1.0e0 END AS points
FROM cur
"""

APPLICANT_LATENT_SCORE = _CURRENT + """
SELECT application_id,
       3e-5 * income - 5e-6 * loan_amount - 1.5e0 * credit_utilization
       + 0.4e0 * repayment_history - 0.3e0 * num_existing_loans
       + CASE WHEN employment_type = 'Salaried' THEN 0.8e0
              WHEN employment_type = 'Self-Employed' THEN 0.2e0 ELSE -1.0e0 END AS latent
FROM cur
"""

MEDIAN_SPLIT_LABEL = """
WITH s AS (""" + APPLICANT_LATENT_SCORE + """),
valid AS (SELECT * FROM s WHERE latent IS NOT NULL AND NOT isnan(latent)),
ranked AS (SELECT latent, row_number() OVER (ORDER BY latent) - 1 AS r, count(*) OVER () AS n
           FROM valid),
m AS (SELECT (min(latent) FILTER (WHERE r = (n - 1) // 2)
              + min(latent) FILTER (WHERE r = n // 2)) / 2 AS med FROM ranked)
SELECT application_id, latent, CASE WHEN latent > med THEN 1 ELSE 0 END AS median_label
FROM valid, m
"""

APPLICANT_PREVIEW = _CURRENT + "SELECT * FROM cur ORDER BY application_id LIMIT 5"

LABEL_RATE_BY_BROKER = _CURRENT + """
SELECT broker_id, count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE label = 1)::BIGINT AS good,
       count(*) FILTER (WHERE label = 0)::BIGINT AS bad,
       count(*) FILTER (WHERE label = 1) / count(*) AS good_rate
FROM cur WHERE label IS NOT NULL AND broker_id IS NOT NULL GROUP BY broker_id
"""

NUMERIC_SUMMARY_BY_LABEL = _CURRENT + """
SELECT label, column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (
  SELECT label, 'income' AS column_name, income::DOUBLE AS v FROM cur
  UNION ALL SELECT label, 'loan_amount', loan_amount::DOUBLE FROM cur
  UNION ALL SELECT label, 'credit_utilization', credit_utilization FROM cur
  UNION ALL SELECT label, 'repayment_history', repayment_history::DOUBLE FROM cur
) WHERE label IS NOT NULL GROUP BY label, column_name
"""

MISSING_COUNTS_BY_CHANNEL = _CURRENT + """
SELECT channel, column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE miss)::BIGINT AS missing
FROM (
  SELECT channel, 'age' AS column_name, age IS NULL AS miss FROM cur
  UNION ALL SELECT channel, 'income', income IS NULL FROM cur
  UNION ALL SELECT channel, 'loan_amount', loan_amount IS NULL FROM cur
  UNION ALL SELECT channel, 'credit_utilization',
    credit_utilization IS NULL OR isnan(credit_utilization) FROM cur
  UNION ALL SELECT channel, 'repayment_history', repayment_history IS NULL FROM cur
  UNION ALL SELECT channel, 'num_existing_loans', num_existing_loans IS NULL FROM cur
) GROUP BY channel, column_name
"""

LABEL_RATE_BY_AGE_BAND = _CURRENT + """
SELECT age_band, count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE label = 1)::BIGINT AS good,
       count(*) FILTER (WHERE label = 1) / count(*) AS good_rate
FROM (SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 'Young'
                     WHEN age < 50 THEN 'Middle' ELSE 'Senior' END AS age_band
      FROM cur WHERE label IS NOT NULL)
GROUP BY age_band
"""

PROFILE_APPLICANTS = """
WITH summary AS (""" + APPLICANT_NUMERIC_SUMMARY + """),
missing AS (""" + APPLICANT_MISSING_COUNTS + """),
labels AS (""" + APPLICANT_LABEL_DISTRIBUTION + """)
SELECT 'shape' AS section, '*' AS column_name, 'rows' AS statistic,
       (SELECT count(DISTINCT application_id) FROM applications)::DOUBLE AS value
UNION ALL SELECT 'shape', '*', 'columns', 15.0e0
UNION ALL SELECT 'summary', column_name, 'count', count::DOUBLE FROM summary
UNION ALL SELECT 'summary', column_name, 'mean', mean FROM summary
UNION ALL SELECT 'summary', column_name, 'stddev', stddev FROM summary
UNION ALL SELECT 'summary', column_name, 'min', min FROM summary
UNION ALL SELECT 'summary', column_name, 'max', max FROM summary
UNION ALL SELECT 'missing', column_name, 'missing', missing::DOUBLE FROM missing
UNION ALL SELECT 'label', 'label', coalesce(label::VARCHAR, 'null'), count::DOUBLE FROM labels
"""

TRAIN_TEST_ASSIGNMENT = _CURRENT + """
SELECT application_id,
       CAST('0x' || substr(md5('split:' || CAST(application_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 75
         AS is_train,
       CAST(CAST('0x' || substr(md5('fold:' || CAST(application_id AS VARCHAR)), 1, 8) AS BIGINT) % 3
         AS INTEGER) AS fold
FROM cur
"""

APPLICATION_CORRECTIONS = """
WITH v AS (SELECT DISTINCT application_id, received_at, channel, income, loan_amount,
                  repayment_history, label FROM applications),
r AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at) AS first_rank,
         row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) AS last_rank,
         count(*) OVER (PARTITION BY application_id) AS versions
  FROM v
),
f AS (SELECT * FROM r WHERE first_rank = 1),
l AS (SELECT * FROM r WHERE last_rank = 1)
SELECT l.channel, count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE l.versions > 1)::BIGINT AS revised,
       count(*) FILTER (WHERE f.income IS DISTINCT FROM l.income)::BIGINT AS income_changed,
       count(*) FILTER (WHERE f.loan_amount IS DISTINCT FROM l.loan_amount)::BIGINT AS loan_amount_changed,
       count(*) FILTER (WHERE f.repayment_history IS DISTINCT FROM l.repayment_history)::BIGINT
         AS repayment_history_changed,
       count(*) FILTER (WHERE f.label IS DISTINCT FROM l.label)::BIGINT AS label_changed
FROM f JOIN l USING (application_id)
GROUP BY l.channel
"""
