"""Reference SQL (DuckDB dialect) for the credit-model jobs that SQL can state.

Codes, feature vectors and scale factors follow from counts and sample
deviations over the training rows; only the regression itself needs an
iterative solver and has no entry here.
"""

_HASH_SPLIT = "CAST('0x' || substr(md5('split:' || CAST(application_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 75"

_TRAINING = f"""
WITH cur AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
),
labelled AS (SELECT *, {_HASH_SPLIT} AS is_train FROM cur WHERE label IS NOT NULL),
train AS (SELECT * FROM labelled WHERE is_train),
stacked AS (
  SELECT 'employment_type' AS column_name, employment_type AS category FROM train
  UNION ALL SELECT 'age_group', age_group FROM train
),
counted AS (
  SELECT column_name, category, count(*)::BIGINT AS count FROM stacked GROUP BY ALL
),
codes AS (
  SELECT column_name, category, count,
         (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, category) - 1)::DOUBLE AS code
  FROM counted WHERE category IS NOT NULL
  UNION ALL
  SELECT c.column_name, NULL, coalesce(n.count, 0),
         (SELECT count(*) FROM counted k WHERE k.column_name = c.column_name
            AND k.category IS NOT NULL)::DOUBLE
  FROM (SELECT DISTINCT column_name FROM stacked) c
  LEFT JOIN counted n ON n.column_name = c.column_name AND n.category IS NULL
),
extra AS (SELECT column_name, code FROM codes WHERE category IS NULL)
"""

CATEGORY_INDEX_CODES = _TRAINING + """
SELECT column_name, category, count, code FROM codes
"""


def _coded(source: str, emp: str = "employment_type", age: str = "age_group") -> str:
    return f"""
SELECT s.*,
  coalesce(e.code, (SELECT code FROM extra WHERE column_name = 'employment_type')) AS emp_code,
  coalesce(a.code, (SELECT code FROM extra WHERE column_name = 'age_group')) AS age_code
FROM {source} s
LEFT JOIN codes e ON e.column_name = 'employment_type' AND e.category = s.{emp}
LEFT JOIN codes a ON a.column_name = 'age_group' AND a.category = s.{age}
"""


_NUMERIC_PRESENT = """
  age IS NOT NULL AND income IS NOT NULL AND loan_amount IS NOT NULL
  AND credit_utilization IS NOT NULL AND NOT isnan(credit_utilization)
  AND repayment_history IS NOT NULL AND num_existing_loans IS NOT NULL
"""

_FEATURES = """[age::DOUBLE, income::DOUBLE, loan_amount::DOUBLE, credit_utilization,
  repayment_history::DOUBLE, num_existing_loans::DOUBLE, emp_code, age_code]"""

_REQUESTS = """
req AS (SELECT DISTINCT * FROM score_requests)
"""

REQUEST_CATEGORY_CODES = _TRAINING + "," + _REQUESTS + """,
coded AS (""" + _coded("req") + """)
SELECT request_id, employment_type, emp_code AS employment_code, age_group, age_code AS age_group_code
FROM coded
"""

FEATURE_VECTOR_ASSEMBLY = _TRAINING + """,
coded AS (""" + _coded("cur") + """)
SELECT application_id, """ + _FEATURES + """ AS features, label
FROM coded WHERE """ + _NUMERIC_PRESENT

_SCALES = """
kept AS (""" + _coded("train") + """),
dev AS (
  SELECT stddev_samp(age) AS s0, stddev_samp(income) AS s1, stddev_samp(loan_amount) AS s2,
         stddev_samp(credit_utilization) AS s3, stddev_samp(repayment_history) AS s4,
         stddev_samp(num_existing_loans) AS s5, stddev_samp(emp_code) AS s6,
         stddev_samp(age_code) AS s7
  FROM kept WHERE """ + _NUMERIC_PRESENT + """
),
scales AS (
  SELECT * FROM (
    SELECT 0 AS position, 'age' AS feature, s0 AS std FROM dev
    UNION ALL SELECT 1, 'income', s1 FROM dev
    UNION ALL SELECT 2, 'loan_amount', s2 FROM dev
    UNION ALL SELECT 3, 'credit_utilization', s3 FROM dev
    UNION ALL SELECT 4, 'repayment_history', s4 FROM dev
    UNION ALL SELECT 5, 'num_existing_loans', s5 FROM dev
    UNION ALL SELECT 6, 'employment_indexed', s6 FROM dev
    UNION ALL SELECT 7, 'age_group_indexed', s7 FROM dev
  )
)
"""

FEATURE_SCALE_FACTORS = _TRAINING + "," + _SCALES + """
SELECT position::INTEGER AS position, feature, std,
       CASE WHEN std = 0 THEN 0.0e0 ELSE 1.0e0 / std END AS scale
FROM scales
"""

SCALED_FEATURES = _TRAINING + "," + _SCALES + """,
coded AS (""" + _coded("labelled") + """),
sc AS (SELECT list(CASE WHEN std = 0 THEN 0.0e0 ELSE 1.0e0 / std END ORDER BY position) AS f FROM scales)
SELECT application_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
       [age * f[1], income * f[2], loan_amount * f[3], credit_utilization * f[4],
        repayment_history * f[5], num_existing_loans * f[6], emp_code * f[7], age_code * f[8]] AS scaled
FROM coded, sc WHERE """ + _NUMERIC_PRESENT

TRAIN_TEST_ROWS = _TRAINING + """
SELECT count(*) FILTER (WHERE is_train) AS train, count(*) FILTER (WHERE NOT is_train) AS test FROM labelled
"""

UNSCORABLE_REQUESTS = "WITH" + _REQUESTS + """
SELECT request_id, requested_at,
       list_filter([CASE WHEN age IS NULL THEN 'age' END,
                    CASE WHEN income IS NULL THEN 'income' END,
                    CASE WHEN loan_amount IS NULL THEN 'loan_amount' END,
                    CASE WHEN credit_utilization IS NULL OR isnan(credit_utilization)
                         THEN 'credit_utilization' END,
                    CASE WHEN repayment_history IS NULL THEN 'repayment_history' END,
                    CASE WHEN num_existing_loans IS NULL THEN 'num_existing_loans' END],
                   lambda x: x IS NOT NULL) AS missing_columns
FROM req
WHERE NOT (""" + _NUMERIC_PRESENT + ")"

REQUEST_FEATURE_DRIFT = _TRAINING + "," + _REQUESTS + """,
vals AS (
  SELECT 'training' AS source, age::DOUBLE AS age, income::DOUBLE AS income,
         loan_amount::DOUBLE AS loan_amount,
         CASE WHEN isnan(credit_utilization) THEN NULL ELSE credit_utilization END AS credit_utilization,
         repayment_history::DOUBLE AS repayment_history, num_existing_loans::DOUBLE AS num_existing_loans
  FROM train
  UNION ALL
  SELECT 'requests', age, income, loan_amount,
         CASE WHEN isnan(credit_utilization) THEN NULL ELSE credit_utilization END,
         repayment_history, num_existing_loans
  FROM req
),
long AS (
  UNPIVOT vals ON age, income, loan_amount, credit_utilization, repayment_history, num_existing_loans
  INTO NAME feature VALUE v
),
stats AS (
  SELECT feature,
         avg(v) FILTER (WHERE source = 'training') AS training_mean,
         stddev_samp(v) FILTER (WHERE source = 'training') AS training_std,
         avg(v) FILTER (WHERE source = 'requests') AS requests_mean,
         stddev_samp(v) FILTER (WHERE source = 'requests') AS requests_std
  FROM long GROUP BY feature
)
SELECT feature, training_mean, training_std, requests_mean, requests_std,
       (requests_mean - training_mean) / training_std AS mean_shift
FROM stats
"""
