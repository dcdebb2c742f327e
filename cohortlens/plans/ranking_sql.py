"""Reference SQL (DuckDB dialect) for the scoring and ranking jobs.

Each constant is a complete query over the study tables registered as views
under their table names; the tests run it in DuckDB and compare the rows with
the Spark job. The SQL restates the rules of each job independently of the
DataFrame code.
"""

# A finite decimal number: optional sign, digits, optional point with
# fraction digits, optional exponent; nothing else counts as a value.
VALUE_EXPR = ("CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
              "AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END")

LABELLED_HEADER_CTE = """
labelled_header AS (
  SELECT CAST(p.pos - 1 AS INTEGER) AS pos, h.vals[p.pos] AS gene_id
  FROM (SELECT DISTINCT vals FROM expr_labelled WHERE sample_id = 'PATIENT_ID') h,
       LATERAL (SELECT unnest(range(1, len(h.vals) + 1)) AS pos) p
)"""

UNLABELLED_HEADER_CTE = LABELLED_HEADER_CTE.replace("labelled_header", "unlabelled_header") \
    .replace("expr_labelled", "expr_unlabelled")

MEMBERSHIP_CTE = """
membership AS (
  SELECT CAST(cluster_id AS BIGINT) AS cluster_id, gene_id, count(*) AS copies
  FROM (SELECT cluster_id, unnest(string_split(coalesce(genes, ''), ';')) AS gene_id
        FROM gene_clusters
        WHERE regexp_full_match(cluster_id, '[0-9]+') AND organism = 'Human')
  WHERE gene_id <> ''
  GROUP BY 1, 2
)"""

SAMPLE_COHORTS_CTE = """
sample_cohorts AS (
  SELECT sample_id,
         CASE WHEN min(lbl) = max(lbl) THEN CASE WHEN min(lbl) = 1 THEN 'case' ELSE 'control' END
              ELSE 'conflict' END AS cohort,
         CASE WHEN min(lbl) = max(lbl) THEN min(lbl) END AS label,
         count(*) AS n_rows
  FROM (SELECT sample_id, CASE WHEN diagnosis IN ('4', '5') THEN 1 ELSE 0 END AS lbl
        FROM expr_labelled
        WHERE sample_id <> 'PATIENT_ID' AND diagnosis IN ('1', '4', '5'))
  GROUP BY 1
)"""

LABELLED_SCORES_CTE = f"""
{LABELLED_HEADER_CTE},
{MEMBERSHIP_CTE},
{SAMPLE_COHORTS_CTE},
cohort_cells AS (
  SELECT r.sample_id, c.cohort, CAST(p.pos - 1 AS INTEGER) AS pos,
         {VALUE_EXPR.format(c="r.vals[p.pos]")} AS value
  FROM expr_labelled r
  JOIN sample_cohorts c ON c.sample_id = r.sample_id AND c.cohort <> 'conflict',
       LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS pos) p
  WHERE r.sample_id <> 'PATIENT_ID' AND r.diagnosis IN ('1', '4', '5')
),
scores AS (
  SELECT x.sample_id, x.cohort, m.cluster_id,
         sum(m.copies * x.value) AS score, sum(m.copies) AS n_values
  FROM cohort_cells x
  JOIN labelled_header h ON h.pos = x.pos
  JOIN membership m ON m.gene_id = h.gene_id
  WHERE x.value IS NOT NULL
  GROUP BY 1, 2, 3
)"""

T_SCORES_CTE = f"""
{LABELLED_SCORES_CTE},
moments AS (
  SELECT cluster_id,
         count(score) FILTER (WHERE cohort = 'case') AS n_case,
         count(score) FILTER (WHERE cohort = 'control') AS n_control,
         avg(score) FILTER (WHERE cohort = 'case') AS case_mean,
         avg(score) FILTER (WHERE cohort = 'control') AS control_mean,
         var_pop(score) FILTER (WHERE cohort = 'case') AS case_var,
         var_pop(score) FILTER (WHERE cohort = 'control') AS control_var
  FROM scores GROUP BY 1
),
t_scores AS (
  SELECT cluster_id, n_case, n_control, case_mean, control_mean,
         sqrt(case_var) AS case_std, sqrt(control_var) AS control_std,
         sqrt(case_var / n_case + control_var / n_control) AS se,
         (case_mean - control_mean) / sqrt(case_var / n_case + control_var / n_control) AS t_score
  FROM moments
  WHERE n_case > 0 AND n_control > 0 AND case_var / n_case + control_var / n_control > 0
)"""

CLUSTER_SCORES_SQL = f"""WITH {LABELLED_SCORES_CTE}
SELECT sample_id, cohort, cluster_id, score, n_values FROM scores"""

COHORT_CLUSTER_STATS_SQL = f"""WITH {LABELLED_SCORES_CTE}
SELECT cluster_id, cohort, count(score) AS n, sum(score) AS total, avg(score) AS mean,
       var_pop(score) AS variance, sqrt(var_pop(score)) AS std
FROM scores GROUP BY 1, 2"""

CLUSTER_T_SCORES_SQL = f"""WITH {T_SCORES_CTE}
SELECT * FROM t_scores"""

UNTESTABLE_CLUSTERS_SQL = f"""WITH {T_SCORES_CTE}
SELECT cluster_id, n_case, n_control,
       CASE WHEN n_case = 0 OR n_control = 0 THEN 'missing_cohort' ELSE 'zero_error' END AS reason
FROM moments WHERE cluster_id NOT IN (SELECT cluster_id FROM t_scores)"""

RANK_CLUSTERS_SQL = f"""WITH {T_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(abs(t_score), 9) DESC, cluster_id) AS INTEGER) AS rank,
       cluster_id, t_score, case_mean, control_mean, case_std, control_std
FROM t_scores
ORDER BY round(abs(t_score), 9) DESC, cluster_id
LIMIT 20"""

RANK_CLUSTERS_ABOVE_THRESHOLD_SQL = f"""WITH {T_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY round(abs(t_score), 9) DESC, cluster_id) AS INTEGER) AS rank,
       cluster_id, t_score, case_mean, control_mean, case_std, control_std
FROM t_scores WHERE abs(t_score) > 3.5"""

UNLABELLED_CLUSTER_SCORES_SQL = f"""WITH {UNLABELLED_HEADER_CTE},
{MEMBERSHIP_CTE},
cells AS (
  SELECT r.sample_id, CAST(p.pos - 1 AS INTEGER) AS pos,
         {VALUE_EXPR.format(c="r.vals[p.pos]")} AS value
  FROM expr_unlabelled r, LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS pos) p
  WHERE r.sample_id <> 'PATIENT_ID'
)
SELECT x.sample_id, m.cluster_id, sum(m.copies * x.value) AS score, sum(m.copies) AS n_values
FROM cells x JOIN unlabelled_header h ON h.pos = x.pos JOIN membership m ON m.gene_id = h.gene_id
WHERE x.value IS NOT NULL
GROUP BY 1, 2"""
