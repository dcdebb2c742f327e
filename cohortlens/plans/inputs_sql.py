"""Reference SQL (DuckDB dialect) for the input-parsing and quality jobs.

Each constant is a complete query over the study tables registered as views
under their names; the tests compare it with the Spark job.
"""

from .ranking_sql import (LABELLED_HEADER_CTE, MEMBERSHIP_CTE, SAMPLE_COHORTS_CTE,
                          UNLABELLED_HEADER_CTE, VALUE_EXPR)

LABELLED_GENE_HEADER_SQL = f"WITH {LABELLED_HEADER_CTE} SELECT pos, gene_id FROM labelled_header"

UNLABELLED_GENE_HEADER_SQL = f"WITH {UNLABELLED_HEADER_CTE} SELECT pos, gene_id FROM unlabelled_header"

LABELLED_CELLS_SQL = f"""WITH {LABELLED_HEADER_CTE},
cells AS (
  SELECT r.sample_id, r.diagnosis, CAST(p.pos - 1 AS INTEGER) AS pos,
         {VALUE_EXPR.format(c="r.vals[p.pos]")} AS value
  FROM expr_labelled r, LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS pos) p
  WHERE r.sample_id <> 'PATIENT_ID'
)
SELECT c.sample_id, c.diagnosis, c.pos, h.gene_id, c.value
FROM cells c JOIN labelled_header h ON h.pos = c.pos WHERE c.value IS NOT NULL"""

UNLABELLED_CELLS_SQL = f"""WITH {UNLABELLED_HEADER_CTE},
cells AS (
  SELECT r.sample_id, r.received_at, CAST(p.pos - 1 AS INTEGER) AS pos,
         {VALUE_EXPR.format(c="r.vals[p.pos]")} AS value
  FROM expr_unlabelled r, LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS pos) p
  WHERE r.sample_id <> 'PATIENT_ID'
)
SELECT c.sample_id, c.received_at, c.pos, h.gene_id, c.value
FROM cells c JOIN unlabelled_header h ON h.pos = c.pos WHERE c.value IS NOT NULL"""

CLUSTER_CATALOG_SQL = """
SELECT CAST(cluster_id AS BIGINT) AS cluster_id, organism,
       list_filter(string_split(coalesce(genes, ''), ';'), lambda g: g <> '') AS genes
FROM gene_clusters WHERE regexp_full_match(cluster_id, '[0-9]+')"""

CLUSTER_MEMBERSHIP_SQL = f"WITH {MEMBERSHIP_CTE} SELECT cluster_id, gene_id, copies FROM membership"

FEATURE_LIST_IDS_CTE = """
feature_list_ids AS (
  SELECT DISTINCT list_name, CAST(split_part(line, ',', 1) AS BIGINT) AS cluster_id
  FROM feature_lists WHERE regexp_full_match(split_part(line, ',', 1), '[0-9]+')
)"""

FEATURE_LIST_IDS_SQL = f"WITH {FEATURE_LIST_IDS_CTE} SELECT list_name, cluster_id FROM feature_list_ids"

FEATURE_INDEX_CTE = f"""{FEATURE_LIST_IDS_CTE},
feature_index AS (
  SELECT list_name, cluster_id,
         CAST(row_number() OVER (PARTITION BY list_name ORDER BY cluster_id) AS INTEGER) AS idx
  FROM feature_list_ids
)"""

FEATURE_INDEX_SQL = f"WITH {FEATURE_INDEX_CTE} SELECT list_name, cluster_id, idx FROM feature_index"

FEATURE_CLUSTER_MEMBERS_SQL = f"""WITH {FEATURE_LIST_IDS_CTE}, {MEMBERSHIP_CTE}
SELECT f.list_name, m.cluster_id, m.gene_id, m.copies
FROM membership m JOIN feature_list_ids f ON f.cluster_id = m.cluster_id"""

SAMPLE_COHORTS_SQL = f"""WITH {SAMPLE_COHORTS_CTE}
SELECT sample_id, cohort, CAST(label AS INTEGER) AS label, n_rows FROM sample_cohorts"""

FILL_MISSING_CODE_SQL = """
SELECT sample_id, CASE WHEN diagnosis = '' THEN 'NA' ELSE diagnosis END AS code
FROM expr_labelled WHERE sample_id <> 'PATIENT_ID'"""

REPEATED_SAMPLES_SQL = """
SELECT sample_id, count(*) AS n_rows, count(DISTINCT (diagnosis, vals)) AS n_distinct,
       list_sort(list_distinct(list(diagnosis))) AS codes,
       bool_or(diagnosis IN ('4', '5')) AND bool_or(diagnosis = '1') AS conflict
FROM expr_labelled WHERE sample_id <> 'PATIENT_ID'
GROUP BY 1 HAVING count(*) >= 2"""

SAMPLE_CENSUS_SQL = """
SELECT diagnosis,
       CASE WHEN diagnosis IN ('4', '5') THEN 'case' WHEN diagnosis = '1' THEN 'control'
            ELSE 'excluded' END AS cohort,
       count(*) AS rows, count(DISTINCT sample_id) AS samples
FROM expr_labelled WHERE sample_id <> 'PATIENT_ID' GROUP BY 1"""

EXCLUDED_SAMPLES_SQL = """
SELECT sample_id,
       CASE WHEN bool_or(diagnosis IN ('4', '5')) AND bool_or(diagnosis = '1') THEN 'conflict'
            ELSE 'excluded_code' END AS reason,
       list_sort(list_distinct(list(diagnosis))) AS codes
FROM expr_labelled WHERE sample_id <> 'PATIENT_ID'
GROUP BY 1
HAVING NOT (bool_or(diagnosis IN ('4', '5')) <> bool_or(diagnosis = '1'))"""

_HEADER_LEN = "(SELECT max(len(vals)) FROM expr_labelled WHERE sample_id = 'PATIENT_ID')"
_IS_VALUE = ("(regexp_full_match(c, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
             "AND isfinite(TRY_CAST(c AS DOUBLE)))")

MISSINGNESS_BY_SAMPLE_SQL = f"""
SELECT sample_id, count(*) AS rows,
       CAST(sum(least(len(vals), {_HEADER_LEN})) AS BIGINT) AS cells,
       CAST(sum(len(list_filter(vals[1:{_HEADER_LEN}], lambda c: NOT coalesce({_IS_VALUE}, false)))) AS BIGINT) AS missing,
       CASE WHEN sum(least(len(vals), {_HEADER_LEN})) > 0 THEN
         sum(len(list_filter(vals[1:{_HEADER_LEN}], lambda c: NOT coalesce({_IS_VALUE}, false))))
         / sum(least(len(vals), {_HEADER_LEN})) END AS missing_share
FROM expr_labelled WHERE sample_id <> 'PATIENT_ID' GROUP BY 1"""

MISSINGNESS_BY_GENE_SQL = f"""WITH {LABELLED_HEADER_CTE},
cells AS (
  SELECT CASE WHEN r.diagnosis IN ('4', '5') THEN 'case' ELSE 'control' END AS cohort,
         CAST(p.pos - 1 AS INTEGER) AS pos, r.vals[p.pos] AS c
  FROM expr_labelled r, LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS pos) p
  WHERE r.sample_id <> 'PATIENT_ID' AND r.diagnosis IN ('1', '4', '5')
),
per AS (
  SELECT pos, cohort, count(*) AS cells,
         count(*) FILTER (WHERE NOT coalesce({_IS_VALUE}, false)) AS missing
  FROM cells GROUP BY 1, 2
),
grid AS (
  SELECT h.pos, h.gene_id, c.cohort FROM labelled_header h, (VALUES ('case'), ('control')) c(cohort)
)
SELECT g.pos, g.gene_id, g.cohort, coalesce(p.cells, 0) AS cells, coalesce(p.missing, 0) AS missing,
       CASE WHEN p.cells > 0 THEN p.missing / p.cells END AS missing_share
FROM grid g LEFT JOIN per p ON p.pos = g.pos AND p.cohort = g.cohort"""

PANEL_DIFFERENCES_SQL = f"""WITH {LABELLED_HEADER_CTE}, {UNLABELLED_HEADER_CTE},
lab AS (SELECT gene_id, CAST(count(*) AS INTEGER) AS n FROM labelled_header GROUP BY 1),
unl AS (SELECT gene_id, CAST(count(*) AS INTEGER) AS n FROM unlabelled_header GROUP BY 1)
SELECT gene_id, 'labelled_only' AS side, n AS positions FROM lab WHERE gene_id NOT IN (SELECT gene_id FROM unl)
UNION ALL
SELECT gene_id, 'unlabelled_only', n FROM unl WHERE gene_id NOT IN (SELECT gene_id FROM lab)"""

UNMATCHED_CATALOG_GENES_SQL = f"""WITH {LABELLED_HEADER_CTE}, {MEMBERSHIP_CTE}
SELECT gene_id, count(DISTINCT cluster_id) AS n_clusters FROM membership
WHERE gene_id NOT IN (SELECT gene_id FROM labelled_header) GROUP BY 1"""

CLUSTER_PANEL_COVERAGE_SQL = f"""WITH {LABELLED_HEADER_CTE}, {MEMBERSHIP_CTE},
pos AS (SELECT gene_id, count(*) AS n_pos FROM labelled_header GROUP BY 1)
SELECT m.cluster_id, CAST(sum(m.copies) AS BIGINT) AS listings, count(*) AS distinct_genes,
       count(p.n_pos) AS panel_genes, CAST(coalesce(sum(p.n_pos * m.copies), 0) AS BIGINT) AS header_positions
FROM membership m LEFT JOIN pos p ON p.gene_id = m.gene_id GROUP BY 1"""

EXCLUDED_CLUSTERS_SQL = f"""WITH {LABELLED_HEADER_CTE}, {MEMBERSHIP_CTE},
parsed AS (
  SELECT CAST(cluster_id AS BIGINT) AS cluster_id, organism,
         len(list_filter(string_split(coalesce(genes, ''), ';'), lambda g: g <> '')) AS n_genes
  FROM gene_clusters WHERE regexp_full_match(cluster_id, '[0-9]+')
),
per_id AS (
  SELECT cluster_id, bool_or(organism = 'Human') AS any_human,
         bool_or(organism = 'Human' AND n_genes > 0) AS human_genes
  FROM parsed GROUP BY 1
),
matched AS (SELECT DISTINCT cluster_id FROM membership WHERE gene_id IN (SELECT gene_id FROM labelled_header))
SELECT cluster_id,
       CASE WHEN NOT any_human THEN 'not_human' WHEN NOT human_genes THEN 'no_genes' ELSE 'no_panel_gene' END AS reason
FROM per_id WHERE cluster_id NOT IN (SELECT cluster_id FROM matched)"""

CATALOG_QUALITY_REPORT_SQL = """
WITH lines AS (
  SELECT *, regexp_full_match(cluster_id, '[0-9]+') AS numeric,
         list_filter(string_split(coalesce(genes, ''), ';'), lambda g: g <> '') AS gl
  FROM gene_clusters
),
shared AS (
  SELECT count(*) AS n FROM (
    SELECT cluster_id FROM (SELECT DISTINCT cluster_id, source, organism, title, genes FROM gene_clusters)
    WHERE regexp_full_match(cluster_id, '[0-9]+') GROUP BY 1 HAVING count(*) >= 2)
)
SELECT * FROM (VALUES
  ('lines', (SELECT count(*) FROM lines)),
  ('non_numeric_ids', (SELECT count(*) FROM lines WHERE NOT numeric)),
  ('human_lines', (SELECT count(*) FROM lines WHERE organism = 'Human')),
  ('other_organism_lines', (SELECT count(*) FROM lines WHERE numeric AND organism IS DISTINCT FROM 'Human')),
  ('empty_gene_lists', (SELECT count(*) FROM lines WHERE numeric AND len(gl) = 0)),
  ('repeated_lines', (SELECT count(*) FROM gene_clusters)
       - (SELECT count(*) FROM (SELECT DISTINCT cluster_id, source, organism, title, genes FROM gene_clusters))),
  ('shared_ids', (SELECT n FROM shared)),
  ('repeated_gene_lines', (SELECT count(*) FROM lines WHERE len(gl) > len(list_distinct(gl)))),
  ('trailing_separator', (SELECT count(*) FROM lines WHERE coalesce(ends_with(genes, ';'), false)))
) t("check", count)"""

_VALIDATE_COMMON = """
  ('header_rows', (SELECT count(*) FROM {t} WHERE sample_id = 'PATIENT_ID')),
  ('header_variants', (SELECT count(DISTINCT vals) FROM {t} WHERE sample_id = 'PATIENT_ID')),
  ('data_rows', (SELECT count(*) FROM {t} WHERE sample_id <> 'PATIENT_ID')),
  ('short_rows', (SELECT count(*) FROM {t} WHERE sample_id <> 'PATIENT_ID' AND len(vals) < {h})),
  ('long_rows', (SELECT count(*) FROM {t} WHERE sample_id <> 'PATIENT_ID' AND len(vals) > {h})),
  ('blank_cells', (SELECT coalesce(sum(len(list_filter(vals[1:{h}], lambda c: c = ''))), 0)
                   FROM {t} WHERE sample_id <> 'PATIENT_ID')),
  ('junk_cells', (SELECT coalesce(sum(len(list_filter(vals[1:{h}], lambda c: c IS NULL OR (c <> '' AND NOT coalesce({v}, false))))), 0)
                  FROM {t} WHERE sample_id <> 'PATIENT_ID'))"""

VALIDATE_LABELLED_MATRIX_SQL = f"""
SELECT "check", CAST(count AS BIGINT) AS count FROM (VALUES
{_VALIDATE_COMMON.format(t='expr_labelled', h=_HEADER_LEN, v=_IS_VALUE)},
  ('excluded_code_rows', (SELECT count(*) FROM expr_labelled
                          WHERE sample_id <> 'PATIENT_ID' AND diagnosis NOT IN ('1', '4', '5'))),
  ('conflict_samples', (SELECT count(*) FROM (
       SELECT sample_id FROM expr_labelled WHERE sample_id <> 'PATIENT_ID' AND diagnosis IN ('1', '4', '5')
       GROUP BY 1 HAVING bool_or(diagnosis = '1') AND bool_or(diagnosis IN ('4', '5'))))),
  ('repeated_rows', (SELECT count(*) FROM expr_labelled WHERE sample_id <> 'PATIENT_ID')
       - (SELECT count(*) FROM (SELECT DISTINCT sample_id, diagnosis, vals FROM expr_labelled
                                WHERE sample_id <> 'PATIENT_ID')))
) t("check", count)"""

_UNL_HEADER_LEN = _HEADER_LEN.replace("expr_labelled", "expr_unlabelled")

VALIDATE_UNLABELLED_MATRIX_SQL = f"""
SELECT "check", CAST(count AS BIGINT) AS count FROM (VALUES
{_VALIDATE_COMMON.format(t='expr_unlabelled', h=_UNL_HEADER_LEN, v=_IS_VALUE)},
  ('resubmitted_samples', (SELECT count(*) FROM (SELECT sample_id FROM expr_unlabelled
       WHERE sample_id <> 'PATIENT_ID' GROUP BY 1 HAVING count(*) > 1))),
  ('missing_time', (SELECT count(*) FROM expr_unlabelled WHERE sample_id <> 'PATIENT_ID' AND received_at IS NULL))
) t("check", count)"""

QUARANTINE_LABELLED_ROWS_SQL = f"""
WITH conflicts AS (
  SELECT sample_id FROM expr_labelled WHERE sample_id <> 'PATIENT_ID' AND diagnosis IN ('1', '4', '5')
  GROUP BY 1 HAVING bool_or(diagnosis = '1') AND bool_or(diagnosis IN ('4', '5'))
), tagged AS (
  SELECT sample_id, diagnosis,
         CASE WHEN len(vals) <> {_HEADER_LEN} THEN 'ragged'
              WHEN sample_id IN (SELECT sample_id FROM conflicts) THEN 'conflict'
              WHEN len(list_filter(vals[1:{_HEADER_LEN}], lambda c: c IS NULL OR (c <> '' AND NOT coalesce({_IS_VALUE}, false)))) > 0
                THEN 'junk' END AS reason
  FROM expr_labelled WHERE sample_id <> 'PATIENT_ID'
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""
