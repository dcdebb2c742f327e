"""The ranking's report file, its explanation by gene, and quartiles of the submitted matrix."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cohortlens.plans import inputs, ranking


def test_report_reads_back_to_the_ranking(spark, sf001):
    lines = sorted(ranking.rank_clusters_report_file(spark, sf001).collect())
    ranked = ranking.rank_clusters(spark, sf001).orderBy("rank").collect()
    assert [(r.line_no, r.cluster_id, r.t_score) for r in lines] == [(r.rank, r.cluster_id, pytest.approx(r.t_score)) for r in ranked]
    assert all(r.line.count(",") == 5 and " " not in r.line and '"' not in r.line for r in lines)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_gene_parts_add_up_to_the_means(spark, folder, request):
    data = request.getfixturevalue(folder)
    parts = defaultdict(list)
    for r in ranking.ranked_cluster_gene_contributions(spark, data).collect():
        parts[r.rank, r.cluster_id].append(r)
    ranked = {(r.rank, r.cluster_id): r for r in ranking.rank_clusters(spark, data).collect()}
    assert parts.keys() == ranked.keys()
    for key, rows in parts.items():
        assert len({r.gene_id for r in rows}) == len(rows)
        assert sum(r.case_part for r in rows) == pytest.approx(ranked[key].case_mean, rel=1e-6)
        assert sum(r.control_part for r in rows) == pytest.approx(ranked[key].control_mean, rel=1e-6)
        assert sum(r.share for r in rows) == pytest.approx(1, rel=1e-6)


def test_unlabelled_quartiles_have_their_ranks(spark, sf001):
    values = defaultdict(list)
    for r in inputs.unlabelled_cells(spark, sf001).collect():
        values[r.gene_id].append(r.value)
    got = ranking.approx_gene_quantiles_unlabelled(spark, sf001).collect()
    assert {r.gene_id: r.n for r in got} == {gene: len(v) for gene, v in values.items()}
    for r in got:
        ordered = sorted(values[r.gene_id])
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            first = ordered.index(value) + 1
            last = first + ordered.count(value) - 1
            assert first - 0.01 * r.n - 1 <= q * r.n <= last + 0.01 * r.n + 1
