"""The tables of one study folder and the derived inputs every job shares."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import materialize, table_path
from ..operators import scoring
from ..sources import catalog, feature_lists, matrix, text_tables


@dataclass
class Study:
    """Lazy access to a study's tables inside ``data_dir``.

    Parquet tables: expr_labelled, expr_unlabelled, gene_clusters, feature_lists,
    training_libsvm, gbt_models, gbt_nodes. The first four may be text instead.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        path = table_path(self.data_dir, name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or name not in text_tables.READERS:
                raise
        return text_tables.READERS[name](self.spark, path.removesuffix(".parquet") + ".csv")

    @property
    def labelled(self) -> DataFrame:
        return self.table("expr_labelled")

    @property
    def unlabelled(self) -> DataFrame:
        return self.table("expr_unlabelled")

    @property
    def gene_clusters(self) -> DataFrame:
        return self.table("gene_clusters")

    @property
    def feature_lists(self) -> DataFrame:
        return self.table("feature_lists")

    @property
    def training_libsvm(self) -> DataFrame:
        return self.table("training_libsvm")

    @property
    def gbt_models(self) -> DataFrame:
        return self.table("gbt_models")

    @property
    def gbt_nodes(self) -> DataFrame:
        return self.table("gbt_nodes")

    @cached_property
    def labelled_check(self) -> matrix.HeaderCheck:
        """Header check of the labelled matrix; fails on a missing or inconsistent header."""
        return matrix.check_header(self.labelled)

    @cached_property
    def unlabelled_check(self) -> matrix.HeaderCheck:
        """Header check of the unlabelled matrix; fails on a missing or inconsistent header."""
        return matrix.check_header(self.unlabelled)

    @cached_property
    def labelled_header(self) -> DataFrame:
        """Checked (pos, gene_id) header of the labelled matrix."""
        self.labelled_check
        return materialize(matrix.gene_header(self.labelled, check=False))

    @cached_property
    def unlabelled_header(self) -> DataFrame:
        """Checked (pos, gene_id) header of the unlabelled matrix."""
        self.unlabelled_check
        return materialize(matrix.gene_header(self.unlabelled, check=False))

    @cached_property
    def cohort_rows(self) -> DataFrame:
        """Case/control rows of non-conflicting samples with their numeric key."""
        return scoring.cohort_rows(self.labelled)

    @cached_property
    def labelled_dictionary(self) -> DataFrame:
        """Checked (sk1, sk2, sample_id) of the case/control samples."""
        return scoring.sample_dictionary(self.cohort_rows)

    @cached_property
    def unlabelled_rows(self) -> DataFrame:
        return scoring.keyed_rows(self.unlabelled)

    @cached_property
    def unlabelled_dictionary(self) -> DataFrame:
        return scoring.sample_dictionary(self.unlabelled_rows)

    @cached_property
    def membership(self) -> DataFrame:
        return materialize(catalog.cluster_membership(self.gene_clusters))

    @cached_property
    def feature_index(self) -> DataFrame:
        return feature_lists.feature_index(self.feature_lists)

    def list_index(self, list_name: str) -> DataFrame:
        """(cluster_id, idx) of one stored feature list."""
        from pyspark.sql import functions as F
        return self.feature_index.where(F.col("list_name") == list_name).select("cluster_id", "idx")
