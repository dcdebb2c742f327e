"""Jobs that apply saved tree ensembles and train, save and evaluate new ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CASE, md5_fold
from ..operators import boosting, features, scoring, stats, trees
from ..operators.calibration import with_probability
from ..operators.joins import join_lookup
from ..session import work_dir
from ..sources import libsvm, matrix, model_folders
from ..sources.feature_lists import index_from_ids
from .features import labelled_list_scores, labelled_vectors, training_vectors, unlabelled_vectors
from .ranking import ranking_for
from .sinks import write_libsvm, write_predictions, write_ranking
from .study import Study

LIBSVM_WIDTH = 20
FOLD_SEED = 42
# Sweep settings evaluated at once; each also fits its folds concurrently.
SWEEP_WORKERS = 3


# ---------------------------------------------------------------- saved models

def _ensemble(study: Study, model_name: str) -> tuple[trees.Ensemble, str]:
    ens = trees.load_ensemble(study.gbt_models, study.gbt_nodes, model_name)
    return ens, trees.model_feature_list(study.gbt_models, model_name)


def model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved tree: weight, size, depth and the features it splits on."""
    study = Study(spark, data_dir)
    return trees.model_trees(study.gbt_models, study.gbt_nodes)


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clusters each saved model splits on, how often and with what weight."""
    study = Study(spark, data_dir)
    return trees.model_feature_usage(study.gbt_models, study.gbt_nodes, study.feature_index)


def libsvm_points(spark: SparkSession, data_dir: str, width: int = LIBSVM_WIDTH) -> DataFrame:
    """Valid LibSVM lines as (label, features) with absent indices 0.0."""
    return libsvm.libsvm_points(Study(spark, data_dir).training_libsvm, width).select("label", "features")


def quarantine_libsvm_lines(spark: SparkSession, data_dir: str, width: int = LIBSVM_WIDTH,
                            out_dir: str | None = None) -> DataFrame:
    """Invalid LibSVM lines with the first reason each fails; written apart from valid points."""
    lines = Study(spark, data_dir).training_libsvm
    out = out_dir or work_dir(spark, "quarantine_libsvm_lines")
    classified = libsvm.classify_lines(lines, width).select("line", "reason")
    classified.write.mode("overwrite").partitionBy("reason").parquet(out)
    return spark.read.schema(classified.schema).parquet(out).where(F.col("reason").isNotNull()).select("line", "reason")


def predict_libsvm_given_model(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i") -> DataFrame:
    """Margin and hard class of every valid LibSVM point under a saved ensemble."""
    study = Study(spark, data_dir)
    ens, _ = _ensemble(study, model_name)
    points = libsvm.libsvm_points(study.training_libsvm, LIBSVM_WIDTH)
    return trees.score(points, ens).select("label", "margin", "prediction")


def labelled_predictions(study: Study, model_name: str) -> DataFrame:
    ens, list_name = _ensemble(study, model_name)
    vectors = labelled_vectors(study, study.list_index(list_name))
    return trees.score(vectors, ens).select("sample_id", "label", "margin", "prediction")


def labelled_predictions_given_model(spark: SparkSession, data_dir: str,
                                     model_name: str = "gbt_top20_10i") -> DataFrame:
    """Every labelled case/control sample scored with a saved ensemble."""
    return labelled_predictions(Study(spark, data_dir), model_name)


def folds_of(study: Study, k: int, seed: int = FOLD_SEED) -> DataFrame:
    cohorts = scoring.sample_cohorts(study.labelled)
    return (cohorts.where(F.col("cohort").isin("case", "control"))
            .select("sample_id", md5_fold(F.col("sample_id"), seed, k).alias("fold")))


def fold_errors(study: Study, model_name: str, k: int) -> DataFrame:
    preds = labelled_predictions(study, model_name).join(folds_of(study, k), "sample_id")
    return boosting.confusion(preds, ["fold"]).select(
        "fold", "n", "errors", "tp", "tn", "fp", "fn", "error_rate")


def fold_errors_given_model(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                            k: int = 3) -> DataFrame:
    """Per fold: held-out errors and confusion cells of a saved model on labelled samples."""
    return fold_errors(Study(spark, data_dir), model_name, k)


def cv_accuracy_given_model(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                            k: int = 3) -> DataFrame:
    """1 - unweighted mean of fold error rates and summed confusion counts of a saved model."""
    per_fold = fold_errors(Study(spark, data_dir), model_name, k).checkpoint(eager=True)
    return boosting.summarize_folds(per_fold, k)


def classify(study: Study, model_name: str) -> DataFrame:
    ens, list_name = _ensemble(study, model_name)
    vectors = unlabelled_vectors(study, study.list_index(list_name))
    return trees.score(vectors, ens).select("sample_id", "margin", "prediction")


def classify_samples(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                     out_dir: str | None = None) -> DataFrame:
    """Diagnose unlabelled samples with a saved ensemble; writes sample_id,prediction lines."""
    study = Study(spark, data_dir)
    predictions = classify(study, model_name).checkpoint(eager=True)
    write_predictions(predictions, out_dir or work_dir(spark, "classify_samples"))
    return predictions


def classify_with_probability(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i") -> DataFrame:
    """Diagnose unlabelled samples with a probability of disease, learned from how known patients scored."""
    study = Study(spark, data_dir)
    return with_probability(classify(study, model_name), labelled_predictions(study, model_name))


def margins_unlabelled_given_model(spark: SparkSession, data_dir: str,
                                   model_name: str = "gbt_top20_10i") -> DataFrame:
    """Margin distribution of a saved model's unlabelled predictions, per predicted class."""
    preds = classify(Study(spark, data_dir), model_name)
    return preds.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"), F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"), F.avg("margin").alias("mean_margin"))


def roundtrip_classify_cohorts(spark: SparkSession, data_dir: str, model_name: str = "gbt_top20_10i",
                               out_dir: str | None = None) -> DataFrame:
    """Export cohorts as text, classify each export as unlabelled, compare with the truth."""
    from .features import export_cohorts

    study = Study(spark, data_dir)
    out = out_dir or work_dir(spark, "roundtrip_classify_cohorts")
    export_cohorts(spark, data_dir, out_dir=out)
    ens, list_name = _ensemble(study, model_name)
    index = study.list_index(list_name)
    membership = join_lookup(study.membership, index.select("cluster_id"), "cluster_id", "left_semi")
    results = []
    for cohort in (CASE, "control"):
        exported = matrix.read_text_matrix(spark, f"{out}/cohort={cohort}", labelled=False)
        header = matrix.gene_header(exported)
        scores = scoring.unlabelled_scores(exported, header, membership)
        vectors = features.feature_vectors(scores, index, ["sample_id"])
        expected = 1.0 if cohort == CASE else 0.0
        results.append(trees.score(vectors, ens).agg(
            F.lit(cohort).alias("cohort"), F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == 1.0).alias("predicted_case"),
            F.count_if(F.col("prediction") == expected).alias("agree")))
    return results[0].unionByName(results[1])


def compare_saved_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each saved model tells known cases from controls: confusion counts, accuracy and AUC.

    Every model is saved as a folder under ``out_dir`` and loaded from there.
    The labelled samples are scored once, in all clusters that any model reads.
    """
    study = Study(spark, data_dir)
    out = out_dir or work_dir(spark, "compare_saved_models")
    found = study.gbt_models.orderBy("model_name").collect()
    loaded = {}
    for number, row in enumerate(found):
        model_folders.save_model(study.gbt_nodes.where(F.col("model_name") == row["model_name"]), row["metadata"],
                                 row["feature_list"], f"{out}/{number}")
        loaded[row["model_name"]] = model_folders.load_model(spark, f"{out}/{number}")
    lists = {list_name for _, list_name in loaded.values()}
    read = study.feature_index.where(F.col("list_name").isin(*lists)).select("cluster_id").distinct()
    scores = labelled_list_scores(study, read).checkpoint(eager=True)
    vectors = {name: training_vectors(scores, study.list_index(name), study.labelled_dictionary).checkpoint(eager=True)
               for name in lists}
    scored = _union([trees.score(vectors[list_name], model).select(F.lit(name).alias("model_name"), "label", "margin", "prediction")
                     for name, (model, list_name) in loaded.items()]).checkpoint(eager=True)
    counts = boosting.confusion(scored, ["model_name"])
    return (study.gbt_models.select("model_name").join(counts, "model_name", "left")
            .join(boosting.ranking_quality(scored, ["model_name"]), "model_name", "left")
            .select("model_name", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n", "tp", "tn", "fp", "fn")],
                    (1 - F.col("error_rate")).alias("accuracy"), "auc"))


# ---------------------------------------------------------------- training

def _valid_points(study: Study) -> DataFrame:
    return libsvm.libsvm_points(study.training_libsvm, LIBSVM_WIDTH)


def _tree_table(spark: SparkSession, model: GBTClassificationModel, train_accuracy: float) -> DataFrame:
    rows = [(t, w, n, d, train_accuracy) for t, w, n, d in boosting.tree_rows(model)]
    return spark.createDataFrame(
        rows, "tree_id int, weight double, n_nodes int, depth int, train_accuracy double")


def _save_and_reload(model: GBTClassificationModel, path: str) -> GBTClassificationModel:
    model.write().overwrite().save(path)
    return GBTClassificationModel.load(path)


def train_and_save(spark: SparkSession, data_dir: str, iterations: int = boosting.DEFAULT_ITERATIONS,
                   out_dir: str | None = None) -> DataFrame:
    """Train on the valid LibSVM points, save the model and summarise its trees.

    train_accuracy is measured with the reloaded model.
    """
    study = Study(spark, data_dir)
    points = _valid_points(study).select("label", "features").checkpoint(eager=True)
    model = boosting.fit(points, iterations)
    out = out_dir or work_dir(spark, "train_and_save")
    reloaded = _save_and_reload(model, f"{out}/model")
    acc = boosting.accuracy(boosting.predict(reloaded, points))
    return _tree_table(spark, reloaded, acc)


def model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, save, reload and confirm both models predict every valid point alike."""
    study = Study(spark, data_dir)
    points = _valid_points(study).select("label", "features").checkpoint(eager=True)
    model = boosting.fit(points)
    out = out_dir or work_dir(spark, "model_round_trip")
    reloaded = _save_and_reload(model, f"{out}/model")
    first = (boosting.predict(model, points)
             .select("label", "features", F.col("prediction").alias("first")))
    both = boosting.predict(reloaded, first).select("first", "prediction")
    n_trees = len(reloaded.trees)
    return both.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("first") != F.col("prediction")).alias("mismatches"),
                    F.lit(n_trees).cast("int").alias("trees"))


def evaluate_libsvm(study: Study, k: int, iterations: int) -> DataFrame:
    points = _valid_points(study).withColumn("fold", md5_fold(F.col("line"), FOLD_SEED, k))
    held = boosting.cross_validate(points, k, iterations)
    return boosting.summarize_folds(boosting.confusion(held, ["fold"]).checkpoint(eager=True), k)


def evaluate_classifier(spark: SparkSession, data_dir: str, k: int = 3,
                        iterations: int = boosting.DEFAULT_ITERATIONS) -> DataFrame:
    """k-fold cross-validated accuracy and confusion counts on the LibSVM points."""
    return evaluate_libsvm(Study(spark, data_dir), k, iterations)


def iteration_sweep_evaluation(spark: SparkSession, data_dir: str,
                               iterations: tuple[int, ...] = (10, 50, 100), k: int = 3) -> DataFrame:
    """Cross-validated accuracy on the LibSVM points for several iteration counts."""
    study = Study(spark, data_dir)

    def one(it: int) -> DataFrame:
        return evaluate_libsvm(study, k, it).select(F.lit(it).cast("int").alias("iterations"),
                                                     "n", "accuracy", "tp", "tn", "fp", "fn")

    return _union(_sweep(one, iterations))


def _sweep(one, values) -> list[DataFrame]:
    """Run ``one`` for every sweep value from a small thread pool.

    Each call trains and evaluates its own models (eager Spark jobs); running
    the values side by side lets their small jobs share the cluster's slots.
    Results keep the order of ``values``.
    """
    with ThreadPoolExecutor(max_workers=min(len(values), SWEEP_WORKERS)) as pool:
        return list(pool.map(one, values))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_classifier(spark: SparkSession, data_dir: str, list_name: str = "top20",
                     out_dir: str | None = None) -> DataFrame:
    """Train on vectors built from the labelled matrix; save the model with its cluster index."""
    study = Study(spark, data_dir)
    index = study.list_index(list_name)
    vectors = labelled_vectors(study, index).checkpoint(eager=True)
    model = boosting.fit(vectors)
    out = out_dir or work_dir(spark, "train_classifier")
    reloaded = _save_and_reload(model, f"{out}/model")
    index.write.mode("overwrite").parquet(f"{out}/feature_index")
    acc = boosting.accuracy(boosting.predict(reloaded, vectors))
    return _tree_table(spark, reloaded, acc)


def _cv_vectors(study: Study, vectors: DataFrame, k: int) -> DataFrame:
    return vectors.join(folds_of(study, k), "sample_id")


def cross_validate_built_features(spark: SparkSession, data_dir: str, list_name: str = "top20",
                                  k: int = 3) -> DataFrame:
    """k-fold cross-validation of boosted trees on vectors built from the labelled matrix."""
    study = Study(spark, data_dir)
    vectors = labelled_vectors(study, study.list_index(list_name))
    held = boosting.cross_validate(_cv_vectors(study, vectors, k), k)
    return boosting.summarize_folds(boosting.confusion(held, ["fold"]).checkpoint(eager=True), k)


def _selected_vectors(study: Study, k_clusters: int) -> tuple[DataFrame, DataFrame]:
    """The best-ranked clusters and the labelled vectors over them; other scores are never stored."""
    ranking = ranking_for(study, k_clusters).checkpoint(eager=True)
    return ranking, labelled_vectors(study, index_from_ids(ranking.select("cluster_id")))


def select_train_evaluate(spark: SparkSession, data_dir: str, k_clusters: int = 20, k: int = 3,
                          out_dir: str | None = None) -> DataFrame:
    """Rank clusters, build vectors over the top k, then cross-validate boosted trees."""
    study = Study(spark, data_dir)
    ranking, vectors = _selected_vectors(study, k_clusters)
    out = out_dir or work_dir(spark, "select_train_evaluate")
    write_ranking(ranking, f"{out}/ranking")
    vectors = vectors.checkpoint(eager=True)
    write_libsvm(vectors, f"{out}/libsvm")
    held = boosting.cross_validate(_cv_vectors(study, vectors, k), k)
    summary = boosting.summarize_folds(boosting.confusion(held, ["fold"]).checkpoint(eager=True), k)
    return summary.select("n", "accuracy", "tp", "tn", "fp", "fn")


# Stands for all samples where others are named by the fold they leave out.
NO_FOLD = -1


class Sweep:
    """Cross-validation over the best-ranked clusters, for several numbers of them.

    The matrix is scored twice, whatever the number of settings: once for the
    rankings, on all samples or without one fold, and once for vectors over all
    clusters that any of them selects. Each setting then takes its own features.
    """

    def __init__(self, study: Study, largest: int, k: int, without: list[int]):
        self.k = k
        folds = folds_of(study, k).checkpoint(eager=True)
        present = {r["fold"] for r in folds.select("fold").distinct().collect()}
        if empty := sorted(set(range(k)) - present):
            raise boosting.EmptyFoldError(f"folds {empty} of {k} have no rows")
        # Each score counts once, in its own fold; rankings without a fold add up the moments of the others.
        rows = join_lookup(study.cohort_rows, folds, "sample_id")
        scores = scoring.sample_scores(rows, scoring.position_clusters(study.labelled_header, study.membership),
                                       [*scoring.SAMPLE_KEY, "label", "fold"])
        parts = stats.cluster_moments(scores, ("fold",)).checkpoint(eager=True)
        others = F.filter(F.array(*map(F.lit, without)), lambda fold: fold != F.col("fold"))
        merged = stats.merge_moments(parts.select("*", F.lit(1).alias("times"), F.explode(others).alias("without")), ("without",))
        ranked = stats.t_scores(merged, ("without",)).checkpoint(eager=True)
        self.ranked = {fold: [r["cluster_id"] for r in stats.top_k_clusters(ranked.where(F.col("without") == fold), largest)
                              .orderBy("rank").collect()] for fold in without}
        self.clusters = sorted(set().union(*self.ranked.values()))
        ids = study.spark.createDataFrame([(c,) for c in self.clusters], "cluster_id bigint")
        index = index_from_ids(ids).checkpoint(eager=True)
        vectors = training_vectors(labelled_list_scores(study, index, many=True), index, study.labelled_dictionary, missing=None)
        self.vectors = vectors.join(folds, "sample_id").checkpoint(eager=True)

    def over(self, k_clusters: int, without: int) -> DataFrame:
        """Vectors over the ``k_clusters`` that rank highest without one fold."""
        chosen = set(self.ranked[without][:k_clusters])
        return features.chosen_features(self.vectors, [at for at, c in enumerate(self.clusters) if c in chosen])

    def plain(self, k_clusters: int) -> DataFrame:
        """Cross-validation over the clusters that rank highest on all samples, with their number."""
        held = boosting.cross_validate(self.over(k_clusters, NO_FOLD), self.k)
        summary = boosting.summarize_folds(boosting.confusion(held, ["fold"]).checkpoint(eager=True), self.k)
        return summary.withColumn("n_clusters", F.lit(len(self.ranked[NO_FOLD][:k_clusters])).cast("int"))

    def in_fold(self, k_clusters: int) -> DataFrame:
        """Cross-validation whose clusters are ranked anew without each held-out fold."""
        def one(fold: int) -> DataFrame:
            vectors = self.over(k_clusters, fold)
            model = boosting.fit(vectors.where(F.col("fold") != fold))
            held = boosting.predict(model, vectors.where(F.col("fold") == fold))
            return boosting.confusion(held, ["fold"]).checkpoint(eager=True)

        return boosting.summarize_folds(_union(_sweep(one, range(self.k))), self.k)


def k_sweep_evaluation(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 20, 30, 100, 153, 200),
                       k: int = 3) -> DataFrame:
    """Cross-validated accuracy for several numbers of selected clusters."""
    sweep = Sweep(Study(spark, data_dir), max(ks), k, [NO_FOLD])

    def one(kc: int) -> DataFrame:
        return sweep.plain(kc).select(F.lit(kc).cast("int").alias("k"), "n_clusters", "n", "accuracy")

    return _union(_sweep(one, ks))


def in_fold_selection_cv(spark: SparkSession, data_dir: str, k_clusters: int = 20, k: int = 3) -> DataFrame:
    """Cross-validation that repeats cluster selection inside each training fold."""
    return Sweep(Study(spark, data_dir), k_clusters, k, list(range(k))).in_fold(k_clusters)


def in_fold_selection_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 20, 30, 100, 153, 200),
                              k: int = 3) -> DataFrame:
    """How much of the k sweep's accuracy comes from ranking clusters on the held-out samples too.

    Per number of clusters: the accuracy with clusters ranked inside each
    training fold, that of the plain sweep, and their difference.
    """
    sweep = Sweep(Study(spark, data_dir), max(ks), k, [NO_FOLD, *range(k)])

    def one(kc: int) -> DataFrame:
        honest = sweep.in_fold(kc).select("n", "accuracy")
        plain = sweep.plain(kc).select(F.col("accuracy").alias("sweep_accuracy"))
        return honest.crossJoin(plain).select(F.lit(kc).cast("int").alias("k"), "n", "accuracy", "sweep_accuracy",
                                              (F.col("sweep_accuracy") - F.col("accuracy")).alias("bias"))

    return _union(_sweep(one, ks))


def select_train_classify(spark: SparkSession, data_dir: str, k_clusters: int = 20,
                          out_dir: str | None = None) -> DataFrame:
    """Select top clusters, train on labelled vectors, classify the unlabelled samples."""
    study = Study(spark, data_dir)
    ranking, vectors = _selected_vectors(study, k_clusters)
    index = index_from_ids(ranking.select("cluster_id")).checkpoint(eager=True)
    out = out_dir or work_dir(spark, "select_train_classify")
    write_ranking(ranking, f"{out}/ranking")
    model = boosting.fit(vectors.checkpoint(eager=True))
    _save_and_reload(model, f"{out}/model")
    index.write.mode("overwrite").parquet(f"{out}/feature_index")
    unl = unlabelled_vectors(study, index)
    predictions = boosting.predict(model, unl).select("sample_id", "prediction").checkpoint(eager=True)
    write_predictions(predictions, f"{out}/predictions")
    return predictions


def train_reference_identical_model(spark: SparkSession, data_dir: str,
                                    iterations: int = boosting.DEFAULT_ITERATIONS,
                                    out_dir: str | None = None) -> DataFrame:
    """Retrain on the valid LibSVM points with the original trainer's exact settings.

    Spark ML boosting with depth 3, 32 bins, rate 0.1, log loss, no subsampling
    and seed 0 builds the same trees, split for split, as the RDD-based trainer
    the study's saved models came from. Returns the trees as a node table in the
    saved-model layout (root 1, children 2n and 2n+1) with each tree's weight.
    """
    study = Study(spark, data_dir)
    points = _valid_points(study).select("label", "features").checkpoint(eager=True)
    model = boosting.fit(points, iterations, seed=0)
    out = out_dir or work_dir(spark, "train_reference_identical_model")
    model.write().overwrite().save(f"{out}/model")
    nodes = boosting.node_table(spark, f"{out}/model", model)
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    return spark.read.parquet(f"{out}/nodes")
