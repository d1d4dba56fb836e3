"""Evaluate how well a model trained on one site generalizes to the others."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from visitrisk.catalogue import OUTCOME, Catalogue
from visitrisk.functions.measures import confusion_counts, confusion_metrics, is_alert
from visitrisk.models.forest import fit_forest, parallel_fits
from visitrisk.models.pruning import pruned_probabilities
from visitrisk.models.settings import ForestSettings
from visitrisk.session import run_concurrently
from visitrisk.sources.scratch import passing_folder, create_scratch_folder

_COUNTS_SCHEMA = (
    "train_site string, test_site string, train_n bigint, n bigint, positives bigint, "
    "tp bigint, fp bigint, tn bigint, fn bigint"
)


def evaluate_cross_site(
    matrix: DataFrame, catalogue: Catalogue, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on each ``site`` that has both outcome classes, and evaluate it on every other site.

    Each forest is trained only on its own site's rows. It is released once its confusion counts are
    written, so only a few forests are in memory at a time regardless of the number of sites.
    """
    spark = matrix.sparkSession
    sites = (
        matrix.groupBy("site")
        .agg(count("*").alias("n"), F.sum(OUTCOME).alias("positives"))
        .where("site IS NOT NULL AND 0 < positives AND positives < n")
        .orderBy(desc("n"))
        .collect()
    )

    def fit_and_evaluate(train_site: str, train_count: int, path: str) -> None:
        forest = fit_forest(
            matrix.where(col("site") == train_site), catalogue, settings
        )
        count_aggs = count("*").alias("n"), F.sum(OUTCOME).alias("positives")
        test_df = matrix.where(col("site") != train_site)
        with passing_folder(spark, "forest") as temp_dir:
            (
                pruned_probabilities(
                    forest, test_df, ["site", OUTCOME], [settings], f"{temp_dir}/model"
                )
                .withColumn("probability", col("probabilities")[0])
                .groupBy(col("site").alias("test_site"))
                .agg(*count_aggs, *confusion_counts(is_alert("probability")))
                .withColumns(
                    {
                        "train_site": lit(train_site),
                        "train_n": lit(train_count).cast("bigint"),
                    }
                )
                .write.parquet(path)
            )

    folder = create_scratch_folder(spark, "sites")
    paths = [f"{folder}/{index}" for index in range(len(sites))]
    jobs = [
        partial(fit_and_evaluate, site.site, site.n, path)
        for site, path in zip(sites, paths)
    ]
    run_concurrently(
        spark, *jobs, limit=parallel_fits(spark, sites[0].n if sites else 0, settings)
    )
    return (
        spark.read.schema(_COUNTS_SCHEMA)
        .parquet(*paths)
        .select("*", *confusion_metrics("auc"))
    )
