"""Activity classification and publisher clustering by sector category."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from aidloom.functions.sql import literal_list
from aidloom.operators.allocation import IN_DEFAULT_VOCABULARY
from aidloom.operators.grouping import summarise
from aidloom.operators.skew import join_lookup
from aidloom.runtime.limits import SECTOR_CATEGORY_LIMIT
from aidloom.runtime.scratch import stage_with_size_stats, stage_and_observe
from aidloom.runtime.session import map_concurrently

log = logging.getLogger(__name__)

NUM_TEXT_FEATURES = 1 << 14
SMOOTHING = 0.3
NUM_CLUSTERS = 5
CLUSTERING_SEEDS = (1, 2, 3, 4)


def _extract_sector_categories(sectors: DataFrame) -> DataFrame:
    valid_sectors = sectors.where(f"{IN_DEFAULT_VOCABULARY} AND code IS NOT NULL")
    return valid_sectors.selectExpr(
        "_link_activity", "prefix", "left(code, 3) AS category"
    )


def predict_sectors(
    activities: DataFrame, sectors: DataFrame, num_features: int = NUM_TEXT_FEATURES
) -> tuple[DataFrame, float | None]:
    """Return a ``predicted`` category for every activity based on its title, and the accuracy on the test set.

    An activity is labelled if all its sectors are in one category. About a fifth of the labelled activities are held
    out, and a multinomial naive Bayes model is trained on the rest in a single pass. Tokens are hashed into
    ``num_features`` buckets, so none are dropped and no vocabulary is built. The model stores one weight per bucket
    and category.
    """
    labels = summarise(
        _extract_sector_categories(sectors),
        ["_link_activity"],
        label="min(category)",
        other="max(category)",
    )
    examples = activities.join(
        labels.where("label = other"), "_link_activity", "left"
    ).selectExpr(
        "_link_activity",
        "label",
        """CASE WHEN label IS NULL THEN 'unlabelled'
                WHEN right(_link_activity, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS role""",
        "coalesce(title_narrative, '') AS title",
    )
    examples, train_count = stage_and_observe(
        examples, "examples", "count_if(role = 'train')"
    )
    columns = ["_link_activity", "label", "role"]
    if not train_count:
        return (
            examples.selectExpr(
                *columns, "string(NULL) AS predicted", "0D AS confidence"
            ),
            None,
        )

    stages = [
        StringIndexer(
            inputCol="label",
            outputCol="index",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(labelCol="index", smoothing=SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(examples.where("role = 'train'"))
    scored = (
        model.transform(examples)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            *columns,
            f"array({literal_list(model.stages[0].labels)})[int(prediction)] AS predicted",
            "array_max(chances) AS confidence",
        )
    )
    predictions, accuracy = stage_and_observe(
        scored, "predictions", "avg(IF(role = 'test', double(predicted = label), NULL))"
    )
    log.info(
        "Sector model: %d training rows, accuracy on held-out rows %s",
        train_count,
        accuracy,
    )
    return predictions, accuracy


def cluster_publishers(
    sectors: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster publishers by sector category distribution with k-means, and add each one's distance to its centroid.

    The lowest-cost model from several seeds is used, since a single run can converge to a poor local optimum.
    """
    counts = summarise(
        _extract_sector_categories(sectors), ["prefix", "category"], uses="count(*)"
    )
    category_rows = SECTOR_CATEGORY_LIMIT.collect(counts.select("category").distinct())
    categories = (
        f"array({literal_list(sorted(row.category for row in category_rows) or [''])})"
    )
    publishers = summarise(
        counts,
        ["prefix"],
        sector_rows="sum(uses)",
        main_category="min(struct(-uses, category)).category",
        mix="map_from_entries(collect_list(struct(category, uses)))",
    ).selectExpr(
        "* EXCEPT (mix)",
        f"transform({categories}, name -> coalesce(mix[name] / sector_rows, 0D)) AS profile",
    )
    publishers, publisher_count = stage_and_observe(publishers, "profiles", "count(*)")

    feature_vectors = publishers.withColumn("features", array_to_vector("profile"))
    if publisher_count < 2:
        assignments = publishers.selectExpr("*", "0 AS cluster")
    else:
        estimators = [
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
            for seed in CLUSTERING_SEEDS
        ]
        models = map_concurrently(
            sectors.sparkSession,
            lambda estimator: estimator.fit(feature_vectors),
            estimators,
        )
        assignments = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(feature_vectors)
            .drop("features")
        )

    category_shares = assignments.selectExpr(
        "cluster", "posexplode(profile) AS (place, share)"
    )
    mean_shares = summarise(category_shares, ["cluster", "place"], share="avg(share)")
    centroids = summarise(
        mean_shares,
        ["cluster"],
        centre="sort_array(collect_list(struct(place, share))).share",
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return join_lookup(
        assignments, stage_with_size_stats(centroids, "centres"), "cluster", "prefix"
    ).selectExpr(
        "* EXCEPT (profile, centre)",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
