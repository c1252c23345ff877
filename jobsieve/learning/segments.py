"""Cluster postings into segments by skills, since each job board uses its own categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from jobsieve.analytics.skills import with_skills
from jobsieve.learning.features import (
    repartition_deterministically,
    build_hashing_vectorizer,
)
from jobsieve.sources.scratch import materialize

NUM_SEGMENTS = 10


def posting_segments(
    positions: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the postings that list skills, using k-means on hashed skill features.

    The model is trained on distinct skill sets, weighted by posting count. The sets are partitioned
    by content because Spark's k-means initialization depends on partitioning.
    """
    postings = materialize(with_skills(positions).select("position_id", "skills"))
    skill_sets = materialize(postings.groupBy("skills").count())
    if num_sets := skill_sets.count():
        vectorizer = build_hashing_vectorizer(skill_sets, "skills")
        repartitioned = repartition_deterministically(skill_sets, num_sets, "skills")
        # The block solver fails when there are fewer distinct sets than segments.
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            solver="row",
            seed=0,
        )
        model = estimator.fit(vectorizer.transform(repartitioned))
        clustered = model.transform(vectorizer.transform(postings))
    else:
        clustered = postings.withColumn("segment", lit(0))
    return clustered.select(
        "position_id", size("skills").alias("skill_count"), "segment"
    )
