"""Cluster jobs that require similar skills into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanta.functions.skills import has_skills, skill_set
from vacanta.models.training import build_token_encoder
from vacanta.plans.skills import build_skill_baskets
from vacanta.scratch import materialize


def skill_segments(jobs: DataFrame, num_segments: int = 12, seed: int = 0) -> DataFrame:
    """Cluster jobs using k-means on binary skill vectors.

    Returns (job_id, skill_count, segment) for each job with at least one skill. The model is
    fitted on distinct skill sets, weighted by their job counts.
    """
    job_skills = jobs.filter(has_skills()).select("job_id", skill_set().alias("tokens"))
    output_cols = ("job_id", F.size("tokens").alias("skill_count"), "segment")
    skill_sets = materialize(
        build_skill_baskets(jobs).withColumnRenamed("items", "tokens"), "skill-sets"
    )
    if skill_sets.isEmpty():
        return job_skills.withColumn("segment", F.lit(0)).select(*output_cols)

    encoder = build_token_encoder(skill_sets)
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        weightCol="weight",
        predictionCol="segment",
    )
    model = kmeans.fit(encoder.transform(skill_sets))
    return model.transform(encoder.transform(job_skills)).select(*output_cols)
