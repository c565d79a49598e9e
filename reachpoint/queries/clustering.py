"""Queries that select cluster centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachpoint.operators import (
    coreset,
    cover,
    kcenter,
    means,
    radius_search,
    refinement,
    scoring,
)
from reachpoint.operators.points import assign_shards, valid_weights
from reachpoint.operators.radius_search import SEARCH_STATISTICS
from reachpoint.plans import clustering, studies, tuning
from reachpoint.plans.incremental import (
    DailyCoresets,
    LocationWeights,
    iter_calendar_batches,
)
from reachpoint.plans.model import KCenterModel
from reachpoint.plans.resumable import ResumableSearch
from reachpoint.queries.inputs import (
    SHARDS,
    K,
    Z,
    read_invoices,
    pickups,
    read_point_sets,
    points,
    xy_columns,
)
from reachpoint.scale.lineage import new_result_path, materialize
from reachpoint.sources.tables import read_table


def kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 10 pickup centers with the coreset solver, allowing 100 outliers."""
    centers = kcenter.kcenter_outliers(pickups(spark, folder), K, Z, SHARDS)
    return centers.select("center_rank", "point_id", *xy_columns(), *SEARCH_STATISTICS)


def clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the pickup coreset solution in one row: size, search statistics and objective."""
    pickups_df = pickups(spark, folder)
    return scoring.clustering_report(
        pickups_df, _compute_pickup_centers(pickups_df), K, Z, SHARDS
    )


def coreset_clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw point text, build coresets, run the weighted solver and report the objective."""
    lines = read_table(spark, folder, "pickup_text")
    output = new_result_path(spark, "coreset-job")
    return clustering.run_coreset_clustering(
        lines, K, Z, SHARDS, output, dimension=2
    ).report


def direct_clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw point text, run the direct solver and report the objective for each file."""
    lines = read_table(spark, folder, "pickup_text")
    output = new_result_path(spark, "direct-job")
    return clustering.run_direct_clustering(
        lines, k=5, z=10, output=output, dimension=2
    ).report


def clustering_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coreset solver's result for each requested k, z and shard count."""
    requests = read_table(spark, folder, "clustering_requests")
    output = new_result_path(spark, "clustering-requests")
    return tuning.run_clustering_requests(pickups(spark, folder), requests, output)


def farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Select 61 signal readings per shard by farthest-first traversal."""
    sharded_df = assign_shards(points(spark, folder, "signal_points"), SHARDS)
    centers = coreset.farthest_first(sharded_df, m=61, by=["shard"])
    return centers.select("shard", "center_rank", "point_id", "pick_distance")


def global_farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Select 20 readings by global farthest-first traversal, with the cover radius after each."""
    centers = coreset.global_farthest_first(
        points(spark, folder, "signal_points"), k=20
    )
    return centers.drop("features")


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a weighted coreset for each shard of pickups."""
    coreset_df = coreset.weighted_coreset(pickups(spark, folder), K, Z, SHARDS)
    return coreset_df.select(
        "shard", "center_rank", "point_id", *xy_columns(), "weight"
    )


def coreset_error(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the approximation error of pickup coresets of several sizes."""
    return coreset.coreset_error(pickups(spark, folder), [16, 32, 64, 128], SHARDS)


def initial_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the initial radius guess for each point set."""
    point_sets = read_point_sets(spark, folder)
    return radius_search.initial_radius(point_sets, k=5, z=10, by=["set_id"])


def greedy_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to 6 sites that cover the most site weight at a radius of 60 km."""
    sites = valid_weights(points(spark, folder, "site_points"))
    return cover.greedy_cover(sites, k=6, radius=60_000).drop("features")


def weighted_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 6 sites that leave at most 2% of the site weight uncovered."""
    sites = valid_weights(points(spark, folder, "site_points"))
    total_weight = sites.agg(F.sum("weight")).first()[0] or 0
    centers = radius_search.weighted_kcenter_outliers(
        sites, k=6, z=total_weight // 50, alpha=2
    )
    return centers.drop("features")


def demand_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 10 centers that cover all but 100 orders, using the weighted coreset solver."""
    demand = valid_weights(points(spark, folder, "demand_points"))
    centers = materialize(kcenter.kcenter_outliers(demand, K, Z, SHARDS))
    objective = (
        0.0
        if centers.isEmpty()
        else scoring.compute_weighted_objective(demand, centers, Z)
    )
    centers_xy = centers.select("center_rank", "point_id", *xy_columns())
    return centers_xy.withColumn("objective", lit(objective))


def kcenter_outliers_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 6 site centers without a coreset, allowing 10 outliers."""
    sites = points(spark, folder, "site_points")
    return kcenter.kcenter_outliers_direct(sites, k=6, z=10).drop("features")


def kcenter_outliers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 3 centers for each weighted point set."""
    point_sets = valid_weights(read_point_sets(spark, folder))
    return kcenter.kcenter_outliers_by_group(point_sets, ["set_id"], k=3, z=2).drop(
        "features"
    )


def resumable_radius_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run a resumable direct search on the sites and return its log of radius guesses."""
    sites = points(spark, folder, "site_points")
    return ResumableSearch(
        sites, k=7, z=20, output=new_result_path(spark, "search")
    ).run()


def solver_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the objectives of three solvers on the sites."""
    return tuning.compare_solvers(
        points(spark, folder, "site_points"), k=6, z=10, num_shards=4
    )


def optimality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an upper bound on the optimality gap of the pickup centers."""
    return tuning.optimality_gap(pickups(spark, folder), K, Z, SHARDS)


def stored_coreset_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the objective for every k up to 10 from one stored pickup coreset."""
    output = new_result_path(spark, "k-sweep")
    sweep = tuning.run_k_sweep(pickups(spark, folder), K, Z, SHARDS, output)
    return sweep.select("k", "n_centers", "final_radius", "guesses", "objective")


def cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each pickup with its center and flag the outliers."""
    output = new_result_path(spark, "labels")
    labelled_df = clustering.run_cluster_labels(
        pickups(spark, folder), K, Z, SHARDS, output
    )
    return labelled_df.select("point_id", "center_rank", "distance", "is_outlier")


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size and spread of each cluster of signal readings, excluding outliers."""
    readings = points(spark, folder, "signal_points")
    z = 50
    centers = materialize(kcenter.kcenter_outliers(readings, K, z, SHARDS))
    return scoring.cluster_profiles(readings, centers, z)


def monthly_center_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's pickup centers and their drift from the previous month."""
    return studies.monthly_center_drift(
        pickups(spark, folder), k=K, z=20, num_shards=SHARDS
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into up to 5 segments by distinct product and invoice counts."""
    return studies.customer_segments(
        read_invoices(spark, folder), k=5, z=20, num_shards=SHARDS
    )


def location_weights_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the pickups in monthly batches and return the stored weighted locations."""
    monthly_batches = iter_calendar_batches(
        pickups(spark, folder), "logged_at", "month"
    )
    locations = LocationWeights(spark, new_result_path(spark, "locations"), dimension=2)
    return locations.merge_all(monthly_batches).select(
        "point_id", *xy_columns(), "weight"
    )


def merged_daily_coresets(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly pickup coresets by merging stored daily coresets."""
    daily_coresets = DailyCoresets(
        spark, new_result_path(spark, "daily-coresets"), size=31
    )
    daily_coresets.update(pickups(spark, folder))
    return daily_coresets.merged("month").select(
        "month_start", "center_rank", "point_id", "weight"
    )


def kcenter_holdout_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score pickups from March 2024 onward with a saved model trained on earlier pickups."""
    pickups_df = pickups(spark, folder)
    path = new_result_path(spark, "model")
    is_training = col("logged_at") < lit("2024-03-01").cast("timestamp_ntz")
    KCenterModel.fit(pickups_df.where(is_training), k=12, z=Z, num_shards=SHARDS).save(
        path
    )
    scored_df = KCenterModel.load(spark, path).score(pickups_df.where(~is_training))
    return scored_df.select(
        "point_id", "center_rank", "distance", "threshold", "is_outlier"
    )


def sampled_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select pickup centers from a sample, allowing 1% of the pickups to be outliers."""
    pickups_df = pickups(spark, folder)
    return refinement.sampled_kcenter_outliers(
        pickups_df, K, pickups_df.count() // 100
    ).drop("features")


def center_local_search(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the pickup centers by local search, reporting the objective before and after."""
    pickups_df = pickups(spark, folder)
    coreset_df = materialize(coreset.weighted_coreset(pickups_df, K, Z, SHARDS))
    initial_centers = kcenter.solve_coreset(coreset_df, K, Z)
    centers = refinement.center_local_search(
        pickups_df, initial_centers, coreset_df, K, Z
    )
    return centers.select(
        "center_rank", "point_id", *xy_columns(), "initial_objective", "objective"
    )


def kmeans_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 10 standard k-means centers to the pickups and score them by the k-center objective."""
    pickups_df = pickups(spark, folder)
    centers = means.kmeans(pickups_df, _compute_pickup_centers(pickups_df), K)
    objective = (
        0.0 if centers.isEmpty() else scoring.kcenter_objective(pickups_df, centers, Z)
    )
    return centers.select(
        "center_rank",
        *xy_columns(),
        col("n_members").alias("n_points"),
        "squared_error",
        lit(objective).alias("objective"),
    )


def trimmed_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Move the pickup centers to their cluster centroids, excluding outliers."""
    pickups_df = pickups(spark, folder)
    centers = means.trimmed_kmeans(pickups_df, _compute_pickup_centers(pickups_df), Z)
    return centers.select(
        "center_rank", *xy_columns(), "n_members", "n_outliers", "squared_error"
    )


def _compute_pickup_centers(pickups_df: DataFrame) -> DataFrame:
    return materialize(kcenter.kcenter_outliers(pickups_df, K, Z, SHARDS))
