"""MLlib fits used by the clustering, tree and recommender tag models.

Scale notes
-----------
* Clustering on score triples: the features take at most 5**3 values, so the
  fit runs on the distinct feature rows with a ``weight`` column (their user
  count).  The k-means objective is the same, but the iterations touch at most
  a few hundred rows instead of every user.  Scoring users is a narrow
  ``transform`` (no join, no shuffle).
* The goods tree: colour and type ids are categorical with a few dozen values,
  so the tree trains on distinct (features, label) rows weighted by count.
* ALS needs 32-bit ids; member ids are checked and mapped through a dense id
  table when they do not fit.
* Only centres, cluster ranks and scalar metrics reach the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import MinMaxScaler, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspark.sources.snapshots import new_version_name, path_exists, list_dirs

INT32_MAX = 2**31 - 1


# ---------------------------------------------------------------- features

def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into a vector (rows with a NULL are dropped first)."""
    clean = _as_double(df.dropna(subset=cols), cols)
    return VectorAssembler(inputCols=cols, outputCol=out).transform(clean)


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "_s") -> DataFrame:
    """Scale each column to [0, 1] by its min and max (0.5 when constant)."""
    vec = assemble(df, cols, "_raw")
    model = MinMaxScaler(inputCol="_raw", outputCol="_scaled").fit(vec)
    arr = vector_to_array(F.col("_scaled"))
    return model.transform(vec).select(
        *[c for c in df.columns if c not in cols],
        *[arr[i].alias(c + suffix) for i, c in enumerate(cols)],
    )


def weighted_points(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct feature rows with their multiplicity as ``weight``."""
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count("*").cast("double").alias("weight"))
    )


def cached_fit_input(points: DataFrame) -> DataFrame:
    """Persist fit input that an iterative fit reads again and again;
    adaptive execution sizes its partitions."""
    return points.persist()


# ---------------------------------------------------------------- k-means

def kmeans_estimator(cols: list[str], k: int, max_iter: int, seed: int, weighted: bool = True) -> Pipeline:
    """Assembler + k-means pipeline writing ``cluster``; weighted by ``weight`` rows."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")
    if weighted:
        km = km.setWeightCol("weight")
    return Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), km])


def _as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def fit_kmeans(df: DataFrame, cols: list[str], k: int, max_iter: int, seed: int) -> PipelineModel:
    """Fit k-means on the distinct feature rows of ``df`` weighted by count."""
    points = cached_fit_input(weighted_points(_as_double(df, cols), cols))
    try:
        return kmeans_estimator(cols, k, max_iter, seed).fit(points)
    finally:
        points.unpersist()


def centres_of(model: PipelineModel) -> list[list[float]]:
    """Cluster centres of a fitted k-means pipeline as plain lists."""
    return [list(map(float, c)) for c in model.stages[-1].clusterCenters()]


def squared_distance_to_assigned(cols: list[str], centres: list[list[float]]):
    """Column: squared distance from the row's features to its cluster's centre."""
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    centre = F.element_at(lit_centres, F.col("cluster") + 1)
    dist = F.lit(0.0)
    for i, c in enumerate(cols):
        d = F.col(c).cast("double") - centre[i]
        dist = dist + d * d
    return dist


def kmeans_cost(model: PipelineModel, df: DataFrame, cols: list[str]) -> float:
    """Sum over rows of the squared distance to the nearest centre (WSSSE)."""
    return weighted_cost(model, weighted_points(_as_double(df, cols), cols), cols)


def weighted_cost(model: PipelineModel, points: DataFrame, cols: list[str]) -> float:
    """WSSSE over distinct feature rows carrying a ``weight`` (their count)."""
    scored = model.transform(points)
    dist = squared_distance_to_assigned(cols, centres_of(model))
    value = scored.select(F.sum(dist * F.col("weight")).alias("c")).collect()[0]["c"]
    return float(value or 0.0)


def nearest_centre(cols: list[str], centres: list[list[float]]):
    """Column: index of the nearest centre (squared Euclidean; the smallest
    index on a tie), NULL if a feature is.  A narrow expression over k literal
    centres that names each distance once, so its size grows with k alone."""
    if len(centres) == 1:
        return F.lit(0)
    places = []
    for j, c in enumerate(centres):
        d = F.lit(0.0)
        for i, name in enumerate(cols):
            diff = F.col(name).cast("double") - F.lit(float(c[i]))
            d = d + diff * diff
        places.append(F.struct(d.alias("distance"), F.lit(j).alias("cluster")))
    known = reduce(and_, [F.col(c).isNotNull() for c in cols])
    return F.when(known, F.least(*places)["cluster"])


def settle_centres(points: DataFrame, cols: list[str], centres: list[list[float]],
                   tolerance: float = 1e-9) -> list[list[float]]:
    """Continue Lloyd steps from ``centres`` over weighted distinct points
    until no centre moves by more than ``tolerance`` (relative beyond 1), so every row ends nearest the mean of its own
    group.  Each step is one aggregation to k rows; a centre that loses all
    its rows keeps its place (its group is then empty)."""
    centres = [list(c) for c in centres]
    while True:
        assigned = points.withColumn("cluster", nearest_centre(cols, centres))
        sums = assigned.groupBy("cluster").agg(
            F.sum("weight").alias("_w"),
            *[F.sum(F.col(c).cast("double") * F.col("weight")).alias(f"_s{i}") for i, c in enumerate(cols)],
        ).collect()
        new = [list(c) for c in centres]
        for r in sums:
            new[r["cluster"]] = [r[f"_s{i}"] / r["_w"] for i in range(len(cols))]
        if all(abs(a - b) <= tolerance * max(1.0, abs(a)) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)):
            return new
        centres = new


def rank_clusters(assigned: DataFrame, cols: list[str], descending: bool = True) -> DataFrame:
    """Rank clusters by the coordinate sum of their centre (the mean of their
    rows), largest first, ties by cluster index: cluster, rank (0-based)."""
    total = sum((F.col(c).cast("double") for c in cols), F.lit(0.0))
    means = assigned.groupBy("cluster").agg(F.avg(total).alias("_sum"))
    order = F.desc("_sum") if descending else F.asc("_sum")
    w = Window.orderBy(order, F.asc("cluster"))
    # at most k rows reach this single-partition window
    return means.select("cluster", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def cluster_crosstab(df: DataFrame, label: str = "label", cluster: str = "cluster") -> DataFrame:
    """Rows per (true label, cluster): how a clustering splits known classes."""
    return df.groupBy(F.col(label).alias("label"), F.col(cluster).alias("cluster")).agg(
        F.count("*").alias("rows")
    )


# ---------------------------------------------------------------- decision tree

def tree_pipeline(cols: list[str], label: str, impurity: str, max_depth: int = 5,
                  max_bins: int = 32, max_categories: int = 30, seed: int = 7) -> Pipeline:
    """Assembler, category indexer and decision tree, weighted by ``weight`` rows."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw_features"),
        VectorIndexer(inputCol="_raw_features", outputCol="features",
                      maxCategories=max_categories, handleInvalid="keep"),
        DecisionTreeClassifier(labelCol=label, featuresCol="features", predictionCol="prediction",
                               impurity=impurity, maxDepth=max_depth, maxBins=max_bins,
                               weightCol="weight", seed=seed),
    ])


def fit_tree(df: DataFrame, cols: list[str], label: str, impurity: str = "gini",
             max_depth: int = 5, max_bins: int = 32) -> PipelineModel:
    """Fit the tree on distinct (features, label) rows weighted by count."""
    points = cached_fit_input(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(label).cast("double").alias(label))
        .dropna()
        .groupBy(*cols, label)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    try:
        return tree_pipeline(cols, label, impurity, max_depth, max_bins).fit(points)
    finally:
        points.unpersist()


def predict_tree(model: PipelineModel, df: DataFrame, cols: list[str]) -> DataFrame:
    """Add an int ``prediction`` to each row (narrow transform)."""
    clean = df.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in cols])
    renamed = clean
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_orig_{c}").withColumnRenamed(f"_f_{c}", c)
    out = model.transform(renamed)
    for c in cols:
        out = out.drop(c).withColumnRenamed(f"_orig_{c}", c)
    return out.drop("_raw_features", "features", "rawPrediction", "probability").withColumn(
        "prediction", F.col("prediction").cast("int")
    )


def index_categories(df: DataFrame, cols: list[str], max_categories: int = 30,
                     out_names: list[str] | None = None) -> DataFrame:
    """Re-index features with at most ``max_categories`` values to 0-based
    positions in ascending value order (VectorIndexer); others keep values."""
    out_names = out_names or [c + "_index" for c in cols]
    vec = assemble(df, cols, "_raw")
    model = VectorIndexer(inputCol="_raw", outputCol="_idx", maxCategories=max_categories).fit(vec)
    arr = vector_to_array(F.col("_idx"))
    keep = [c for c in df.columns if c not in cols]
    return model.transform(vec).select(
        *keep, *[arr[i].cast("int").alias(n) for i, n in enumerate(out_names)]
    )


# ---------------------------------------------------------------- ALS

def int_ids(spark: SparkSession, df: DataFrame, col: str) -> tuple[DataFrame, DataFrame | None]:
    """Make ``col`` usable as an ALS id.

    Returns (df with ``_als_<col>`` int column, mapping or None).  When every
    id fits 32 bits the id is cast directly; otherwise a dense id table is
    built: distinct ids are hashed into buckets, numbered within each bucket,
    and offset by the bucket sizes (no single-partition sort).
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    out = f"_als_{col}"
    if bounds["lo"] is None or (bounds["lo"] >= 0 and bounds["hi"] <= INT32_MAX):
        return df.withColumn(out, F.col(col).cast("int")), None
    ids = df.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(1024)))
    ids = ids.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = ids.groupBy("_b").agg(F.count("*").alias("_n"))
    offs = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    mapping = ids.join(F.broadcast(offs), "_b").select(col, (F.col("_off") + F.col("_r") - 1).cast("int").alias(out))
    return df.join(mapping, col), mapping


# ---------------------------------------------------------------- saved models

def latest_model_dir(spark: SparkSession, base: str, tables: tuple[str, ...] = ()) -> str | None:
    """Newest complete saved-model version under ``base``: its ``done`` marker
    (written last) and every side table in ``tables`` exist."""
    for name in reversed(list_dirs(spark, base)):
        path = f"{base}/{name}"
        if not name.startswith("v") or not path_exists(spark, f"{path}/done/_SUCCESS"):
            continue
        if all(path_exists(spark, f"{path}/{t}/_SUCCESS") for t in tables):
            return path
    return None


def save_model_version(spark: SparkSession, base: str, model: PipelineModel | None = None,
                       tables: dict[str, DataFrame] | None = None) -> str:
    """Save a model, its tables or both as a new version; mark it complete last."""
    path = f"{base}/{new_version_name()}"
    if model is not None:
        model.write().save(f"{path}/model")
    for name, table in (tables or {}).items():
        table.write.parquet(f"{path}/{name}")
    spark.createDataFrame([(1,)], "ok int").write.parquet(f"{path}/done")
    return path


def cluster_features(df: DataFrame, k: int, max_iter: int = 20, seed: int = 31,
                     features: str = "features") -> tuple[DataFrame, float]:
    """Cluster rows of a vector column with k-means; returns (rows with
    ``cluster``, within-cluster sum of squared distances).  For labelled
    feature files such as LIBSVM input; ``cluster_crosstab`` then shows how
    the clusters split the labels."""
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, predictionCol="cluster").fit(df)
    return model.transform(df), float(model.summary.trainingCost)
