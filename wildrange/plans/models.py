"""Learned and resampled estimates: unlocated-province prediction, native status, bootstrap intervals."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildrange.sinks import written

# ---------------------------------------------------------------------------
# Province of unlocated accessions: naive Bayes on garden and species.
# ---------------------------------------------------------------------------


def province_labels(geocoded: DataFrame) -> DataFrame:
    """``(acc_id, garden, species, province)`` of geocoded accessions with a province."""
    return geocoded.where(F.col("province").isNotNull()).select("acc_id", "garden", "species", "province").distinct()


def province_targets(geocoded: DataFrame) -> DataFrame:
    """``(acc_id, garden, species)`` of accessions with no province from either source."""
    return geocoded.where(F.col("province").isNull()).select("acc_id", "garden", "species").distinct()


def fit_province_model(labels: DataFrame) -> dict[str, DataFrame]:
    """Count tables of a naive Bayes model P(province) P(garden | province) P(species | province)."""
    prior = labels.groupBy("province").agg(F.count("*").alias("n_p"))
    by_garden = labels.groupBy("garden", "province").agg(F.count("*").alias("n_gp"))
    by_species = labels.groupBy("species", "province").agg(F.count("*").alias("n_sp"))
    sizes = labels.agg(
        F.count("*").alias("n"),
        F.count_distinct("garden").alias("n_gardens"),
        F.count_distinct("species").alias("n_species"),
        F.count_distinct("province").alias("n_provinces"),
    )
    return {"prior": prior, "garden": by_garden, "species": by_species, "sizes": sizes}


def predict_province(model: dict[str, DataFrame], targets: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Most probable province per target with its posterior share among the candidates.

    Candidates are the provinces seen with the target's garden or species
    (equi-joins, never all provinces for all targets); a target with neither
    seen falls back to the most common province.
    """
    bg = model["garden"]
    bs = model["species"]
    cands = (
        targets.join(bg.select("garden", "province"), "garden")
        .select("acc_id", "garden", "species", "province")
        .unionByName(targets.join(bs.select("species", "province"), "species").select("acc_id", "garden", "species", "province"))
        .distinct()
    )
    # One row per province seen; adaptive execution broadcasts it when measured small.
    prior = model["prior"]
    sizes = model["sizes"]
    # Model-wide counts enter as scalar subqueries, evaluated once.
    n_all, n_gardens, n_species = (sizes.select(c).scalar() for c in ("n", "n_gardens", "n_species"))
    scored = (
        cands.join(prior, "province")
        .join(bg, ["garden", "province"], "left")
        .join(bs, ["species", "province"], "left")
        .withColumns({"n": n_all, "n_gardens": n_gardens, "n_species": n_species})
    )
    a = F.lit(alpha)
    logp = (
        F.log(F.col("n_p") + a)
        + F.log((F.coalesce("n_gp", F.lit(0)) + a) / (F.col("n_p") + a * (F.col("n_gardens") + 1)))
        + F.log((F.coalesce("n_sp", F.lit(0)) + a) / (F.col("n_p") + a * (F.col("n_species") + 1)))
    )
    scored = scored.withColumn("logp", logp)
    w = Window.partitionBy("acc_id")
    scored = scored.withColumn("_mx", F.max("logp").over(w))
    scored = scored.withColumn("_z", F.sum(F.exp(F.col("logp") - F.col("_mx"))).over(w))
    ranked = scored.withColumn("_rn", F.row_number().over(w.orderBy(F.desc("logp"), F.asc("province"))))
    best = ranked.where("_rn = 1").select(
        "acc_id", F.col("province").alias("predicted_province"), (F.lit(1.0) / F.col("_z")).alias("confidence")
    )
    top = model["prior"].orderBy(F.desc("n_p"), F.asc("province")).limit(1)
    fallback = targets.join(best.select("acc_id"), "acc_id", "left_anti")
    return best.unionByName(
        fallback.select(
            "acc_id",
            top.select("province").scalar().alias("predicted_province"),
            (top.select("n_p").scalar() / n_all).alias("confidence"),
        )
    )


def accession_province_predict(geocoded: DataFrame) -> DataFrame:
    """Predicted province for every accession with none, trained on all located accessions."""
    model = fit_province_model(province_labels(geocoded))
    return predict_province(model, province_targets(geocoded))


def holdout_split(labels: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(train, test) split of labelled rows by a seeded hash of acc_id."""
    u = F.pmod(F.xxhash64(F.lit(seed), "acc_id"), F.lit(1_000_000)) / 1_000_000.0
    return labels.where(u >= fraction), labels.where(u < fraction)


def province_model_holdout(geocoded: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the model against the garden-mode baseline, as one row."""
    labels = province_labels(geocoded)
    train, test = holdout_split(labels, fraction, seed)
    model = fit_province_model(train)
    pred = predict_province(model, test.select("acc_id", "garden", "species").distinct())
    w = Window.partitionBy("garden").orderBy(F.desc("n_gp"), F.asc("province"))
    garden_mode = model["garden"].withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "garden", F.col("province").alias("baseline")
    )
    overall = model["prior"].orderBy(F.desc("n_p"), F.asc("province")).limit(1).select("province").scalar()
    scored = (
        test.join(pred, "acc_id", "left")
        .join(garden_mode, "garden", "left")
        .withColumn("baseline", F.coalesce("baseline", overall))
    )
    # An accession with several located provinces counts as right when any matches.
    per = scored.groupBy("acc_id").agg(
        F.max((F.col("predicted_province") == F.col("province")).cast("int")).alias("hit"),
        F.max((F.col("baseline") == F.col("province")).cast("int")).alias("base_hit"),
    )
    return per.agg(F.avg("hit").alias("accuracy"), F.avg("base_hit").alias("baseline_accuracy"), F.count("*").alias("n_test"))


def province_holdout_by_garden(geocoded: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Per garden: held-out accuracy of the province model, every located accession held out once.

    ``top_share`` is the largest share of the garden's accessions in one province.
    """
    labels = province_labels(geocoded).withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "acc_id"), F.lit(folds)))
    parts = []
    for fold in range(folds):
        model = fit_province_model(labels.where(F.col("fold") != fold).drop("fold"))
        parts.append(predict_province(model, labels.where(F.col("fold") == fold).select("acc_id", "garden", "species").distinct()))
    found = reduce(DataFrame.unionByName, parts).select("acc_id", "predicted_province")
    right = F.max((F.col("predicted_province") == F.col("province")).cast("int"))
    per = labels.join(found, "acc_id", "left").groupBy("acc_id", "garden").agg(F.coalesce(right, F.lit(0)).alias("right"))
    scores = per.groupBy("garden").agg(F.count("*").alias("n_heldout"), F.sum("right").cast("bigint").alias("n_correct"))
    top = labels.groupBy("garden", "province").agg(F.count_distinct("acc_id").alias("n")).groupBy(F.col("garden").alias("of")).agg(F.max("n").alias("top"))
    return scores.join(top, F.col("garden").eqNullSafe(F.col("of"))).select(
        "garden", "n_heldout", "n_correct", (F.col("n_correct") / F.col("n_heldout")).alias("accuracy"), (F.col("top") / F.col("n_heldout")).alias("top_share")
    )


# ---------------------------------------------------------------------------
# Native status of (taxon, ecoregion) pairs from occurrence density.
# ---------------------------------------------------------------------------


def pair_density(located: DataFrame) -> DataFrame:
    """Per (species, ecoregion): records, 0.1-degree cells, years observed and share of the species' records."""
    rows = located.where(
        (F.col("region_level") == "ecoregion") & F.col("region").isNotNull() & F.col("species").isNotNull()
    )
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros("event_ts") / 86_400_000_000).cast("int")))
    per = rows.groupBy("species", "region").agg(
        F.count("*").alias("n_occurrences"),
        F.count_distinct(F.floor(F.col("decimal_longitude") * 10), F.floor(F.col("decimal_latitude") * 10)).alias("n_cells"),
        F.count_distinct(year).alias("n_years"),
    )
    totals = per.groupBy("species").agg(F.sum("n_occurrences").alias("_total"))
    return per.join(totals, "species").withColumn("share", F.col("n_occurrences") / F.col("_total")).drop("_total")


def native_status_model(located: DataFrame, seed: int = 11) -> DataFrame:
    """Two-cluster k-means on log density features; the denser cluster is labelled native.

    Returns ``species, region, n_occurrences, n_cells, n_years, share,
    native_score, is_native``; ``native_score`` in [0, 1] is the relative
    closeness to the native centre. The pair table (one row per native pair,
    bounded by taxa times ecoregions) is written under the shared checkpoint
    folder first, so the scaler and every k-means pass read it instead of
    re-running the geocoding.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    dens = written(located.sparkSession, pair_density(located), "native_status_pairs")
    feats = dens.select(
        "*",
        F.log1p("n_occurrences").alias("f_occ"),
        F.log1p("n_cells").alias("f_cells"),
        F.log1p("n_years").alias("f_years"),
        F.col("share").alias("f_share"),
    )
    vec = VectorAssembler(inputCols=["f_occ", "f_cells", "f_years", "f_share"], outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    km = KMeans(k=2, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centres = km.clusterCenters()
    native_c = 0 if centres[0].sum() >= centres[1].sum() else 1
    c_nat = [float(v) for v in centres[native_c]]
    c_str = [float(v) for v in centres[1 - native_c]]
    out = km.transform(scaled).withColumn("_f", vector_to_array("features"))

    def dist(c):
        return F.sqrt(F.aggregate(F.zip_with("_f", F.array(*[F.lit(v) for v in c]), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b))

    d_nat, d_str = dist(c_nat), dist(c_str)
    score = F.when(d_nat + d_str > 0, d_str / (d_nat + d_str)).otherwise(F.lit(0.5))
    return out.select(
        "species",
        "region",
        "n_occurrences",
        "n_cells",
        "n_years",
        "share",
        score.alias("native_score"),
        (F.col("cluster") == native_c).alias("is_native"),
    )


# ---------------------------------------------------------------------------
# Bootstrap intervals of mean range coverage per crop group.
# ---------------------------------------------------------------------------

_POISSON_TERMS = 12


def _poisson1(u):
    """Poisson(1) draw by inverting its CDF at uniform ``u`` (terms beyond 11 have mass < 1e-8)."""
    cdf = 0.0
    out = F.lit(_POISSON_TERMS)
    edges = []
    for k in range(_POISSON_TERMS):
        cdf += math.exp(-1.0) / math.factorial(k)
        edges.append(cdf)
    for k in reversed(range(_POISSON_TERMS)):
        out = F.when(u < F.lit(edges[k]), F.lit(k)).otherwise(out)
    return out


def coverage_bootstrap(values: DataFrame, replicates: int = 200, seed: int = 3, level: float = 0.95) -> DataFrame:
    """Poisson-bootstrap percentile intervals of mean range coverage per (level, crop group).

    Every taxon row gets an independent Poisson(1) weight in each replicate
    from a seeded hash, so each replicate is a weighted mean computed by one
    aggregation; no group is resampled in one task, and reruns give the same
    intervals.
    """
    reps = values.select(
        "region_level", "crop_group", "species", "range_covered", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("rep")
    )
    u = (F.pmod(F.xxhash64(F.lit(seed), "rep", "region_level", "species"), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    reps = reps.withColumn("wt", _poisson1(u))
    means = reps.groupBy("region_level", "crop_group", "rep").agg(
        (F.sum(F.col("wt") * F.col("range_covered")) / F.sum("wt")).alias("m")
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    ci = means.where(F.col("m").isNotNull()).groupBy("region_level", "crop_group").agg(
        F.percentile("m", [lo, hi]).alias("_ci"), F.count("*").alias("n_replicates")
    )
    point = values.groupBy("region_level", "crop_group").agg(F.count("*").alias("n"), F.avg("range_covered").alias("mean"))
    return point.join(ci, ["region_level", "crop_group"], "left").select(
        "region_level",
        "crop_group",
        "n",
        "mean",
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
        "n_replicates",
    )
