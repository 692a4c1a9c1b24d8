"""Occurrence records: current versions, the wanted-taxa filter, validation and load reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildrange.functions.text import is_blank

# Record bases accepted as evidence of a wild population.
ACCEPTED_BASES = ("PRESERVED_SPECIMEN", "HUMAN_OBSERVATION", "OBSERVATION", "MACHINE_OBSERVATION")


def version_order() -> tuple[Column, Column]:
    """Sort order putting the current version of a record first."""
    return F.desc("modified_ts"), F.desc("download_key")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))


def occurrence_current(occurrences: DataFrame) -> DataFrame:
    """One row per gbif_id: the version with the greatest (modified_ts, download_key).

    ``row_number() == 1`` lets Catalyst insert a partial window group limit
    before the shuffle, so repeated deliveries collapse map-side.
    """
    w = Window.partitionBy("gbif_id").orderBy(*version_order())
    return occurrences.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def accepted() -> Column:
    """Whether a record has a taxon key, an accepted basis, country CA, coordinates and no geospatial issue."""
    return (
        F.col("taxon_key").isNotNull()
        & F.col("basis_of_record").isin(*ACCEPTED_BASES)
        & (F.col("country_code") == "CA")
        & F.col("has_coordinate")
        & F.col("decimal_longitude").isNotNull()
        & F.col("decimal_latitude").isNotNull()
        & ~F.col("has_geospatial_issue")
    )


def occurrence_filter(current: DataFrame, key_set: DataFrame) -> DataFrame:
    """Occurrences of wanted taxa with accepted basis, country CA, coordinates and no geospatial issue."""
    return current.where(accepted()).join(key_set.select("taxon_key"), "taxon_key", "left_semi")


def current_filtered(versions: DataFrame, key_set: DataFrame) -> DataFrame:
    """:func:`occurrence_filter` of :func:`occurrence_current`, with less to sort and shuffle.

    Whether a version is accepted depends on it alone, so it is tested before versions
    are compared. The tested columns then stay behind unless a reader wants them, and a
    version that fails has only its place in the order: its other values are NULL.
    """
    order = ("gbif_id", "modified_ts", "download_key")
    slim = versions.select(*[c if c in order else F.when(accepted(), F.col(c)).alias(c) for c in versions.columns])
    return occurrence_current(slim).where(F.col("taxon_key").isNotNull()).join(key_set.select("taxon_key"), "taxon_key", "left_semi")


def occurrence_reasons(occurrences: DataFrame) -> Column:
    """Array of the validation checks a raw occurrence row fails, in a fixed order."""
    lon, lat = F.col("decimal_longitude"), F.col("decimal_latitude")
    bad_coords = F.col("has_coordinate") & (
        lon.isNull()
        | lat.isNull()
        | ~lon.between(-180, 180)
        | ~lat.between(-90, 90)
        | ((lon == 0) & (lat == 0))
    )
    checks = [
        ("null_taxon_key", F.col("taxon_key").isNull()),
        ("null_species", is_blank("species")),
        ("bad_coordinates", F.coalesce(bad_coords, F.lit(False))),
        ("missing_event_ts", F.col("event_ts").isNull()),
        ("event_after_load", F.coalesce(F.col("event_ts") > F.col("modified_ts"), F.lit(False))),
    ]
    flagged = F.array(*[F.when(test, F.lit(name)) for name, test in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def occurrence_quarantine(occurrences: DataFrame) -> DataFrame:
    """Raw occurrence rows failing at least one check, with every failing reason."""
    return (
        occurrences.select("gbif_id", "modified_ts", occurrence_reasons(occurrences).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def occurrence_valid(occurrences: DataFrame) -> DataFrame:
    """Raw occurrence rows passing every check (the complement of the quarantine)."""
    return occurrences.where(F.size(occurrence_reasons(occurrences)) == 0)


def late_occurrence_report(current: DataFrame, lag_days: int = 365) -> DataFrame:
    """Per UTC load month: records, late records (lag over ``lag_days``), records without event time, largest lag."""
    lag_micros = F.unix_micros("modified_ts") - F.unix_micros("event_ts")
    lag_whole_days = F.floor(lag_micros / 86_400_000_000)
    month = F.trunc(utc_date("modified_ts"), "month")
    return current.groupBy(month.alias("load_month")).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("event_ts").isNotNull() & (lag_micros > F.lit(lag_days) * 86_400_000_000)).alias("n_late"),
        F.count_if(F.col("event_ts").isNull()).alias("n_no_event"),
        F.max(lag_whole_days).cast("bigint").alias("max_lag_days"),
    )


def heavy_hitter_taxa(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` taxon keys with most current records, ranked (ties by key), with their share."""
    keyed = current.where(F.col("taxon_key").isNotNull())
    counts = keyed.groupBy("taxon_key").agg(F.count("*").alias("n_records"))
    total = keyed.select(F.count("*")).scalar()
    # Global top-k: Spark plans orderBy+limit as a per-partition top-k merged once.
    top = counts.orderBy(F.desc("n_records"), F.asc("taxon_key")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_records"), F.asc("taxon_key"))))
    return ranked.select(F.col("rank").cast("int"), "taxon_key", "n_records", (F.col("n_records") / total).alias("share"))


def occurrence_sample_per_species(current: DataFrame, k: int = 50, seed: int = 0) -> DataFrame:
    """Exactly min(k, n) rows per species drawn uniformly without replacement.

    Each row gets a seeded uniform random key; a row is kept when its key is
    among the ``k`` smallest of its species. Ranking by a random key is a
    uniform draw, and the ``row_number() <= k`` filter is evaluated with a
    partial window group limit, so a species with a third of all rows sends
    only ``k`` rows per map partition to the shuffle.
    """
    rows = current.where(F.col("species").isNotNull()).select(
        "gbif_id", "species", "decimal_longitude", "decimal_latitude", "event_ts"
    )
    keyed = rows.withColumn("_u", F.xxhash64(F.lit(seed), "gbif_id"))
    w = Window.partitionBy("species").orderBy("_u", "gbif_id")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_u", "_rn")


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def occurrence_count_quantiles(current: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of records per taxon key (rank error about 1/accuracy)."""
    counts = current.where(F.col("taxon_key").isNotNull()).groupBy("taxon_key").agg(F.count("*").alias("n"))
    summary = counts.agg(
        F.percentile_approx("n", list(probs), accuracy).alias("values"), F.count("*").alias("n_taxa")
    )
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))),
        "n_taxa",
    ).select(F.col("p").cast("double"), F.col("value").cast("bigint"), "n_taxa")


# Reference SQL (DuckDB, over views named after the input tables) stating the
# same results; tests compare the DataFrame functions above with them.

_CURRENT_CTE = """
current AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY gbif_id ORDER BY modified_ts DESC, download_key DESC) AS rn
        FROM occurrences
    )
    WHERE rn = 1
)
"""

OCCURRENCE_CURRENT_SQL = f"""
WITH {_CURRENT_CTE}
SELECT gbif_id, download_key, taxon_key, scientific_name, species, basis_of_record, country_code,
       has_coordinate, has_geospatial_issue, decimal_longitude, decimal_latitude, locality, event_ts, modified_ts
FROM current
"""

OCCURRENCE_FILTER_SQL = f"""
WITH {_CURRENT_CTE}
SELECT gbif_id, taxon_key, species, basis_of_record, decimal_longitude, decimal_latitude, event_ts, modified_ts
FROM current
WHERE taxon_key IS NOT NULL
  AND basis_of_record IN ('PRESERVED_SPECIMEN', 'HUMAN_OBSERVATION', 'OBSERVATION', 'MACHINE_OBSERVATION')
  AND country_code = 'CA'
  AND has_coordinate
  AND decimal_longitude IS NOT NULL
  AND decimal_latitude IS NOT NULL
  AND NOT has_geospatial_issue
  AND taxon_key IN (SELECT taxon_key FROM taxon_keys WHERE taxon_key IS NOT NULL)
"""

HEAVY_HITTER_TAXA_SQL = f"""
WITH {_CURRENT_CTE},
counts AS (SELECT taxon_key, count(*) AS n_records FROM current WHERE taxon_key IS NOT NULL GROUP BY taxon_key)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, taxon_key) AS INTEGER) AS rank,
       taxon_key, n_records, n_records / (SELECT sum(n_records) FROM counts) AS share
FROM counts
ORDER BY n_records DESC, taxon_key
LIMIT 20
"""

LATE_OCCURRENCE_REPORT_SQL = f"""
WITH {_CURRENT_CTE}
SELECT CAST(date_trunc('month', modified_ts) AS DATE) AS load_month,
       count(*) AS n_records,
       count(*) FILTER (WHERE event_ts IS NOT NULL
                          AND epoch_us(modified_ts) - epoch_us(event_ts) > 365 * 86400000000) AS n_late,
       count(*) FILTER (WHERE event_ts IS NULL) AS n_no_event,
       CAST(max(floor((epoch_us(modified_ts) - epoch_us(event_ts)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM current
GROUP BY 1
"""

OCCURRENCE_QUARANTINE_SQL = r"""
SELECT gbif_id, modified_ts, reasons
FROM (
    SELECT gbif_id, modified_ts, list_filter([
        CASE WHEN taxon_key IS NULL THEN 'null_taxon_key' END,
        CASE WHEN species IS NULL OR regexp_matches(species, '^[ \t\r\n]*$') THEN 'null_species' END,
        CASE WHEN has_coordinate AND (decimal_longitude IS NULL OR decimal_latitude IS NULL
                                      OR decimal_longitude < -180 OR decimal_longitude > 180
                                      OR decimal_latitude < -90 OR decimal_latitude > 90
                                      OR (decimal_longitude = 0 AND decimal_latitude = 0))
             THEN 'bad_coordinates' END,
        CASE WHEN event_ts IS NULL THEN 'missing_event_ts' END,
        CASE WHEN event_ts > modified_ts THEN 'event_after_load' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM occurrences
)
WHERE len(reasons) > 0
"""
