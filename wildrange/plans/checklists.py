"""Checklist preparation: merging source lists, the wanted key set, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildrange.functions.text import binomial, rtrim_ws


def checklist_a_names(checklist_a: DataFrame) -> DataFrame:
    """Rows of the first checklist with their 'Genus epithet' name; the all-NULL tail is dropped."""
    blank = F.col("genus").isNull() & F.col("epithet").isNull() & F.col("crop").isNull()
    return checklist_a.where(~blank).select("row_id", "crop", binomial("genus", "epithet").alias("species"))


def checklist_b_names(checklist_b: DataFrame) -> DataFrame:
    """Rows of the second checklist with the species name right-trimmed."""
    return checklist_b.withColumn("species", rtrim_ws("species"))


def checklist_merge(checklist_a: DataFrame, checklist_b: DataFrame) -> DataFrame:
    """Full outer join of the two checklists on exact names, keeping both crop labels.

    A name present n times in one list and m times in the other gives n*m rows;
    an unmatched row gives one row with the other side NULL.
    """
    a = checklist_a_names(checklist_a).select(
        F.col("species").alias("name_a"), F.col("crop").alias("crop_a"), F.col("row_id").alias("row_a")
    )
    b = checklist_b_names(checklist_b).select(
        F.col("species").alias("name_b"),
        F.col("crop").alias("crop_b"),
        "genepool",
        "graftstock",
        "trait",
        "ontology",
        "breeding_type",
        F.col("row_id").alias("row_b"),
    )
    joined = a.join(b, a["name_a"] == b["name_b"], "full")
    return joined.select(
        F.coalesce("name_a", "name_b").alias("species"),
        "crop_a",
        "crop_b",
        "genepool",
        "graftstock",
        "trait",
        "ontology",
        "breeding_type",
        "row_a",
        "row_b",
    )


def checklist_diff(checklist_a: DataFrame, checklist_b: DataFrame) -> DataFrame:
    """Rows of the second checklist whose trimmed name is absent from the first."""
    a = checklist_a_names(checklist_a).select("species").where(F.col("species").isNotNull())
    b = checklist_b_names(checklist_b)
    return b.join(a, "species", "left_anti").select("row_id", "species", "crop")


def taxon_key_set(taxon_keys: DataFrame) -> DataFrame:
    """Distinct non-null taxon keys over all key files, with file and row counts."""
    return (
        taxon_keys.where(F.col("taxon_key").isNotNull())
        .groupBy("taxon_key")
        .agg(F.count_distinct("source_file").alias("n_files"), F.count("*").alias("n_rows"))
    )


def category_counts(checklist: DataFrame) -> DataFrame:
    """Checklist taxa per crop group, ranked largest first (ties by group, NULL last)."""
    counts = checklist.groupBy("crop_group").agg(F.count("*").alias("n"))
    # One row per crop group: the ranking window sees a bounded, tiny input.
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last("crop_group"))
    return counts.withColumn("rank", F.row_number().over(w))


def crop_types(checklist: DataFrame, accessions: DataFrame) -> DataFrame:
    """Distinct crop labels of checklist and accessions (NULL one of them) with counts of each."""
    tagged = checklist.select("crop", F.lit(1).alias("t"), F.lit(0).alias("a")).unionByName(
        accessions.select("crop", F.lit(0).alias("t"), F.lit(1).alias("a"))
    )
    return tagged.groupBy("crop").agg(F.sum("t").cast("bigint").alias("n_taxa"), F.sum("a").cast("bigint").alias("n_accessions"))


# Reference SQL (DuckDB, over views named after the input tables) stating the
# same results; tests compare the DataFrame functions above with them.

CHECKLIST_DIFF_SQL = r"""
SELECT b.row_id, regexp_replace(b.species, '[ \t\r\n]+$', '') AS species, b.crop
FROM checklist_b AS b
WHERE regexp_replace(b.species, '[ \t\r\n]+$', '') NOT IN (
    SELECT regexp_replace(coalesce(CAST(genus AS VARCHAR), 'NA') || ' ' || coalesce(CAST(epithet AS VARCHAR), 'NA'),
                          '[ \t\r\n]+$', '')
    FROM checklist_a
    WHERE NOT (genus IS NULL AND epithet IS NULL AND crop IS NULL)
)
"""

TAXON_KEY_SET_SQL = """
SELECT taxon_key, count(DISTINCT source_file) AS n_files, count(*) AS n_rows
FROM taxon_keys
WHERE taxon_key IS NOT NULL
GROUP BY taxon_key
"""

CATEGORY_COUNTS_SQL = """
SELECT crop_group, n, row_number() OVER (ORDER BY n DESC, crop_group ASC NULLS LAST) AS rank
FROM (SELECT crop_group, count(*) AS n FROM taxa_checklist GROUP BY crop_group)
"""

CROP_TYPES_SQL = """
SELECT crop, CAST(sum(t) AS BIGINT) AS n_taxa, CAST(sum(a) AS BIGINT) AS n_accessions
FROM (
    SELECT crop, 1 AS t, 0 AS a FROM taxa_checklist
    UNION ALL
    SELECT crop, 0 AS t, 1 AS a FROM garden_accessions
)
GROUP BY crop
"""

CHECKLIST_MERGE_SQL = r"""
WITH a AS (
    SELECT regexp_replace(coalesce(CAST(genus AS VARCHAR), 'NA') || ' ' || coalesce(CAST(epithet AS VARCHAR), 'NA'),
                          '[ \t\r\n]+$', '') AS name_a,
           crop AS crop_a, row_id AS row_a
    FROM checklist_a
    WHERE NOT (genus IS NULL AND epithet IS NULL AND crop IS NULL)
), b AS (
    SELECT regexp_replace(species, '[ \t\r\n]+$', '') AS name_b, crop AS crop_b,
           genepool, graftstock, trait, ontology, breeding_type, row_id AS row_b
    FROM checklist_b
)
SELECT coalesce(name_a, name_b) AS species, crop_a, crop_b, genepool, graftstock, trait, ontology, breeding_type,
       row_a, row_b
FROM a FULL OUTER JOIN b ON a.name_a = b.name_b
"""
