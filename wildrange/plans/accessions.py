"""Garden accessions and inventories: compiling, name matching, validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildrange.functions.text import (
    NAME_SPLIT_PATTERN,
    blank_to_null,
    coordinate_text_bad,
    is_blank,
    parse_coordinate,
    rtrim_ws,
    split_name,
)

ACCESSION_COLUMNS = (
    "acc_id",
    "source_file",
    "file_row",
    "garden",
    "crop",
    "species",
    "variant",
    "latitude",
    "longitude",
    "country",
    "province",
    "iucn_red_list",
)


def accession_compile(garden_accessions: DataFrame) -> DataFrame:
    """One typed row per accession: coordinates parsed, blank text fields NULL.

    Rows that look identical stay separate accessions.
    """
    blanks = {c: blank_to_null(c) for c in ("garden", "variant", "country", "province", "iucn_red_list")}
    coords = {"latitude": parse_coordinate("latitude"), "longitude": parse_coordinate("longitude")}
    return garden_accessions.withColumns({**blanks, **coords}).select(*ACCESSION_COLUMNS)


def checklist_species(checklist: DataFrame) -> DataFrame:
    """``(species, crop_group, crop)`` of the checklist, broadcast when measured small."""
    return checklist.select("species", "crop_group", "crop")


def inventory_names(garden_inventory: DataFrame, pattern: str = NAME_SPLIT_PATTERN) -> DataFrame:
    """Every inventory row with its raw name split into species and variant."""
    species, variant = split_name("raw_name", pattern)
    return garden_inventory.select("inv_id", "garden", species.alias("species"), variant.alias("variant"))


def accession_match(garden_inventory: DataFrame, checklist: DataFrame, pattern: str = NAME_SPLIT_PATTERN) -> DataFrame:
    """Inventory rows whose split species name is on the checklist, with its group and crop."""
    return inventory_names(garden_inventory, pattern).join(checklist_species(checklist), "species").select(
        "inv_id", "garden", "species", "variant", "crop_group", "crop"
    )


def accession_reasons(garden_accessions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Raw accession rows with the array of validation checks each fails."""
    names = checklist.select("species").distinct().withColumn("_listed", F.lit(True))
    lat, lon = parse_coordinate("latitude"), parse_coordinate("longitude")
    checks = [
        ("blank_garden", is_blank("garden")),
        ("blank_species", is_blank("species")),
        ("bad_coordinate_text", coordinate_text_bad("latitude") | coordinate_text_bad("longitude")),
        ("half_coordinates", lat.isNull() != lon.isNull()),
        ("out_of_range", F.coalesce(~lat.between(-90, 90), F.lit(False)) | F.coalesce(~lon.between(-180, 180), F.lit(False))),
        ("off_checklist", F.col("_listed").isNull()),
    ]
    flagged = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda r: r.isNotNull())
    return garden_accessions.join(names, "species", "left").withColumn("reasons", flagged).drop("_listed")


def accession_quarantine(garden_accessions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Accession rows failing at least one check, with every reason in a fixed order."""
    return (
        accession_reasons(garden_accessions, checklist)
        .where(F.size("reasons") > 0)
        .select("acc_id", "source_file", "file_row", "reasons")
    )


def accession_valid(garden_accessions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Accession rows passing every check, in the raw accession schema."""
    return accession_reasons(garden_accessions, checklist).where(F.size("reasons") == 0).select(*ACCESSION_COLUMNS)


def garden_name_audit(garden_accessions: DataFrame, garden_inventory: DataFrame, gardens: DataFrame) -> DataFrame:
    """Every garden name in use or listed, with row counts and whether the directory lists it."""
    tagged = (
        garden_accessions.select("garden", F.lit(1).alias("a"), F.lit(0).alias("i"), F.lit(False).alias("l"))
        .unionByName(garden_inventory.select("garden", F.lit(0).alias("a"), F.lit(1).alias("i"), F.lit(False).alias("l")))
        .unionByName(gardens.select("garden", F.lit(0).alias("a"), F.lit(0).alias("i"), F.lit(True).alias("l")))
        .where(F.col("garden").isNotNull())
    )
    return tagged.groupBy("garden").agg(
        F.sum("a").cast("bigint").alias("n_accessions"),
        F.sum("i").cast("bigint").alias("n_inventory"),
        F.max("l").alias("listed"),
    )


REPEAT_KEY = ("garden", "species", "variant", "latitude", "longitude", "country", "province")


def accession_repeat_report(garden_accessions: DataFrame) -> DataFrame:
    """Groups of two or more accession rows identical on the stored descriptive text.

    ``groupBy`` treats NULL as equal to NULL, as the report requires.
    """
    return (
        garden_accessions.groupBy(*REPEAT_KEY)
        .agg(F.min("acc_id").alias("first_acc_id"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .select("first_acc_id", "garden", "species", "variant", "n")
    )


def inventory_intake_trend(garden_inventory: DataFrame, checklist: DataFrame) -> DataFrame:
    """Matched wild-relative accessions received per garden and UTC year."""
    matched = accession_match(garden_inventory, checklist).select("inv_id", "species")
    inv = garden_inventory.select("inv_id", "garden", "received_ts", "quantity")
    rows = matched.join(inv, "inv_id")
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros("received_ts") / 86_400_000_000).cast("int")))
    return rows.groupBy("garden", year.alias("year")).agg(
        F.count("*").alias("n_accessions"),
        F.count_distinct("species").alias("n_species"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def candidate_names(garden_accessions: DataFrame, garden_inventory: DataFrame) -> DataFrame:
    """Right-trimmed species names from accession files and from split inventory names, with row counts."""
    acc = garden_accessions.select(rtrim_ws("species").alias("name"))
    inv = inventory_names(garden_inventory).select(F.col("species").alias("name"))
    return acc.unionByName(inv).where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("n_rows"))


def taxon_name_reconcile(
    garden_accessions: DataFrame, garden_inventory: DataFrame, checklist: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Nearest checklist name (Levenshtein on lower case, at most ``max_distance``) for off-checklist names.

    Candidates come from an equi-join, not from comparing all pairs. If two
    strings are within d edits, cutting the first into d+1 pieces leaves at
    least one piece unedited, and that piece appears in the second string
    shifted by at most d positions, with lengths differing by at most d. So
    each garden name emits its d+1 pieces keyed by (length, piece index,
    text), and each checklist name emits, for every length within d of its own,
    the substrings that such a piece could match. The exact distance is then
    computed with the built-in ``levenshtein``; ties go to the smallest name.
    """
    d = max_distance
    k = d + 1
    names = candidate_names(garden_accessions, garden_inventory)
    listed = checklist.select("species").distinct()
    missing = names.join(listed, names["name"] == listed["species"], "left_anti")

    def piece_start(length, i):
        return F.floor(i * length / k).cast("int")

    low_a = F.lower(F.col("name"))
    len_a = F.char_length(low_a)
    pieces_a = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.struct(
            i.alias("i"),
            F.substring(low_a, piece_start(len_a, i) + 1, piece_start(len_a, i + 1) - piece_start(len_a, i)).alias("p"),
        ),
    )
    left = missing.select("name", low_a.alias("name_low"), len_a.alias("len"), F.explode(pieces_a).alias("pc")).select(
        "name", "name_low", "len", F.col("pc.i").alias("i"), F.col("pc.p").alias("p")
    )

    low_b = F.lower(F.col("species"))
    len_b = F.char_length(low_b)
    lengths = F.filter(F.sequence(len_b - d, len_b + d), lambda la: la >= 1)

    def windows(la):
        def at(i):
            st = piece_start(la, i)
            width = piece_start(la, i + 1) - st
            shifts = F.filter(F.sequence(st - d, st + d), lambda s0: (s0 >= 0) & (s0 + width <= len_b))
            return F.transform(
                shifts, lambda s0: F.struct(la.alias("len"), i.alias("i"), F.substring(low_b, s0 + 1, width).alias("p"))
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), at))

    probes = F.array_distinct(F.flatten(F.transform(lengths, windows)))
    right = listed.select(F.col("species").alias("match"), low_b.alias("match_low"), F.explode(probes).alias("w")).select(
        "match", "match_low", F.col("w.len").alias("len"), F.col("w.i").alias("i"), F.col("w.p").alias("p")
    )
    cand = left.join(right, ["len", "i", "p"]).select("name", "match", "name_low", "match_low").distinct()
    scored = cand.withColumn("distance", F.levenshtein("name_low", "match_low", d)).where(F.col("distance") >= 0)
    best = scored.groupBy("name").agg(F.min(F.struct("distance", "match")).alias("b"))
    return missing.join(best, "name", "left").select(
        "name", "n_rows", F.col("b.match").alias("match"), F.col("b.distance").cast("int").alias("distance")
    )


# Reference SQL (DuckDB, over views named after the input tables) stating the
# same results; tests compare the DataFrame functions above with them.

GARDEN_NAME_AUDIT_SQL = """
SELECT garden, CAST(sum(a) AS BIGINT) AS n_accessions, CAST(sum(i) AS BIGINT) AS n_inventory, bool_or(l) AS listed
FROM (
    SELECT garden, 1 AS a, 0 AS i, false AS l FROM garden_accessions
    UNION ALL
    SELECT garden, 0, 1, false FROM garden_inventory
    UNION ALL
    SELECT garden, 0, 0, true FROM gardens
)
WHERE garden IS NOT NULL
GROUP BY garden
"""

ACCESSION_REPEAT_REPORT_SQL = """
SELECT min(acc_id) AS first_acc_id, garden, species, variant, count(*) AS n
FROM garden_accessions
GROUP BY garden, species, variant, latitude, longitude, country, province
HAVING count(*) >= 2
"""

_BLANK = r"'^[ \t\r\n]*$'"
_DOT_DECIMAL_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _blank_to_null_sql(c: str) -> str:
    return f"CASE WHEN NOT regexp_matches({c}, {_BLANK}) THEN {c} END"


def _coordinate_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_DOT_DECIMAL_SQL}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


ACCESSION_COMPILE_SQL = f"""
SELECT acc_id, source_file, file_row, {_blank_to_null_sql("garden")} AS garden, crop, species,
       {_blank_to_null_sql("variant")} AS variant,
       {_coordinate_sql("latitude")} AS latitude, {_coordinate_sql("longitude")} AS longitude,
       {_blank_to_null_sql("country")} AS country, {_blank_to_null_sql("province")} AS province,
       {_blank_to_null_sql("iucn_red_list")} AS iucn_red_list
FROM garden_accessions
"""

# Inventory names split once at the first separator match; (?s) lets every dot match any character.
_INVENTORY_SPLIT_CTE = r"""
cleaned AS (
    SELECT inv_id, garden, replace(raw_name, '[', '(') AS n FROM garden_inventory
), split AS (
    SELECT inv_id, garden,
           regexp_replace(
               CASE WHEN regexp_matches(n, '(?s) var. | cv.| subsp.|''|\(')
                    THEN regexp_extract(n, '(?s)^(.*?)(?: var. | cv.| subsp.|''|\()', 1) ELSE n END,
               '[ \t\r\n]+$', '') AS species,
           CASE WHEN regexp_matches(n, '(?s) var. | cv.| subsp.|''|\(')
                THEN regexp_extract(n, '(?s)^.*?(?: var. | cv.| subsp.|''|\()(.*)$', 1) ELSE '' END AS variant
    FROM cleaned
), matched AS (
    SELECT s.inv_id, s.garden, s.species, s.variant, c.crop_group, c.crop
    FROM split AS s JOIN taxa_checklist AS c ON s.species = c.species
)
"""

ACCESSION_MATCH_SQL = f"""
WITH {_INVENTORY_SPLIT_CTE}
SELECT inv_id, garden, species, variant, crop_group, crop FROM matched
"""

INVENTORY_INTAKE_TREND_SQL = f"""
WITH {_INVENTORY_SPLIT_CTE}
SELECT i.garden, CAST(year(i.received_ts) AS INTEGER) AS year, count(*) AS n_accessions,
       count(DISTINCT m.species) AS n_species, CAST(sum(i.quantity) AS BIGINT) AS quantity
FROM matched AS m JOIN garden_inventory AS i ON m.inv_id = i.inv_id
GROUP BY 1, 2
"""

# Brute force over every (name, checklist name) pair: fine for a test, not for a cluster.
TAXON_NAME_RECONCILE_SQL = rf"""
WITH {_INVENTORY_SPLIT_CTE}, names AS (
    SELECT regexp_replace(species, '[ \t\r\n]+$', '') AS name FROM garden_accessions
    UNION ALL
    SELECT species AS name FROM split
), counted AS (
    SELECT name, count(*) AS n_rows FROM names WHERE name IS NOT NULL GROUP BY name
), missing AS (
    SELECT * FROM counted WHERE name NOT IN (SELECT species FROM taxa_checklist)
), scored AS (
    SELECT m.name, m.n_rows, c.species AS match, levenshtein(lower(m.name), lower(c.species)) AS distance,
           row_number() OVER (PARTITION BY m.name
                              ORDER BY levenshtein(lower(m.name), lower(c.species)), c.species) AS rn
    FROM missing AS m CROSS JOIN (SELECT DISTINCT species FROM taxa_checklist) AS c
)
SELECT name, n_rows,
       CASE WHEN distance <= 2 THEN match END AS match,
       CAST(CASE WHEN distance <= 2 THEN distance END AS INTEGER) AS distance
FROM scored WHERE rn = 1
"""


def _parsed_sql(c: str) -> str:
    return f"(regexp_matches(trim({c}), {_DOT_DECIMAL_SQL}) AND TRY_CAST(trim({c}) AS DOUBLE) IS NOT NULL)"


def _bad_text_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '' AND trim({c}) <> 'NA' AND NOT regexp_matches(trim({c}), {_DOT_DECIMAL_SQL}))"


ACCESSION_QUARANTINE_SQL = f"""
SELECT acc_id, source_file, file_row, reasons
FROM (
    SELECT acc_id, source_file, file_row, list_filter([
        CASE WHEN garden IS NULL OR regexp_matches(garden, {_BLANK}) THEN 'blank_garden' END,
        CASE WHEN species IS NULL OR regexp_matches(species, {_BLANK}) THEN 'blank_species' END,
        CASE WHEN {_bad_text_sql("latitude")} OR {_bad_text_sql("longitude")} THEN 'bad_coordinate_text' END,
        CASE WHEN coalesce({_parsed_sql("latitude")}, false) <> coalesce({_parsed_sql("longitude")}, false)
             THEN 'half_coordinates' END,
        CASE WHEN {_coordinate_sql("latitude")} NOT BETWEEN -90 AND 90
               OR {_coordinate_sql("longitude")} NOT BETWEEN -180 AND 180 THEN 'out_of_range' END,
        CASE WHEN species NOT IN (SELECT species FROM taxa_checklist) OR species IS NULL THEN 'off_checklist' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM garden_accessions
)
WHERE len(reasons) > 0
"""
