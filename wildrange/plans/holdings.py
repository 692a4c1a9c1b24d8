"""Which gardens hold which wild relatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildrange.functions.text import is_blank
from wildrange.plans.accessions import accession_compile, accession_match

#: Endings that gardens abbreviate in their own files, and what they stand for.
ABBREVIATIONS = {
    " BG": " Botanical Garden",
    " Arb.": " Arboretum",
    " RF": " Research Farm",
    " SB": " Seed Bank",
    " Univ. Garden": " University Garden",
}


def full_name(garden: Column) -> Column:
    """``garden`` with an abbreviated ending written out; NULL if it has none."""
    choices = [
        F.when(garden.endswith(short), F.concat(garden.substr(F.lit(1), F.length(garden) - len(short)), F.lit(long)))
        for short, long in ABBREVIATIONS.items()
    ]
    return F.coalesce(*choices)


def garden_holdings(garden_accessions: DataFrame, garden_inventory: DataFrame, gardens: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per checklist species and garden: accessions, inventory rows and plants held, and how many gardens hold the species.

    A garden name counts as listed as it is, or with its ending written out, if
    the garden directory has it; other names stay as written.
    """
    taxa = checklist.select("species").distinct()
    amounts = garden_inventory.select("inv_id", "quantity")
    nothing = F.lit(None).cast("bigint")
    accessions = accession_compile(garden_accessions).join(taxa, "species", "left_semi")
    inventory = accession_match(garden_inventory, checklist).join(amounts, "inv_id")
    held = accessions.select("species", "garden", F.lit(1).alias("a"), F.lit(0).alias("i"), nothing.alias("quantity")).unionByName(
        inventory.select("species", "garden", F.lit(0).alias("a"), F.lit(1).alias("i"), F.col("quantity").cast("bigint").alias("quantity"))
    )
    # One row for each species and written name, so that names are resolved on the small side.
    sums = [F.sum("a").cast("bigint").alias("a"), F.sum("i").cast("bigint").alias("i"), F.sum("quantity").alias("quantity")]
    written_names = held.where(~is_blank("garden")).groupBy("species", "garden").agg(*sums)
    known = gardens.select("garden").distinct()
    named = (
        written_names.withColumn("full", full_name(F.col("garden")))
        .join(known.select("garden", F.lit(True).alias("as_written")), "garden", "left")
        .join(known.select(F.col("garden").alias("full"), F.lit(True).alias("as_full")), "full", "left")
    )
    name = F.when(F.col("as_written").isNull() & F.col("as_full").isNotNull(), F.col("full")).otherwise(F.col("garden"))
    listed = F.coalesce("as_written", "as_full", F.lit(False))
    per = named.withColumns({"garden": name, "listed": listed}).groupBy("species", "garden", "listed").agg(*sums)
    counts = per.groupBy("species").agg(F.count("*").alias("n_gardens"))
    return per.join(counts, "species").select(
        "species", "garden", "listed", F.col("a").alias("n_accessions"), F.col("i").alias("n_inventory"), "quantity", "n_gardens"
    )
