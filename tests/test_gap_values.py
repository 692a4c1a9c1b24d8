"""Gap tables, coverage and what is derived from them, on small tables with known answers."""

from __future__ import annotations

import pytest

from wildrange.plans import coverage, gaps, holdings

ACCESSION = (
    "acc_id long, garden string, species string, variant string, latitude double, longitude double, country string,"
    " iucn_red_list string, province string, eco_name string, eco_code string, geo_province string"
)


@pytest.fixture(scope="module")
def tables(spark):
    checklist = spark.createDataFrame(
        [("Alba una", "Fruits", "apple", "LC"), ("Alba dua", "Fruits", "pear", None), ("Alba tria", "Nuts", "hazel", "EN"), ("Alba nulla", "Nuts", "walnut", "EN")],
        "species string, crop_group string, crop string, iucn_status string",
    )
    pairs = [("Alba una", "North"), ("Alba una", "East"), ("Alba una", "South"), ("Alba dua", "North"), ("Alba dua", "West"), ("Alba tria", "West"), ("Alba nulla", None)]
    native = spark.createDataFrame([(s, "province", r) for s, r in pairs], "species string, region_level string, region string")
    rows = [
        (1, "Rose BG", "Alba una", "Canada", "North"),
        (2, "Lily BG", "Alba una", None, "North"),
        (3, "Rose BG", "Alba una", "Canada", None),
        (4, "Rose BG", "Alba dua", "USA", "North"),
        (5, "Lily BG", "Alba tria", "Canada", "East"),
    ]
    accessions = spark.createDataFrame([(i, g, s, None, None, None, c, None, p, None, None, p) for i, g, s, c, p in rows], ACCESSION)
    return checklist, native, gaps.gap_table_province(native, accessions, checklist).cache()


def test_gap_table_rows(tables):
    _, _, gap = tables
    got = {(r["species"], r["province"], r["acc_id"], r["in_range"]) for r in gap.collect()}
    assert got == {
        ("Alba una", "North", 1, True),
        ("Alba una", "North", 2, True),
        ("Alba una", None, 3, False),
        ("Alba una", "East", None, True),
        ("Alba una", "South", None, True),
        ("Alba dua", "North", 4, True),
        ("Alba dua", "West", None, True),
        ("Alba tria", "West", None, True),
        ("Alba tria", "East", 5, False),
        ("Alba nulla", None, None, False),
    }
    assert gap.count() == len(got)


def test_coverage_figures(tables):
    checklist, _, gap = tables
    got = {r["species"]: tuple(r)[3:] for r in coverage.coverage(gap, checklist, "province").collect()}
    assert got == {
        "Alba una": (3, 1, pytest.approx(1 / 3), 2, 1, 3, 1),
        # The region that only a foreign accession matches drops out with it.
        "Alba dua": (1, 0, 0.0, 0, 0, 0, 0),
        "Alba tria": (2, 1, 0.5, 1, 0, 1, 1),
    }


def test_changes_turn_the_first_table_into_the_second(tables):
    _, _, gap = tables
    rows = gap.select("species", "province", "acc_id")
    before, after = rows.where("acc_id is null or acc_id <> 1"), rows.where("province is not null").unionByName(rows.where("acc_id = 5"))
    got = {tuple(r) for r in gaps.gap_changes(before, after).collect()}
    assert got == {
        ("added", "Alba una", "North", 1, 1),
        ("added", "Alba tria", "East", 5, 1),
        ("removed", "Alba una", None, 3, 1),
        ("removed", "Alba nulla", None, None, 1),
    }
    assert gaps.gap_changes(after, after).count() == 0


def test_holdings_resolve_garden_names(spark):
    taxa = spark.createDataFrame([("Alba una", "Fruits", "apple")], "species string, crop_group string, crop string")
    gardens = spark.createDataFrame([("Rose Botanical Garden",), ("Elm SB",)], "garden string")
    accession = "acc_id long, source_file string, file_row long, garden string, crop string, species string, variant string, latitude string, longitude string, country string, province string, iucn_red_list string"
    names = ["Rose BG", "Rose Botanical Garden", "Elm SB", "Oak Arb.", " ", None]
    held = spark.createDataFrame([(i, "f", i, g, None, "Alba una", *[None] * 6) for i, g in enumerate(names)], accession)
    stock = spark.createDataFrame(
        [(1, "Rose BG", "Alba una", 4), (2, "Rose BG", "Alba una", None), (3, "Rose BG", "Alba dua", 9)], "inv_id long, garden string, raw_name string, quantity int"
    )
    got = {tuple(r)[1:] for r in holdings.garden_holdings(held, stock, gardens, taxa).collect()}
    assert got == {("Rose Botanical Garden", True, 2, 2, 4, 3), ("Elm SB", True, 1, 0, None, 3), ("Oak Arb.", False, 1, 0, None, 3)}


@pytest.fixture(scope="module")
def rows(tables):
    _, _, gap = tables
    return gaps.gap_rows(gap, gap.limit(0))


def test_represented_and_missing_taxa(tables):
    checklist, _, gap = tables
    figures = coverage.coverage(gap, checklist, "province")
    assert [r["species"] for r in coverage.missing_taxa(checklist, figures).collect()] == ["Alba nulla"]
    assert {(r["garden"], r["n"]) for r in coverage.garden_counts(gap).collect()} == {("Rose BG", 3), ("Lily BG", 2)}
    assert {r["species"]: r["held"] for r in coverage.held_species(gap).collect()} == {"Alba una": True, "Alba dua": False, "Alba tria": True, "Alba nulla": False}
    by_status = {r["iucn_status"]: (r["held"], r["n"]) for r in coverage.representation_by_iucn(gap, checklist).collect()}
    assert by_status == {"LC": (1, 1), None: (0, 1), "EN": (1, 2)}
    assert tuple(coverage.representation_overall(gap).first())[1:] == (2, 4, 0.5)
