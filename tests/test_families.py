"""Families of misread strings."""

import pytest

from sparkstat.operators.families import spelling_families
from sparkstat.plans.sequences import PANEL_STRING_FAMILIES_SQL, panel_string_families
from tests.support import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(panel_string_families(spark, data_dir), duck(data_dir, PANEL_STRING_FAMILIES_SQL), ["seq_id"])


def test_chains_case_lengths_and_ties(spark):
    rows = [
        ("p", 9, "cat"), ("p", 2, "cot"), ("p", 3, "cog"), ("p", 4, "cog"),  # a chain: cat and cog differ twice
        ("p", 5, "Xyz"), ("p", 6, "xYz"), ("p", 7, "cats"), ("q", 1, "cat"),  # other case, length or panel
        ("p", 11, ""), ("p", 10, ""), ("p", 12, "é"), ("p", 13, "𝄞"), ("p", 14, None),
        ("r", 20, "ab"), ("r", 21, "aa"),
    ]
    items = spark.createDataFrame(rows, "panel string, seq_id long, value string")
    got = {r["seq_id"]: (r["family"], r["corrected"]) for r in spelling_families(items, "panel", "seq_id", "value").collect()}
    chain = {i: (2, "cog") for i in (9, 2, 3, 4)}
    assert got == chain | {
        5: (5, "Xyz"), 6: (6, "xYz"), 7: (7, "cats"), 1: (1, "cat"), 10: (10, ""), 11: (10, ""),
        12: (12, "é"), 13: (12, "é"), 20: (20, "aa"), 21: (20, "aa"),
    }
