"""Tests for the generic dimension loaders."""

import pytest

from starmart import update_dimension, update_dimension_by_key
from starmart.operators.constraints import ConstraintViolation
from starmart.plans.dimensions import load_dimensions
from starmart.queries.workspace import read_log, create_working_copy
from tests.helpers import row_multiset, make_df, collect_tuples, star_contents

STORED_ROW = (1, "A", "X")
INCOMING_ROWS = [
    ("X", "Z"),
    ("A", "X"),
    ("C", "Y"),
    ("B", "X"),
    ("C", "Y"),
    ("D", None),
]
LOCATION_SCHEMA = "id bigint, city string, province string"


@pytest.fixture
def places(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace("places", make_df(spark, [STORED_ROW], LOCATION_SCHEMA))
    return warehouse


@pytest.mark.parametrize(
    "match, added",
    [
        ("row", [(2, "B", "X"), (3, "C", "Y"), (4, "D", None), (5, "X", "Z")]),
        ("value", [(2, "C", "Y"), (3, "C", "Y")]),
    ],
)
def test_update_assigns_surrogate_keys_and_is_idempotent(spark, places, match, added):
    incoming_df = make_df(spark, INCOMING_ROWS, "city string, province string")
    for _ in range(2):
        dimension_df = update_dimension(places, "places", incoming_df, match=match)
        assert sorted(collect_tuples(dimension_df)) == [STORED_ROW, *added]


def test_values_match_across_numeric_types_but_not_against_strings(spark, warehouse):
    with warehouse.draft() as draft:
        schema = "key int, `año` int, `screen size` double, name string"
        draft.replace("sizes", make_df(spark, [(7, 1, 2.0, "3")], schema))
    incoming_rows = [("a", 1.0, 50), ("b", 60.0, 2), ("1", 3.0, 7)]
    incoming_df = make_df(
        spark, incoming_rows, "name string, `screen size` double, `año` int"
    )

    dimension_df = update_dimension(
        warehouse, "sizes", incoming_df, "key", match="value"
    )
    assert sorted(collect_tuples(dimension_df)) == [(7, 1, 2.0, "3"), (8, 7, 3.0, "1")]


def test_rejects_unknown_match_mode(spark, places):
    with pytest.raises(ValueError, match="match"):
        update_dimension(
            places, "places", make_df(spark, [], "city string"), match="fuzzy"
        )


def test_quarantines_rows_with_duplicate_or_null_source_keys(spark, places):
    incoming_rows = [(1, "B", "Y"), (8, "C", "Y")] * 2 + [
        (7, "A", "X"),
        (None, None, None),
    ]
    for _ in range(2):
        dimension_df = update_dimension_by_key(
            places, "places", make_df(spark, incoming_rows, LOCATION_SCHEMA)
        )
        assert sorted(collect_tuples(dimension_df)) == [STORED_ROW, (7, "A", "X")]
    assert row_multiset(places.current()["places_quarantine"]) == {
        (8, "C", "Y", "repeated_id"): 2,
        (None, None, None, "null_id"): 1,
    }


def test_strict_update_inserts_nothing_if_any_row_is_rejected(spark, places):
    incoming_df = make_df(spark, [(7, "A", "X"), (None, "C", "Y")], LOCATION_SCHEMA)
    with pytest.raises(ConstraintViolation, match="null_id"):
        update_dimension_by_key(places, "places", incoming_df, strict=True)
    assert collect_tuples(places.current()["places"]) == [STORED_ROW]


def test_reloading_log_adds_no_dimension_members(spark, awkward_dir):
    draft = create_working_copy(spark, awkward_dir).draft()
    log_df = read_log(spark, awkward_dir)
    load_dimensions(draft, log_df, ["seq"])
    after_first_load = star_contents(draft)
    load_dimensions(draft, log_df.repartition(5), ["seq"])
    assert star_contents(draft) == after_first_load
