import os
import shutil

import pytest

from starmart import Warehouse
from starmart.plans.repairs import compact_appended_tables
from starmart.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.helpers import row_multiset, make_df, collect_tuples

ID_NAME_SCHEMA = "id bigint, name string"


def test_draft_is_not_visible_before_publish_or_after_failure(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.draft() as draft:
        draft.replace("a", make_df(spark, [(1, "x")], ID_NAME_SCHEMA))
        assert collect_tuples(draft["a"]) == [(1, "x")]
        assert "a" not in warehouse.current()
        raise ZeroDivisionError
    with pytest.raises(KeyError, match="no table 'a'"):
        warehouse.current()["a"]


def test_overwriting_table_from_itself_keeps_old_releases_readable(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace("a", make_df(spark, [(1, "x")], ID_NAME_SCHEMA))
    with warehouse.draft() as draft:
        draft.replace("a", draft["a"].selectExpr("id + 1 AS id", "name"))
    assert collect_tuples(warehouse.current()["a"]) == [(2, "x")]
    assert collect_tuples(warehouse.release(1)["a"]) == [(1, "x")]


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_draft = warehouse.draft()
    second_draft = Warehouse(spark, warehouse.root.location).draft()
    first_draft.create("a", ID_NAME_SCHEMA)
    second_draft.create("b", ID_NAME_SCHEMA)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert list(warehouse.current().tables) == ["a"]


def test_append_matches_columns_by_name_and_preserves_schema(spark, warehouse):
    draft = warehouse.draft()
    draft.create("a", ID_NAME_SCHEMA)
    draft.append("a", make_df(spark, [("x", 1)], "name string, id int"))
    draft.append("a", make_df(spark, [(2,)], "id int"))
    assert draft["a"].dtypes == [("id", "bigint"), ("name", "string")]
    assert row_multiset(draft["a"]) == row_multiset([(1, "x"), (2, None)])
    with pytest.raises(ValueError, match="nmae"):
        draft.append("a", make_df(spark, [(3, "y")], "id int, nmae string"))


def test_only_affected_partitions_are_read_and_rewritten(spark, warehouse):
    draft = warehouse.draft()
    layout = {"tens": "id DIV 10"}
    scanned_ids = []
    draft.replace(
        "a", make_df(spark, [(1, "x"), (11, "y"), (12, "y"), (21, "z")], ID_NAME_SCHEMA)
    )

    def update_name(changed_id: int) -> set[str]:
        def merge(existing_df):
            scanned_ids.append(sorted(row.id for row in existing_df.collect()))
            return existing_df.selectExpr(
                "id", f"IF(id = {changed_id}, 'new', name) AS name"
            )

        draft.rewrite_partitions(
            "a", layout, spark.range(changed_id, changed_id + 1), merge
        )
        return set(draft["a"].inputFiles())

    assert {uri.split("/")[-2] for uri in update_name(1) ^ update_name(12)} == {
        "tens=1"
    }
    assert scanned_ids == [[1, 11, 12, 21], [11, 12]]
    draft.append("a", make_df(spark, [(22, "w")], ID_NAME_SCHEMA))
    parquet_df = spark.read.parquet(*update_name(22))
    assert row_multiset(parquet_df) == row_multiset(
        [(1, "new"), (11, "y"), (12, "new"), (21, "z"), (22, "new")]
    )


def test_added_columns_are_null_in_existing_rows(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("a", make_df(spark, [(1, "x")], ID_NAME_SCHEMA))
    draft.add_columns("a", "name string, size int")
    draft.append("a", make_df(spark, [(2, "y", 5)], f"{ID_NAME_SCHEMA}, size int"))
    assert row_multiset(draft["a"]) == row_multiset([(1, "x", None), (2, "y", 5)])


def test_quarantine_append_is_idempotent_and_keeps_existing_rows(spark, warehouse):
    draft = warehouse.draft()
    for rows in ([(1, None)] * 2, [(2, "y")], [(1, None)] * 2):
        draft.append_unlisted("a", make_df(spark, rows, ID_NAME_SCHEMA))
    assert row_multiset(draft["a"]) == {(1, None): 2, (2, "y"): 1}


def test_cached_max_id_is_invalidated_when_another_job_writes(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("a", spark.range(3))
    draft.note_greatest_id("a", 2)
    assert draft.publish().tables["a"].greatest_id == 2
    draft = warehouse.draft()
    draft.append("a", spark.range(3, 5))
    assert draft.tables["a"].greatest_id is None


def test_appends_are_compacted_into_one_folder(spark, warehouse):
    for step in range(3):
        with warehouse.draft() as draft:
            draft.append("a", spark.range(step, step + 1))
    compact_appended_tables(warehouse)
    assert sorted(collect_tuples(warehouse.current()["a"])) == [(0,), (1,), (2,)]
    assert len(warehouse.current().tables["a"].folders) == 1


def test_unused_folders_excludes_retained_releases_and_open_drafts(spark, warehouse):
    for _ in range(3):
        with warehouse.draft() as draft:
            draft.replace("a", spark.range(1))
            draft.append("b", spark.range(1))
    warehouse.draft().replace("a", spark.range(1))
    (oldest_folder,) = warehouse.release(1).tables["a"].folders
    assert warehouse.unused_folders(keep=2) == [warehouse.root / oldest_folder]


def test_materialized_view_is_dropped_when_source_changes(spark, warehouse):
    draft = warehouse.draft()
    source_df = draft.replace("a", make_df(spark, [(1, "x")], ID_NAME_SCHEMA))
    draft.materialize_view("names", source_df.select("name"), ["a"])
    draft.append("b", source_df)
    assert collect_tuples(draft["names"]) == [("x",)]
    draft.append("a", source_df)
    assert "names" not in draft


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    with warehouse.draft() as draft:
        draft.replace("a", make_df(spark, [(1, "x")], ID_NAME_SCHEMA))
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    copied_df = Warehouse(spark, str(tmp_path / "copy")).current()["a"]
    assert collect_tuples(copied_df) == [(1, "x")]
    assert all("/copy/" in uri for uri in copied_df.inputFiles())


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert inner_path.startswith(get_shared_folder(spark).removeprefix("file:"))
        assert os.path.exists(inner_path)
    assert not os.path.exists(inner_path)
    assert outer_df.count() == 3
