import pytest
from py4j.protocol import Py4JJavaError

from starmart import update_database_dimension, update_database_dimension_by_key
from starmart.plans.repairs import compact_fact
from starmart.plans.reports import successes_by_os
from starmart.sources.database import Database, get_configured_database, trial_database
from tests.helpers import row_multiset, make_df

ID_NAME_SCHEMA = "id bigint, name string"


@pytest.fixture
def database(spark):
    with trial_database(spark) as db:
        yield db


def test_database_dimension_update_inserts_only_new_rows(spark, database):
    existing_df = make_df(spark, [(7, "x"), (8, None)], ID_NAME_SCHEMA)
    database.create("pairs", existing_df, "id", generate_from=9)
    database.append("pairs", existing_df)

    names_df = make_df(spark, [("x",), ("x ",), ("x ",), (None,)], "name string")
    for _ in range(2):
        updated_rows = row_multiset(
            update_database_dimension(database, "pairs", names_df)
        )
        assert updated_rows == row_multiset([(7, "x"), (8, None), (9, "x ")])
    keyed_df = make_df(
        spark,
        [(7, "changed"), (20, "y"), (21, "a"), (21, "b"), (None, "z")],
        ID_NAME_SCHEMA,
    )
    dimension_df, rejected_df = update_database_dimension_by_key(
        database, "pairs", keyed_df
    )
    assert row_multiset(dimension_df) == updated_rows + row_multiset([(20, "y")])
    assert row_multiset(rejected_df.select("reason")) == {
        ("repeated_id",): 2,
        ("null_id",): 1,
    }


def test_oversized_string_aborts_entire_append(spark, database):
    database.create("pairs", make_df(spark, [], ID_NAME_SCHEMA), "id")
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.append(
            "pairs", make_df(spark, [(1, "x"), (2, "x" * 600)], ID_NAME_SCHEMA)
        )
    assert database.read("pairs", "id").count() == 0


def test_append_missing_inserts_only_new_ids_and_matches_columns_by_name(
    spark, database
):
    existing_df = make_df(spark, [(1, "x")], ID_NAME_SCHEMA)
    database.create("pairs", existing_df, "id")
    database.append("pairs", existing_df)
    incoming_rows = [("changed", 1), ("y", -(2**63)), (None, 2**63 - 1)]
    incoming_df = make_df(spark, incoming_rows, "name string, id bigint")
    database.append_missing("pairs", incoming_df, "id")
    assert row_multiset(database.read("pairs", "id")) == row_multiset(
        [(1, "x"), (-(2**63), "y"), (2**63 - 1, None)]
    )


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    df = make_df(spark, [(n, "x") for n in range(20)], ID_NAME_SCHEMA)
    database.create("pairs", df, "id")
    original_write = Database._write

    def commit_partially_then_retry(self, table, missing_df):
        monkeypatch.undo()
        original_write(self, table, missing_df.filter("id < 5"))
        original_write(self, table, missing_df)

    monkeypatch.setattr(Database, "_write", commit_partially_then_retry)
    database.append_missing("pairs", df, "id")
    assert row_multiset(database.read("pairs", "id")) == row_multiset(df)


def test_reads_jdbc_url_and_credentials_from_session_config(spark, database, configure):
    assert get_configured_database(spark) is None
    # Dummy credentials for this test.
    credentials = {"user": "loader", "password": "not-a-secret"}
    settings = {"url": database.url, "connections": "2", **credentials}
    configure(
        {f"spark.starmart.jdbc.{name}": value for name, value in settings.items()}
    )
    configured_db = get_configured_database(spark)

    assert configured_db.connections == 2 and "not-a-secret" not in repr(configured_db)
    configured_db.create("pairs", make_df(spark, [], ID_NAME_SCHEMA), "id")
    assert database.read("loader.pairs", "id").count() == 0
