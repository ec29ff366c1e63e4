"""Column history and learned checks over delivered files."""

import datetime

import pytest

from lendwise.plans import deliveries

NAME = "expect_column_values_to_"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up files: a quoted line break, null tokens, repeated numbers written
    # differently, a column that vanishes and one that comes, no records.
    contents = [
        'id,name,Flag\n1,"a\nb",true\n2,"say ""x""",False\n',
        "id,name,extra\n1,n/a,1.0\n01,,1\n\n30,c!,\n",
        "id,name,extra\n",
        "id,name,extra\nx,NULL,2\n",
    ]
    rows = [(f"in/{i}.csv", "things", datetime.datetime(2024, 1, 1 + i), c) for i, c in enumerate(contents)]
    folder = str(tmp_path_factory.mktemp("deliveries"))
    spark.createDataFrame(rows, "path string, dataset_name string, delivered_at timestamp, content string").write.parquet(
        f"{folder}/delivered_files.parquet"
    )
    return folder


def test_catalog_history(spark, folder):
    rows = deliveries.catalog_history(spark, folder).collect()
    found = {(r.run_id[3], r.column_name): (r.data_type, r.nullable, r.uniqueness, r.change) for r in rows}
    assert found == {
        ("0", "id"): ("INTEGER", False, True, "first"),
        ("0", "name"): ("VARCHAR", False, True, "first"),
        ("0", "Flag"): ("BOOLEAN", False, True, "first"),
        ("1", "id"): ("INTEGER", False, False, "changed"),
        ("1", "name"): ("VARCHAR", True, False, "changed"),
        ("1", "extra"): ("FLOAT", True, False, "new"),
        ("2", "id"): ("FLOAT", False, True, "changed"),
        ("2", "name"): ("FLOAT", False, True, "changed"),
        ("2", "extra"): ("FLOAT", False, True, "changed"),
        ("3", "id"): ("VARCHAR", False, True, "changed"),
        ("3", "name"): ("FLOAT", True, True, "changed"),
        ("3", "extra"): ("INTEGER", False, True, "changed"),
    }


def test_files_are_checked_with_rules_of_earlier_files(spark, folder, tmp_path):
    rows = deliveries.validate_deliveries_with_learned_rules(spark, folder, out=f"{tmp_path}/one").collect()
    found = {(r.path[3], r.column_name, r.rule.removeprefix(NAME)): r.unexpected_count for r in rows}
    assert all(r.success == (r.unexpected_count == 0) for r in rows)
    assert not [k for k in found if k[0] == "0"]
    assert {k[1:]: v for k, v in found.items() if k[0] == "1"} == {
        ("id", "not_be_null"): 0,
        ("id", "be_unique"): 2,
        ("id", "be_between"): 1,
        ("name", "not_be_null"): 2,
        ("name", "be_unique"): 0,
        ("name", "match_regex"): 1,
        ("Flag", "not_be_null"): None,
        ("Flag", "be_unique"): None,
        ("Flag", "be_between"): None,
    }
    assert found["3", "id", "be_between"] is None
    assert found["3", "name", "match_regex"] == 0
    assert found["3", "name", "not_be_null"] == 1
    assert found["3", "extra", "be_between"] == 1

    again = deliveries.validate_deliveries_with_learned_rules(spark, folder, known=f"{tmp_path}/one")
    first = {(r.column_name, r.rule.removeprefix(NAME)): r.unexpected_count for r in again.where("path = 'in/0.csv'").collect()}
    assert first["id", "be_between"] == 0 and first["extra", "be_between"] is None
