"""Raw CSV landing and the SQL rule functions."""

import tempfile

import pytest

from shiftbook.functions.parsing import register_sql_functions
from shiftbook.operators.specs import EMPLOYEES
from shiftbook.plans import layers as L
from shiftbook.plans import refresh as rf
from shiftbook.sources.raw import read_raw_csv
from tests.test_tables import employees, lake, rows, timesheets


def test_csv_lands_every_field_as_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/employees.csv"
    with open(path, "w") as f:
        f.write('"employe_id","branch_id","salary","join_date","resign_date"\n')
        f.write("007,1,7500000,2018-08-23,\n")
        f.write("8,1,13000000,2017-04-28,2020-10-14\n")
        f.write("abc,6,5500000,2018-13-01,\n")
    df = read_raw_csv(spark, path, EMPLOYEES)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 5
    assert sorted(tuple(r) for r in df.collect()) == [
        ("007", "1", "7500000", "2018-08-23", None),
        ("8", "1", "13000000", "2017-04-28", "2020-10-14"),
        ("abc", "6", "5500000", "2018-13-01", None),
    ]


def test_sql_rule_functions(spark):
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT validate_date('2019-02-31'), validate_date('2019/08/21'), validate_date('1-Jan-2019'), "
        "validate_date('x 21\\\\08\\\\2019'), validate_time('25:55:47'), validate_time('late'), validate_time(NULL)"
    ).first()
    assert tuple(r) == (True, False, True, True, True, False, None)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    file = tmp_path / "employees.csv"
    file.write_text("branch_id,employe_id,extra,salary,join_date,resign_date\n7,1,x,100,2020-01-01,\n")
    assert read_raw_csv(spark, str(file), EMPLOYEES).collect()[0][:3] == ("1", "7", "100")
    file.write_text("employe_id,branch_id\n1,7\n")
    with pytest.raises(ValueError, match="salary"):
        read_raw_csv(spark, str(file), EMPLOYEES)


def test_csv_fields_arrive_unchanged(spark, tmp_path):
    """Made-up field texts with everything that a CSV file has to quote."""
    texts = ['say "hi", ok', "back\\slash\\", "two\nlines", "two\r\nlines", " blanks ", '"', "#", "\\\"", "é,\n\""]
    fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [f"{number},{field},,2020-01-01,\n" for number, field in enumerate(fields)]
    (tmp_path / "all.csv").write_bytes(("employe_id,branch_id,salary,join_date,resign_date\n" + "".join(lines)).encode())
    found = read_raw_csv(spark, str(tmp_path / "all.csv"), EMPLOYEES).collect()
    assert {int(r.employe_id): r.branch_id for r in found} == dict(enumerate(texts))
    assert all(r.salary is None for r in found)


def test_each_csv_file_has_its_own_header(spark, tmp_path):
    folder = tmp_path / "some files"
    folder.mkdir()
    (folder / "a 1.csv").write_text("employe_id,branch_id,salary,join_date,resign_date\n1,2,3,4,5\n")
    (folder / "b 2.csv").write_text("\nresign_date,join_date,salary,branch_id,employe_id,more\n5,4,3,2,1,0\n")
    assert rows(read_raw_csv(spark, str(folder), EMPLOYEES)) == [("1", "2", "3", "4", "5")] * 2


def test_a_missing_csv_column_changes_no_table(spark, tmp_path):
    lk = lake(spark)
    rf.full_refresh(lk, employees(spark), timesheets(spark))
    before = {t: rows(lk.read(t)) for t in (L.BRONZE_EMPLOYEES, L.BRONZE_TIMESHEETS, L.GOLD)}
    (tmp_path / "e.csv").write_text("employe_id,branch_id,salary,join_date,resign_date\n1,1,1,2020-01-01,\n")
    (tmp_path / "t.csv").write_text("timesheet_id,employee_id,Date,checkin,checkout\n1,1,2020-01-01,,\n")
    with pytest.raises(ValueError, match="date"):
        rf.full_refresh_from_csv(lk, str(tmp_path / "e.csv"), str(tmp_path / "t.csv"))
    assert {t: rows(lk.read(t)) for t in before} == before
