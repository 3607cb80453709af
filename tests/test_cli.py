import pytest

from countinghouse import read_table
from countinghouse.catalog import QUERIES
from countinghouse.cli import main
from tests.support import assert_matches_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_table(spark, awkward_dir, tmp_path, capsys):
    main(["run", "loan_distribution", "--data", awkward_dir, "--output", str(tmp_path)])
    assert "principal_share" in capsys.readouterr().out
    assert_matches_sql(read_table(spark, tmp_path), awkward_dir, "loan_distribution")


def test_sql_binds_named_parameters(spark, awkward_dir, capsys):
    statement = "SELECT branch_name FROM branches WHERE branch_id = :id"
    main(["sql", statement, "--args", '{"id": 3}', "--data", awkward_dir])
    assert "Hill" in capsys.readouterr().out


def test_unknown_rule_exits_with_usage_error(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["screen", "--rules", '["big_spenders"]', "--data", awkward_dir])
    assert "unknown rule 'big_spenders'" in capsys.readouterr().err
