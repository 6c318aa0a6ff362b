"""Tests for the CLI commands that build from tables, inspect a warehouse and run queries."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlink import cli
from tests.awkward_tables import write_tables
from tests.helpers import company, make_record


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Build a warehouse from Parquet inputs with a custom match rule and return its --warehouse option."""
    folder = tmp_path_factory.mktemp("cli")
    write_tables(
        folder,
        crm_company=[company(1, "Willow Works"), company(2, "Boxed", "PO Box 7")],
        purchased_company=[
            make_record("a", 1, "Willow Worsk"),
            make_record("a", 2, "Boxed", "PO Box 7"),
        ],
        pair_reviews=[(1, "a", 1, 1, True, datetime(2024, 1, 1, tzinfo=UTC))],
    )
    tables = {
        "master": "crm_company",
        "records": "purchased_company",
        "aliases": "company_name_aliases",
    }
    input_options = [
        f"--{option}={folder}/{table}.parquet" for option, table in tables.items()
    ]
    warehouse_option = f"--warehouse={folder}/warehouse"
    rule_options = ["--exact-copies", "--thresholds", "0.99", "0.7", "0.99"]
    assert (
        cli.main(
            [
                "build",
                warehouse_option,
                *input_options,
                *rule_options,
                "--keep-scored-pairs",
            ]
        )
        == 0
    )
    return warehouse_option


def build_input_option(warehouse_option, option, table):
    return (
        f"--{option}={Path(warehouse_option.partition('=')[2]).parent}/{table}.parquet"
    )


def test_explain_uses_stored_pairs(stored, capsys):
    cli.main(["explain", stored, "a", "1", "1", "--thresholds", "0.99", "0.7", "0.99"])
    assert "|name|" in capsys.readouterr().out.replace(" ", "")


def test_score_requires_and_uses_output_of_learn(stored, tmp_path):
    tables = {
        "master": "crm_company",
        "records": "purchased_company",
        "aliases": "company_name_aliases",
    }
    score_command = [
        "score",
        stored,
        *(build_input_option(stored, *item) for item in tables.items()),
        f"--to={tmp_path}/scores",
    ]
    assert cli.main(score_command) == 1
    assert (
        cli.main(
            ["learn", stored, build_input_option(stored, "reviews", "pair_reviews")]
        )
        == cli.main(score_command)
        == 0
    )
    scores = pq.read_table(tmp_path / "scores").to_pylist()
    assert len(scores) == 4
    assert [tuple(row.values()) for row in scores if row["tuned_match"]] == [
        ("a-001", 1, 1.0, True, True)
    ]


def test_exporting_selected_tables_overwrites_previous_export(stored, capsys, tmp_path):
    command = [
        "export-tables",
        stored,
        build_input_option(stored, "aliases", "company_name_aliases"),
        f"--to={tmp_path}",
    ]
    for table in ("stg_company", "trn_scored_pairs"):
        cli.main([*command, table])
        names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
        assert len(names) == 12 and [
            name for name in names if not name.endswith("_sample")
        ] == [table]
    assert cli.main([*command, "no_such_table"]) == 1


def test_search_results_reflect_configured_rule(stored, capsys):
    cli.main(["search", stored, " WILLOW WORSK "])
    assert "a-001" in capsys.readouterr().out
    cli.main(["search", stored, "boxed"])
    assert capsys.readouterr().out.count("Boxed") == 1


@pytest.mark.parametrize(
    ("table", "value"),
    [("dm_naive_import", "willow worsk"), ("check_results", "not_null")],
)
def test_table_command_shows_views_and_stored_tables(stored, capsys, table, value):
    cli.main(["table", stored, table])
    assert value in capsys.readouterr().out


def test_query_command_writes_parquet(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            ["query", "latest_audit_rows", sample_dir, "--to", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns[0] == "sort_position"


def test_missing_table_or_drop_folder_exits_with_error(warehouse, tmp_path):
    assert cli.main(["search", "--warehouse", warehouse.root, "willow"]) == 1
    assert (
        cli.main(
            [
                "rebuild-landing",
                "--warehouse",
                warehouse.root,
                "--drop-folder",
                str(tmp_path / "typo"),
            ]
        )
        == 1
    )
    assert warehouse.tables() == []
