"""End-to-end tests for incremental loads, run through the CLI."""

import csv
import os
from functools import partial

import pytest

from firmlink import cli
from firmlink.plans import catalog, runs, upkeep
from firmlink.plans.build import Build
from firmlink.schemas import MASTER_COLUMNS
from firmlink.scratch import create_small_df
from firmlink.sources import files
from tests.helpers import company, to_csv_text, listed, collect_sorted_rows


@pytest.fixture
def site(warehouse, tmp_path):
    """Create a drop folder, master CSV and alias CSV, and return a helper that runs CLI commands on them."""

    class LoadHarness:
        folder = tmp_path / "drop"

        def drop(self, name, *company_names):
            (self.folder / f"{name}.csv").write_text(
                to_csv_text(map(listed, company_names)) if company_names else ""
            )

        def set_master(self, *companies):
            (tmp_path / "master.csv").write_text(to_csv_text(companies, MASTER_COLUMNS))

        def run(self, command, *extra_args):
            input_options = [
                "--master",
                tmp_path / "master.csv",
                "--aliases",
                tmp_path / "aliases.csv",
            ]
            args = [
                command,
                "--warehouse",
                warehouse.root,
                "--drop-folder",
                self.folder,
                *input_options,
                *extra_args,
            ]
            return cli.main(list(map(str, args)))

    harness = LoadHarness()
    harness.folder.mkdir()
    harness.set_master(company(1, "Willow Works"))
    (tmp_path / "aliases.csv").write_text("alias,canonical_name\nWW,Willow Works\n")
    return harness


def collect_companies(warehouse):
    return collect_sorted_rows(
        warehouse.read(catalog.DIMENSION), "company_id", "source_record_key"
    )


def collect_matches(warehouse):
    return dict(
        collect_sorted_rows(
            warehouse.read(catalog.RECORD_STATUS), "record_key", "matched_id"
        )
    )


def collect_run_history(warehouse):
    return collect_sorted_rows(
        runs.read_history(warehouse),
        "run_seq",
        "run_action",
        "loaded_file",
        "added",
        "companies_total",
    )


def test_handles_ordered_files_late_arrival_master_change_and_reset(
    site, warehouse, capsys
):
    site.drop("b", "WW", "Zorva Tools")
    site.drop("c", "Zorva Tools Inc", "Quill")
    site.run("load-next")
    site.run("load-next")
    assert collect_matches(warehouse) == {
        "b-001": "1",
        "b-002": None,
        "c-001": "b-002",
        "c-002": None,
    }
    assert collect_companies(warehouse) == [(1, None), (2, "b-002"), (3, "c-002")]
    assert all(
        len(warehouse.folders(name)) == 2
        for name in (catalog.RECORD_STATUS, catalog.DIMENSION)
    )

    site.drop("a", "Quill", "Zorva Tool")
    site.run("load-next")
    assert (
        collect_matches(warehouse).items()
        >= {"b-002": "a-002", "c-001": "b-002", "c-002": "a-001"}.items()
    )
    assert collect_companies(warehouse) == [(1, None), (2, "a-001"), (3, "a-002")]
    assert warehouse.read(catalog.DUPLICATE_REPORT).count() == 5

    site.set_master(company(1, "Willow Works"), company(5, "Quill"))
    site.run("load-next")
    assert collect_companies(warehouse) == [
        (1, None),
        (2, "a-001"),
        (3, "a-002"),
        (5, None),
        (6, "a-002"),
    ]
    assert collect_run_history(warehouse) == [
        (1, "load_next", "b", 1, 2),
        (2, "load_next", "c", 1, 3),
        (3, "load_next", "a", 2, 3),
        (4, "load_next", None, 0, 5),
    ]

    site.run("reset")
    assert (collect_companies(warehouse), collect_matches(warehouse)) == (
        [(1, None), (5, None)],
        {},
    )
    assert collect_run_history(warehouse) == [(0, "reset", None, 0, 2)]
    assert warehouse.read(catalog.AUDIT).count() == 25
    capsys.readouterr()
    cli.main(
        ["pending", "--warehouse", warehouse.root, "--drop-folder", str(site.folder)]
    )
    assert "Zorva Tool" in capsys.readouterr().out


def test_resumes_failed_load_before_ingesting_next_file(site, warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    site.drop("b", "Zorva Tools")
    site.run("load-next")
    site.drop("c", "Quill")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Build, "finish", raise_connection_error)
        site.run("load-next")
    assert collect_companies(warehouse) == [(1, None), (2, "b-001")]

    site.drop("a", "Marlow Fuel")
    site.run("load-next")
    assert collect_sorted_rows(warehouse.read(catalog.LEDGER)) == [("b", 1), ("c", 2)]
    assert collect_companies(warehouse) == [(1, None), (2, "b-001"), (3, "c-001")]
    assert (
        warehouse.read(catalog.LANDING).count()
        == warehouse.read(catalog.RECORD_STATUS).count()
        == 2
    )


def test_strict_load_fails_until_records_without_names_are_quarantined(
    site, warehouse, tmp_path
):
    site.drop("a", "???", "Quill")
    assert site.run("load-all", "--strict") == 1
    assert not warehouse.has(catalog.DIMENSION)
    assert site.run("load-all", "--strict", "--quarantine") == 0
    assert (
        cli.main(
            [
                "check",
                "--warehouse",
                warehouse.root,
                "--aliases",
                str(tmp_path / "aliases.csv"),
            ]
        )
        == 0
    )
    assert collect_companies(warehouse) == [(1, None), (2, "a-002")]
    assert collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE), "record_key", "company_name"
    ) == [("a-001", "???")]


def test_withdrawn_file_stays_excluded_after_modification(
    site, warehouse, tmp_path, capsys
):
    site.drop("a", "Quill")
    site.drop("b", "Quill")
    site.run("load-all")
    assert (
        cli.main(
            [
                "withdraw",
                "--warehouse",
                warehouse.root,
                "--aliases",
                str(tmp_path / "aliases.csv"),
                "a",
            ]
        )
        == 0
    )
    site.drop("a", "Quill", "Marlow Fuel")
    site.run("load-all", "--full-refresh")
    assert (collect_matches(warehouse), collect_companies(warehouse)) == (
        {"b-001": None},
        [(1, None), (2, "b-001")],
    )
    assert collect_run_history(warehouse)[1] == (2, "withdraw", "a", 0, 2)
    capsys.readouterr()
    cli.main(
        ["reconcile", "--warehouse", warehouse.root, "--drop-folder", str(site.folder)]
    )
    assert "|a|withdrawn|0|2|" in capsys.readouterr().out.replace(" ", "")


def test_new_reviews_apply_without_pending_files(site, warehouse, tmp_path):
    site.drop("a", "Willow Works", "The Old Mill")
    site.run("load-all")
    assert collect_matches(warehouse) == {"a-001": "1", "a-002": None}
    # Synthetic reviews.
    header = (
        "review_id",
        "source_file",
        "row_num",
        "company_id",
        "is_same",
        "reviewed_at",
    )
    reviews = [(1, "a", 1, 1, False, "2024-01-01"), (2, "a", 2, 1, True, "2024-01-01")]
    (tmp_path / "reviews.csv").write_text(to_csv_text(reviews, header))
    site.run("load-next", "--reviews", tmp_path / "reviews.csv")
    assert collect_matches(warehouse) == {"a-001": None, "a-002": "1"}
    assert collect_sorted_rows(
        warehouse.read(catalog.DUPLICATE_REPORT), "record_key", "match_class"
    ) == [("a-002", "duplicate")]


def test_rebuild_landing_removes_deleted_file_without_restaging_others(site, warehouse):
    for name in "abc":
        site.drop(name, "Quill")
    site.run("load-all")
    (site.folder / "a.csv").unlink()
    cli.main(
        [
            "rebuild-landing",
            "--warehouse",
            warehouse.root,
            "--drop-folder",
            str(site.folder),
        ]
    )
    site.run("reload")
    assert collect_matches(warehouse) == {"b-001": None, "c-001": "b-001"}
    assert [part.rows for part in warehouse.describe(catalog.STAGED_ROWS).parts] == [
        4,
        0,
    ]


def test_changed_settings_update_matches_without_pending_files(
    site, warehouse, tmp_path
):
    site.set_master(company(1, "Ox"), company(2, "Quill"), company(3, "Zorva Tools"))
    (site.folder / "a.csv").write_text(
        "company_name,address_1,zip\nOx Enterprises,9 Elm St,11111\n"
    )
    (site.folder / "b.csv").write_text(
        "company_name,address_1,Postcode\nQuill,9 Elm St,11111\n"
    )
    (site.folder / "c.csv").write_text(
        "company_name,address_1,city,state\nZorva Tools,9 Elm St,Alder,QA\n"
    )
    # Synthetic postal directory.
    postal_directory_path = tmp_path / "directory.csv"
    postal_directory_path.write_text(
        "range_id,street,first_number,last_number,zip,city,state\n1,Elm Street,1,99,11111,Alder,QA\n"
    )
    site.run("load-all")
    assert collect_matches(warehouse) == {"a-001": None, "b-001": None, "c-001": None}
    site.run(
        "load-next",
        "--suffix=Enterprises",
        "--column=zip=Postcode",
        "--postal-directory",
        postal_directory_path,
    )
    assert collect_matches(warehouse) == {"a-001": "1", "b-001": "2", "c-001": "3"}


def test_stream_ingests_each_file_once_including_empty_and_hidden_files(
    site, warehouse
):
    site.drop("b", "Quill")
    site.drop("empty")
    site.run("stream")
    site.drop("_early", "Quill")
    site.run("stream")
    site.run("stream")
    assert collect_sorted_rows(warehouse.read(catalog.LEDGER)) == [
        ("_early", 3),
        ("b", 1),
        ("empty", 2),
    ]
    assert collect_matches(warehouse) == {"_early-001": None, "b-001": "_early-001"}
    assert warehouse.read(catalog.AUDIT).count() == 10


def test_stream_compacts_tables_and_reclaims_unused_folders(
    site, warehouse, monkeypatch
):
    monkeypatch.setattr(upkeep, "compact", partial(upkeep.compact, most_folders=2))
    for name in "abcd":
        site.drop(name, "Quill", f"{name * 5} Fuel")
    site.run("stream", "--files-per-batch=1", "--reclaim")
    assert (
        max(len(warehouse.folders(table)) for table in warehouse.tables()) == 2
        and not warehouse.unused_folders()
    )
    assert [collect_matches(warehouse)[f"{name}-001"] for name in "ad"] == [
        None,
        "a-001",
    ] and len(collect_companies(warehouse)) == 6


def test_history_retains_last_twelve_runs(spark, warehouse):
    for run_seqs in (range(10), range(10, 15)):
        with warehouse.update() as update:
            runs.append_history(
                update,
                create_small_df(
                    spark, [(run_seq,) for run_seq in run_seqs], "run_seq bigint"
                ),
            )
    assert sorted(entry[0] for entry in collect_run_history(warehouse)) == list(
        range(3, 15)
    )


def test_file_backlog_is_published_in_one_run(site, warehouse):
    for i in range(1001):
        site.drop(f"list{i:04}", "Quill" if i % 500 == 0 else "???")
    site.run("stream")
    assert len(collect_run_history(warehouse)) == 1
    matches = collect_matches(warehouse)
    assert len(matches) == 1001
    assert {key: match for key, match in matches.items() if match} == {
        "list0500-001": "list0000-001",
        "list1000-001": "list0000-001",
    }
