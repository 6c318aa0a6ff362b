"""Test that builds avoid unnecessary shuffles and writes at any scale. All company data is synthetic."""

from pathlib import Path

from firmlink.operators import checks, deliverables
from firmlink.plans import catalog
from firmlink.plans.build import BuildOptions, run_build
from firmlink.plans.runs import Run
from firmlink.queries.common import publish_in_order
from firmlink.sources.warehouse import Warehouse
from tests.helpers import (
    company,
    make_inputs,
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    create_session,
    stage_inputs,
)
from tests.work import recorded


def test_build_with_quarantine_writes_staged_rows_once(spark, warehouse, tmp_path):
    records = [
        make_record("a", 1, "Quill"),
        make_record("a", 2, "--"),
        make_record("a", 3, None),
    ]
    with recorded(spark, tmp_path) as metrics:
        run_build(
            warehouse,
            make_inputs(spark, [company(1, "?")], records),
            BuildOptions(quarantine=True),
        )
    assert collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE), "record_key", "zip"
    ) == [("a-002", "11111"), ("a-003", "11111")]
    assert collect_sorted_rows(warehouse.read(catalog.STAGED_ROWS), "row_id") == [
        ("1",),
        ("a-001",),
    ]
    writes = [
        line
        for plan in metrics.plans
        for line in plan.splitlines()
        if line.startswith("Arguments: file:")
    ]
    assert sum("name_norm" in write for write in writes) == 1


def test_naive_import_count_by_source_avoids_join(spark, tmp_path):
    staged_df = stage_inputs(
        spark,
        [company(1, "Quill")],
        [make_record("a", 1, "Quill Inc"), make_record("a", 2, None)],
    )
    Run().stamp(staged_df).write.parquet(f"{tmp_path}/staged")
    naive_import_df = spark.sql(
        deliverables.naive_import_sql(f"parquet.`{tmp_path}/staged`")
    )
    assert collect_sorted_rows(naive_import_df, "company_name", "in_cluster") == [
        ("Quill Inc", True),
        ("Quill", True),
        (None, False),
    ]
    counts_df = naive_import_df.groupBy("source").count()
    assert collect_sorted_rows(counts_df) == [("a.csv", 2), ("crm_company", 1)]
    assert "Join" not in get_physical_plan(counts_df)


def test_skewed_block_adds_no_report_shuffle(crowded_spark, tmp_path):
    warehouse = Warehouse(crowded_spark, f"{tmp_path}/out")
    duplicates = [make_record("a", row_num, "Quill") for row_num in range(1, 31)]
    with recorded(crowded_spark, tmp_path) as metrics:
        run_build(
            warehouse,
            make_inputs(
                crowded_spark, [company(1, "Quills"), company(2, "Quill")], duplicates
            ),
        )
    assert (
        collect_sorted_rows(warehouse.read(catalog.RECORD_STATUS), "matched_id")
        == [("2",)] * 30
    )
    assert any("tile" in plan for plan in metrics.plans) and not any(
        "row_number" in plan for plan in metrics.plans
    )


def test_consecutive_ids_are_encoded_compactly(spark, warehouse):
    ids_df = spark.range(0, 200_000, 1, 1).toDF("company_id")
    with warehouse.update() as update:
        update.replace(catalog.DIMENSION, ids_df, catalog.layout(catalog.DIMENSION))
    assert warehouse.read(catalog.DIMENSION).toArrow()[
        "company_id"
    ].to_pylist() == list(range(200_000))
    (folder,) = warehouse.folders(catalog.DIMENSION)
    assert (
        0 < sum(file.stat().st_size for file in Path(folder).glob("*.parquet")) < 10_000
    )


def test_primary_key_check_keeps_shuffle_small_with_many_partitions(spark, tmp_path):
    session = create_session(spark, {"spark.sql.shuffle.partitions": 40})
    codes_df = session.range(0, 200_000, 1, 1).selectExpr(
        "IF(id IN (5, 6), '', concat('list-', id % 199999)) AS code"
    )
    with recorded(session, tmp_path) as metrics:
        violations_df = checks.find_violations(
            {"things": codes_df}, checks.primary_key("things", "code"), 200_000
        )
        assert collect_sorted_rows(violations_df, "offender", "occurrences") == [
            ("", 2),
            ("list-0", 2),
        ]
    assert (
        metrics.total("Shuffle Write Metrics", "Shuffle Bytes Written") < 1.25 * 200_000
    )


def test_multi_file_report_is_returned_in_order_with_small_shuffle(spark, tmp_path):
    columns = (
        "'a' AS source_file",
        "id DIV 3 AS row_num",
        "string(id % 3) AS matched_id",
    )
    report_df = spark.range(0, 60_000, 1, 70).selectExpr(
        *columns, "md5(string(id DIV 3)) AS company_name"
    )
    with recorded(spark, tmp_path) as metrics:
        published_rows = publish_in_order(
            catalog.DUPLICATE_REPORT, report_df, ["matched_id"]
        ).collect()
    assert published_rows == report_df.drop("row_num").collect()
    assert not any("rangepartitioning" in plan for plan in metrics.plans)
    assert metrics.total("Shuffle Write Metrics", "Shuffle Bytes Written") < 10 * 60_000
