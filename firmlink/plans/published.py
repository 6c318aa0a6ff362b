"""Read a published build and register its tables as SQL views."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.display import source_label
from firmlink.operators import deliverables
from firmlink.operators.explaining import explain_decisions
from firmlink.operators.overruling import add_review_effects
from firmlink.operators.staging import as_master
from firmlink.plans import catalog
from firmlink.rules import DEFAULT_RULE, MatchRule, Thresholds
from firmlink.sources import files
from firmlink.sources.warehouse import Warehouse

NAMESPACE = "namespace"


def published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five published tables, keyed by name."""
    naive_import_df = deliverables.naive_import(
        warehouse.read(catalog.STAGED_ROWS), "run_timestamp"
    )
    return {name: warehouse.read(name) for name in catalog.PUBLISHED_TABLES} | {
        catalog.NAIVE_IMPORT: naive_import_df
    }


def refresh_published_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Point the temporary and catalog views at the latest published data and return the tables."""
    tables = published_tables(warehouse)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_catalog_views(warehouse)
    return tables


def reconcile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `source` in each published table. For a list, `verdicts` = `inserted` + `duplicate_records`."""
    source = source_label(F.col("source_file")).alias("source")
    pair_counts_df = (
        tables[catalog.DUPLICATE_REPORT].groupBy(source, "record_key").count()
    )
    count_dfs = (
        tables[catalog.NAIVE_IMPORT].selectExpr("source", "1 AS naive_rows"),
        tables[catalog.RECORD_STATUS].select(source, F.expr("1 AS verdicts")),
        pair_counts_df.selectExpr(
            "source", "count AS duplicate_pairs", "1 AS duplicate_records"
        ),
        tables[catalog.INSERT_SET].select(source, F.expr("1 AS inserted")),
        tables[catalog.DIMENSION].selectExpr("source", "1 AS companies"),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return (
        combined_df.groupBy("source")
        .agg(*(F.sum(name).alias(name) for name in combined_df.columns[1:]))
        .fillna(0)
    )


def explain_matches(
    warehouse: Warehouse,
    requested_pairs: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Explain why records and master companies did or did not match. Requires a build that stored its scored pairs."""
    master_df = as_master(warehouse.read(catalog.STAGED_ROWS))
    status_df = warehouse.read(catalog.RECORD_STATUS)
    return explain_decisions(
        requested_pairs,
        master_df,
        status_df,
        warehouse.read(catalog.SCORED_PAIRS),
        thresholds,
    )


def with_review_effects(
    warehouse: Warehouse,
    status_df: DataFrame,
    reviews: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Add `confirmed` and `rule_status` columns to the record statuses of a build that applied these reviews."""
    report_df = warehouse.read_parts(
        catalog.DUPLICATE_REPORT, warehouse.describe(catalog.DUPLICATE_REPORT)
    )
    return add_review_effects(
        status_df, report_df, reviews, warehouse.read(catalog.STAGED_ROWS), rule
    )


def register_catalog_views(warehouse: Warehouse) -> None:
    """Register the published tables in the catalog so that any session can query them by name without this library.

    Each is a persistent view over the table's current Parquet directories, so no data is copied, each view switches to
    a new load atomically, and readers do not need `REFRESH TABLE`. This is a no-op unless a build set a namespace.
    """
    if not (namespace := warehouse.note(NAMESPACE)):
        return
    spark = warehouse.spark
    root = files.qualify_path(warehouse.spark, warehouse.root)

    def build_subquery(table: str) -> str:
        columns = ", ".join(warehouse.read(table).columns)
        layers = warehouse.describe(table).layers()
        selects = []
        for layer_num, layer in enumerate(layers, start=1):
            path_glob = _quote_identifier(
                f"{files.escape_glob(root)}/{table}/{{{','.join(part.name for part in layer)}}}"
            )
            is_superseded = (
                " OR ".join(
                    later_layer[0].replaces for later_layer in layers[layer_num:]
                )
                or "false"
            )
            selects.append(
                f"SELECT {columns} FROM parquet.{path_glob} WHERE ({is_superseded}) IS NOT TRUE"
            )
        return f"({' UNION ALL '.join(selects)})"

    view_definitions = {
        name: f"SELECT * FROM {build_subquery(name)}"
        for name in catalog.PUBLISHED_TABLES
    }
    view_definitions[catalog.NAIVE_IMPORT] = deliverables.naive_import_sql(
        build_subquery(catalog.STAGED_ROWS)
    )
    quoted_namespace = ".".join(map(_quote_identifier, namespace.split(".")))
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted_namespace} LOCATION {{folder}}",
        folder=f"{root}/_namespace",
    )
    for name, definition in view_definitions.items():
        ddl_command = (
            "ALTER"
            if spark.catalog.tableExists(f"{quoted_namespace}.{name}")
            else "CREATE"
        )
        spark.sql(f"{ddl_command} VIEW {quoted_namespace}.{name} AS {definition}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
