"""Keep a company table up to date from a stream of row versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.schemas import MASTER_FIELDS
from firmlink.sources.warehouse import Warehouse
from firmlink.streaming.batches import drain_once

LIVE_COMPANIES = "live_companies"


def upsert_live_companies(
    updates_df: DataFrame, master_df: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert the latest version of each company into `LIVE_COMPANIES`, which is initialized from the master.

    Spark's state store holds the latest version of each updated company, ordered by `updated_at` and then `change_id`,
    so stale or duplicate updates have no effect. Each micro-batch writes the latest versions of only the companies it
    contains and never reads the table. Updates may arrive arbitrarily late, so the state never expires.
    """
    if not warehouse.has(LIVE_COMPANIES):
        warehouse.replace(
            LIVE_COMPANIES,
            master_df.selectExpr(
                "*", "bigint(NULL) AS change_id", "timestamp(NULL) AS updated_at"
            ),
        )
    latest_version = F.max(F.struct("updated_at", "change_id", *MASTER_FIELDS)).alias(
        "newest"
    )
    latest_df = (
        updates_df.filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(latest_version)
        .select("company_id", "newest.*")
    )
    drain_once(
        latest_df,
        warehouse,
        "companies",
        lambda update, df: update.upsert(LIVE_COMPANIES, df, "company_id"),
    )
