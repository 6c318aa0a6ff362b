"""Streaming jobs over landed list records. Any record can match a later one, so records never expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.best_match import (
    find_best_matches,
    select_best_match,
    with_status,
)
from firmlink.operators.blocking import filter_by_shared_block
from firmlink.operators.staging import (
    IS_RECORD,
    ROW_ORDER,
    as_records,
    from_lists,
    with_match_keys,
)
from firmlink.operators.stewardship import MISSING_KEY_CONDITIONS
from firmlink.rules import DEFAULT_RULE, MatchRule
from firmlink.schemas import LANDING_COLUMNS
from firmlink.scratch import materialize, store
from firmlink.sources.warehouse import Update, Warehouse
from firmlink.streaming.batches import drain_once

LIVE_VERDICTS = "live_verdicts"
SEEN_RECORDS = "seen_records"
SCREEN_ANSWERS = "screen_answers"
KEY_GAP_COUNTS = "key_tally"
BLANK_NAMES = "blank_names"


def maintain_live_verdicts(
    records_df: DataFrame,
    master_df: DataFrame,
    aliases_df: DataFrame,
    warehouse: Warehouse,
    rule: MatchRule = DEFAULT_RULE,
) -> None:
    """Maintain the match verdicts of all records seen so far in `LIVE_VERDICTS`, regardless of arrival order.

    Each micro-batch is matched only against rows that share a block with it. Additional candidates can only improve
    a best match, so each of those rows keeps the better of its stored match and the newly found one.
    """
    matching_columns = _get_matching_columns(rule)

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        existing_df = master_df.select(*matching_columns)
        if warehouse.has(SEEN_RECORDS):
            existing_df = existing_df.unionByName(warehouse.read(SEEN_RECORDS))
        new_df = update.append(
            SEEN_RECORDS,
            with_match_keys(from_lists(batch_df), aliases_df).select(*matching_columns),
        )
        affected_df = store(
            filter_by_shared_block(existing_df, new_df, rule.search_keys)
        ).unionByName(new_df)
        keys_df = as_records(affected_df).select("record_key")
        best_matches_df = find_best_matches(
            affected_df.filter(IS_RECORD), affected_df, rule
        )
        if warehouse.has(LIVE_VERDICTS):
            stored_df = (
                warehouse.read(LIVE_VERDICTS)
                .filter("matched_id IS NOT NULL")
                .join(keys_df, "record_key", "left_semi")
            )
            best_matches_df = select_best_match(best_matches_df, stored_df)
        update.upsert(
            LIVE_VERDICTS,
            materialize(with_status(keys_df, best_matches_df)),
            "record_key",
        )

    drain_once(records_df, warehouse, "verdicts", process_batch)


def screen_against_master(
    records_df: DataFrame,
    master_df: DataFrame,
    aliases_df: DataFrame,
    warehouse: Warehouse,
    rule: MatchRule = DEFAULT_RULE,
) -> None:
    """Append one row per record to `SCREEN_ANSWERS` with whether it matches a master company, and that company's id."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_df = store(
            with_match_keys(from_lists(batch_df), aliases_df).select(
                *_get_matching_columns(rule)
            )
        )
        candidates_df = store(
            filter_by_shared_block(
                master_df.select(*new_df.columns), new_df, rule.search_keys
            )
        )
        results_df = with_status(
            as_records(new_df), find_best_matches(new_df, candidates_df, rule)
        ).selectExpr(
            "record_key",
            "matched_id IS NOT NULL AS is_known",
            "bigint(matched_id) AS company_id",
            "name_sim",
        )
        update.append(SCREEN_ANSWERS, results_df)

    drain_once(records_df, warehouse, "screen", process_batch)


def check_keys(
    records_df: DataFrame, aliases_df: DataFrame, warehouse: Warehouse
) -> None:
    """Maintain missing-key counts per list in `KEY_GAP_COUNTS` and append blank-name records to `BLANK_NAMES`."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        new_df = materialize(
            as_records(with_match_keys(from_lists(batch_df), aliases_df))
        )
        update.append(
            BLANK_NAMES,
            new_df.filter(MISSING_KEY_CONDITIONS["blank_name"]).select(
                "record_key", *LANDING_COLUMNS
            ),
        )
        missing_key_exprs = (
            f"bigint({condition}) AS {name}s"
            for name, condition in MISSING_KEY_CONDITIONS.items()
        )
        counts_df = new_df.selectExpr(
            "source_file", "1L AS records", *missing_key_exprs
        )
        if warehouse.has(KEY_GAP_COUNTS):
            counts_df = counts_df.unionByName(
                warehouse.read(KEY_GAP_COUNTS).drop("passed")
            )
        totals_df = counts_df.groupBy("source_file").agg(
            *(F.sum(name).alias(name) for name in counts_df.columns[1:])
        )
        update.replace(
            KEY_GAP_COUNTS, totals_df.withColumn("passed", F.expr("blank_names = 0"))
        )

    drain_once(records_df, warehouse, "key-checks", process_batch)


def _get_matching_columns(rule: MatchRule) -> tuple[str, ...]:
    return ("row_id", *ROW_ORDER, "company_name", *rule.compared_columns)
