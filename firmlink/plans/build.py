"""Build the five published tables from the master, landed lists and aliases, then run checks and write the audit log."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.normalize import WordLists
from firmlink.operators import deliverables, pairs, postal
from firmlink.operators.block_index import build_index_entries
from firmlink.operators.checks import CheckReport
from firmlink.operators.overruling import apply_review_overrides
from firmlink.operators.record_order import RecordRanges
from firmlink.operators.staging import (
    IS_MASTER,
    IS_RECORD,
    ROW_ORDER,
    Inputs,
    as_master,
    as_records,
    union_inputs,
    stage,
    with_match_keys,
)
from firmlink.plans import catalog, suite
from firmlink.plans.published import NAMESPACE, refresh_published_views
from firmlink.plans.runs import Run, append_audit, side_jobs
from firmlink.rules import DEFAULT_RULE, Key, MatchRule
from firmlink.schemas import LANDING_COLUMNS
from firmlink.scratch import store, working_copies
from firmlink.sources.warehouse import MissingTable, Update, Warehouse

BLANK_NAME_REASON = "the company name has no letter a-z and no digit"

TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class BuildOptions:
    """Options for matching, invalid input handling and optional outputs.

    `strict` publishes nothing if a check fails. `quarantine` moves records with a blank name to the quarantine table
    before matching. `full_refresh` overwrites the dimension, whereas an upsert would retain companies that are no
    longer in the input. A `postal_directory` corrects zip, city and state before matching, and also misspelled streets
    if `certify_streets` is set. Steward `reviews` override the rule for the reviewed pairs.

    `keep_scored_pairs` also stores non-matching pairs, `index_blocks` writes an index that lets later loads avoid a
    full scan of the stored rows, and `namespace` registers the published tables as persistent catalog views. These
    three settings persist in the warehouse, and later builds keep their outputs up to date.
    """

    rule: MatchRule = DEFAULT_RULE
    strict: bool = False
    quarantine: bool = False
    full_refresh: bool = False
    words: WordLists = WordLists()
    postal_directory: DataFrame | None = None
    certify_streets: bool = False
    reviews: DataFrame | None = None
    keep_scored_pairs: bool = False
    index_blocks: bool = False
    namespace: str | None = None


@dataclass(frozen=True)
class BuildResult:
    """Row counts of the five published tables, the check results and, once published, the tables by name."""

    row_counts: dict[str, int]
    checks: CheckReport
    tables: dict[str, DataFrame] | None = None

    def announced(self, warehouse: Warehouse) -> "BuildResult":
        """Refresh the SQL views for the newly published build and return a copy of this result with `tables` set."""
        return replace(self, tables=refresh_published_views(warehouse))


@dataclass(frozen=True)
class Extent:
    """Build metadata that later loads need without scanning the stored tables.

    Imported company ids start after `master_id`, `last_list` is the last stored source file in sort order, and `keys`
    are the blocking keys used to generate pairs.
    """

    master_id: int
    last_list: str | None
    keys: Sequence[Key]

    @classmethod
    def read(cls, warehouse: Warehouse) -> "Extent":
        """Read the extent of the published build."""
        if not (metadata := warehouse.note("extent")):
            raise MissingTable(f"{warehouse.root} holds no build")
        return cls(
            metadata["master_id"],
            metadata["last_list"],
            tuple(map(tuple, metadata["keys"])),
        )

    def write(self, update: Update) -> None:
        """Add the extent to the update so that it is published with the tables it describes."""
        update.notes["extent"] = asdict(self)


def run_build(
    warehouse: Warehouse,
    inputs: Inputs,
    options: BuildOptions = BuildOptions(),
    run: Run | None = None,
) -> BuildResult:
    """Match all records and publish every table. A strict build raises `ChecksFailed` instead if a check fails."""
    with working_copies(warehouse.spark), warehouse.update("build") as update:
        result = Build(update, options, run or Run()).from_scratch(inputs)
    return result.announced(warehouse)


def drop_blank_names(inputs: Inputs) -> Inputs:
    """Filter out master rows and records whose normalized name is empty."""
    named_df = store(
        stage(inputs).filter(pairs.HAS_NAME).select(*LANDING_COLUMNS, "primary_contact")
    )
    return replace(inputs, master=as_master(named_df), records=as_records(named_df))


@dataclass(frozen=True)
class Build:
    """Writes one build to a warehouse update. The caller publishes the update, along with any tables of its own.

    Pairs are scored once. Each table is sorted once, written once, and read back to derive the next: record statuses
    from the duplicate report, the insert set from the statuses and the dimension from the insert set.
    """

    update: Update
    options: BuildOptions
    run: Run

    @property
    def keeps_scored_pairs(self) -> bool:
        """Whether non-matching pairs are also stored."""
        return self.options.keep_scored_pairs or self.update.has(catalog.SCORED_PAIRS)

    @property
    def is_indexed(self) -> bool:
        """Whether the staged rows are indexed by block."""
        return self.options.index_blocks or self.update.has(catalog.BLOCK_INDEX)

    @property
    def keys(self) -> Sequence[Key]:
        """The blocking keys needed to generate every stored pair."""
        return (
            self.options.rule.blocking_keys
            if self.keeps_scored_pairs
            else self.options.rule.search_keys
        )

    @property
    def find_pairs(self) -> Callable[..., DataFrame]:
        """The pair generation function that corresponds to `keys`."""
        if self.keeps_scored_pairs:
            return partial(pairs.scored_candidates, shown=pairs.DESCRIPTION_COLUMNS)
        return pairs.duplicate_pairs

    def from_scratch(self, inputs: Inputs) -> BuildResult:
        """Run a full build. Only the audit log and dimension rows that are not overwritten remain from earlier builds."""
        update, write_table = self.update, self._replace
        staged_df = self.stage(
            union_inputs(inputs), inputs.aliases, write_table, in_order=self.is_indexed
        )
        with side_jobs(staged_df.sparkSession) as submit:
            watermarks_future = submit(
                staged_df.selectExpr(
                    f"nvl(max(row_num) FILTER (WHERE {IS_MASTER}), 0)",
                    "max(source_file)",
                ).first
            )
            if self.is_indexed:
                index_input_df = staged_df.select(*pairs.pair_columns(self.keys))
                submit(
                    write_table,
                    catalog.BLOCK_INDEX,
                    build_index_entries(
                        index_input_df, self.keys, update.size(catalog.STAGED_ROWS)
                    ),
                )
            status_df = self._match(staged_df)
            extent = Extent(*watermarks_future.result(), self.keys)
            inserts_df = write_table(
                catalog.INSERT_SET,
                self.run.stamp(deliverables.insert_set(status_df, extent.master_id)),
            )
            self.write_dimension(staged_df, inserts_df)
        extent.write(update)
        return self.finish(suite.check_all(update, inputs.aliases))

    def stage(
        self,
        df: DataFrame,
        aliases: DataFrame,
        write_table: TableWriter,
        in_order: bool = True,
    ) -> DataFrame:
        """Add match keys, write the rows to be matched to the staging table and return the stored rows.

        `in_order` sorts rows within each file so that a later load can look up a record by reading one Parquet page.
        """
        options = self.options
        df = keyed_df = with_match_keys(df, aliases, options.words)
        if options.postal_directory is not None:
            correct_addresses = (
                postal.certify_addresses
                if options.certify_streets
                else postal.complete_localities
            )
            keyed_df = store(keyed_df)
            df = correct_addresses(keyed_df, options.postal_directory, options.words)
        if options.quarantine:
            # This extra scan computes only the name key, which is cheaper than materializing a second copy of all rows.
            is_rejected = F.expr(f"{IS_RECORD} AND NOT {pairs.HAS_NAME}")
            rejected_df = as_records(keyed_df.filter(is_rejected)).select(
                "record_key", *LANDING_COLUMNS
            )
            write_table(
                catalog.QUARANTINE,
                self.run.stamp(
                    rejected_df.withColumn("reason", F.lit(BLANK_NAME_REASON))
                ),
            )
            df = df.filter(~is_rejected)
        if in_order:
            df = df.sortWithinPartitions(*ROW_ORDER)
        return write_table(catalog.STAGED_ROWS, self.run.stamp(df)).drop(
            "run_timestamp"
        )

    def report_rows(self, pairs_df: DataFrame, records: DataFrame) -> DataFrame:
        """Build duplicate report rows from the `describe_pairs` output for `records`, applying any review overrides."""
        duplicates_df = pairs_df.filter("match_class IS NOT NULL").withColumn(
            "confirmed", F.lit(False)
        )
        if self.options.reviews is not None:
            master_df = self.update.read(catalog.STAGED_ROWS).filter(IS_MASTER)
            duplicates_df = apply_review_overrides(
                duplicates_df,
                self.options.reviews,
                records,
                master_df,
                self.options.rule,
            )
        return self.run.stamp(
            deliverables.build_duplicate_report(
                duplicates_df, *deliverables.RANKING_COLUMNS
            )
        )

    def write_dimension(self, staged_df: DataFrame, inserts_df: DataFrame) -> None:
        """Upsert the full master and insert set into the dimension, or overwrite it on a full refresh."""
        companies_df = self.run.stamp(
            deliverables.build_dimension_rows(as_master(staged_df), inserts_df)
        )
        if self.options.full_refresh:
            self._replace(catalog.DIMENSION, companies_df)
        else:
            layout = catalog.layout(catalog.DIMENSION, self.is_indexed)
            self.update.merge(catalog.DIMENSION, companies_df, "company_id", layout)

    def finish(self, checks: CheckReport) -> BuildResult:
        """Write the check results and audit rows. A failed strict build publishes only the check results and raises."""
        update = self.update
        if self.options.strict and checks.failed:
            suite.publish_check_results(update, checks)
            checks.raise_on_failure()
        if self.options.namespace:
            update.notes[NAMESPACE] = self.options.namespace
        # The naive import has one row per staged row, so reuse the staged row count instead of computing the view.
        row_counts = dict(
            zip(
                catalog.PUBLISHED_RELATIONS,
                map(update.size, (*catalog.PUBLISHED_TABLES, catalog.STAGED_ROWS)),
            )
        )
        with side_jobs(update.warehouse.spark) as submit:
            submit(suite.write_results, update, checks)
            append_audit(update, self.run, row_counts)
        return BuildResult(row_counts, checks)

    def _match(self, staged_df: DataFrame) -> DataFrame:
        """Match all staged rows, write the pair tables and record statuses, and return the statuses."""
        match_input_df = staged_df.select(
            *pairs.pair_columns((*self.keys, *self.options.rule.search_keys))
        )
        records = match_input_df.filter(IS_RECORD)
        write_table = self._replace
        with side_jobs(staged_df.sparkSession) as submit:
            uniform_ranges_future = submit(RecordRanges.of, records)
            skewed_blocks = pairs.find_skewed_blocks_for_keys(
                records, match_input_df, self.keys
            )
            pairs_df = pairs.describe_pairs(
                self.find_pairs(
                    records, match_input_df, self.options.rule, crowded=skewed_blocks
                )
            )
        if self.keeps_scored_pairs:
            pairs_df = write_table(catalog.SCORED_PAIRS, pairs_df)
        ranges = (
            deliverables.compute_balanced_ranges(records, self.keys, skewed_blocks)
            if skewed_blocks.rows
            else uniform_ranges_future.result()
        )
        report_df = write_table(
            catalog.DUPLICATE_REPORT,
            ranges.sort(self.report_rows(pairs_df, records), "matched_id"),
        )
        return write_table(
            catalog.RECORD_STATUS,
            self.run.stamp(
                deliverables.build_ordered_statuses(
                    staged_df, report_df, uniform_ranges_future.result()
                )
            ),
        )

    def _replace(self, table: str, df: DataFrame) -> DataFrame:
        return self.update.replace(table, df, catalog.layout(table, self.is_indexed))
