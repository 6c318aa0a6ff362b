"""Data quality checks. Any number of checks run together, with one scan per table and a single shuffle."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.literals import pushdown_in_list_sql, sql_text
from firmlink.operators import parcels
from firmlink.operators.changes import TableChange
from firmlink.operators.skew import lookup_join
from firmlink.scratch import measure

_MAX_KEYS_PER_TASK = 1_000_000

# Pickle by value: keys are counted on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Check:
    """A constraint that no `offender` value occurs more than `tolerated` times in `table` rows matching `condition`.

    `offender` and `condition` are SQL expressions. Each violating value counts as one failure, or each violating row
    if `counts_rows` is set. If `tolerated` is nonzero, rows with the same `offender` must have the same `column` value.
    """

    name: str
    table: str
    column: str
    offender: str
    condition: str
    tolerated: int = 0
    counts_rows: bool = False
    label: str | None = None

    def within(self, table: str, condition: str = "true") -> "Check":
        """Return this check applied to the rows of a wider table that match `condition`, to share that table's scan."""
        return replace(
            self,
            table=table,
            condition=f"{condition} AND {self.condition}",
            label=self.table,
        )


class ChecksFailed(Exception):
    """Raised when at least one data quality check has violations."""

    def __init__(self, report: "CheckReport"):
        super().__init__(
            ", ".join(f"{name} ({report.failures[name]})" for name in report.failed)
        )
        self.report = report


@dataclass(frozen=True)
class CheckReport:
    """The failure count of each check that ran."""

    failures: Mapping[str, int]

    @property
    def failed(self) -> list[str]:
        """The names of the checks with violations."""
        return [name for name, count in self.failures.items() if count]

    @property
    def passed(self) -> list[str]:
        """The names of the checks without violations."""
        return [name for name, count in self.failures.items() if not count]

    def raise_on_failure(self) -> None:
        """Raise `ChecksFailed` unless every check passed."""
        if self.failed:
            raise ChecksFailed(self)


def unique(table: str, column: str) -> Check:
    """Build a check that the column has no duplicate values. Nulls are ignored."""
    return Check(
        f"unique:{table}.{column}",
        table,
        column,
        column,
        f"{column} IS NOT NULL",
        tolerated=1,
    )


def not_null(table: str, column: str, row_id: str = "NULL") -> Check:
    """Build a check that the column has no nulls. `row_id` is a SQL expression that identifies a violating row."""
    return Check(
        f"not_null:{table}.{column}",
        table,
        column,
        row_id,
        f"{column} IS NULL",
        counts_rows=True,
    )


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that every non-null value in the column is one of `values`."""
    condition = f"{column} NOT IN ({', '.join(map(sql_text, values))})"
    return Check(f"accepted_values:{table}.{column}", table, column, column, condition)


def primary_key(table: str, column: str, row_id: str = "NULL") -> tuple[Check, Check]:
    """Build the checks that the column is unique and not null."""
    return unique(table, column), not_null(table, column, row_id)


def find_suspect_rows(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and input row matching its condition, with the check's labels and the `offender`."""
    return _with_check_labels(_scan_suspects(tables, checks), checks)


def find_violations(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per check and violating value, with the check's labels and the number of `occurrences`.

    If the total `row_count` of all tables is given, keys are shuffled in batches via `parcels`, which uses less disk.
    """
    suspects = _scan_suspects(tables, checks)
    if row_count is None:
        return _aggregate_violations(suspects, "count(*)", checks)
    num_tasks = settings.compute_num_tasks(
        suspects.sparkSession, row_count, _MAX_KEYS_PER_TASK
    )
    unit_counts = suspects.selectExpr("offender", "check_no", "1L AS occurrences")
    # Partition by key prefix so that consecutive ids stay together and compress well, regardless of the task count.
    key_prefix = "left(offender, length(offender) - 2)"
    routed = unit_counts.withColumn(
        parcels.TASK_COLUMN, F.expr(f"int(pmod(xxhash64({key_prefix}), {num_tasks}))")
    )
    receiver = parcels.whole_partition_receiver(
        partial(_filter_above_tolerance, [check.tolerated for check in checks])
    )
    return _with_check_labels(
        parcels.exchange(
            routed, num_tasks, receiver, unit_counts.schema, _sum_and_sort_occurrences
        ),
        checks,
    )


def find_possible_duplicates(rows: DataFrame, check: Check) -> DataFrame:
    """Prefilter stored rows to a subset that still contains every violation of a uniqueness check.

    Intended for tables where many rows share each `column` value. Only a short hash per row is shuffled, and all rows
    with a given value are kept if any two of their hashes are equal.
    """
    hashes = (
        rows.filter(check.condition)
        .groupBy(F.xxhash64(check.column).alias("digest"))
        .agg(F.expr(f"collect_list(hash(string({check.offender}))) AS hashes"))
    )
    candidate_digests = measure(
        hashes.filter("size(array_distinct(hashes)) < size(hashes)").select("digest")
    )
    if not candidate_digests.rows:
        return rows.limit(0)
    keyed = rows.withColumns(
        {"digest": F.xxhash64(check.column), "suspect": F.expr(check.offender)}
    )
    return lookup_join(
        keyed, candidate_digests, ["digest"], "left_semi", spread_by=["suspect"]
    ).select(*rows.columns)


def update_violations(
    previous: DataFrame, changes: Mapping[str, TableChange], checks: Sequence[Check]
) -> DataFrame:
    """Incrementally update a `previous` result of `find_violations` with the given table changes.

    Added rows increment the counts and removed rows decrement them. Only checks with a nonzero tolerance read the
    stored rows, since a value may previously have been within tolerance. They use point lookups for a few added values
    and a range scan for more. Unless very many rows were added, only stored rows matching an added value are shuffled.
    """
    if not changes:
        return previous
    check_no_sql = f"array_position(array({', '.join(sql_text(check.name) for check in checks)}), check_name) - 1"
    counts = [
        previous.selectExpr(
            f"int({check_no_sql}) AS check_no",
            "offender",
            "occurrences AS carried",
            "0 AS stored",
        )
    ]
    added = {table: change.added for table, change in changes.items()}
    counts.append(_scan_suspects(added, checks).withColumn("step", F.lit(1)))
    if removed := {
        table: change.removed
        for table, change in changes.items()
        if change.removed is not None
    }:
        counts.append(_scan_suspects(removed, checks).withColumn("step", F.lit(-1)))
    if any(check.tolerated and check.table in changes for check in checks):
        counts.append(
            _find_stored_suspects_for_added_keys(changes, checks).withColumn(
                "stored", F.lit(1)
            )
        )
    return _aggregate_violations(
        _union_by_name(counts),
        "greatest(sum(carried), sum(stored), 0) + nvl(sum(step), 0)",
        checks,
    )


def failure_counts(checks: Sequence[Check]) -> list[Column]:
    """Return one aggregate per check, aliased to its name, that counts its failures in a `find_violations` result."""
    weights = {
        check.name: "occurrences" if check.counts_rows else "1" for check in checks
    }
    return [
        F.expr(
            f"nvl(sum(IF(check_name = {sql_text(name)}, {weight}, 0)), 0) AS `{name}`"
        )
        for name, weight in weights.items()
    ]


def summarize_violations(violations: DataFrame, checks: Sequence[Check]) -> CheckReport:
    """Count the failures per check in a `find_violations` result."""
    return CheckReport(violations.agg(*failure_counts(checks)).first().asDict())


def require(rows: DataFrame, *checks: Check) -> DataFrame:
    """Return `rows` if all checks pass, otherwise raise `ChecksFailed`."""
    violations = find_violations({check.table: rows for check in checks}, checks)
    if not violations.isEmpty():
        raise ChecksFailed(summarize_violations(violations, checks))
    return rows


def _scan_suspects(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], min_tolerated: int = 0
) -> DataFrame:
    exprs_by_table: dict[str, list[str]] = {}
    for check_no, check in enumerate(checks):
        if check.table in tables and check.tolerated >= min_tolerated:
            suspect_struct = f"named_struct('check_no', {check_no}, 'offender', string({check.offender}))"
            exprs_by_table.setdefault(check.table, []).append(
                f"IF({check.condition}, {suspect_struct}, NULL)"
            )
    scans = (
        tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
        for table, exprs in exprs_by_table.items()
    )
    return reduce(DataFrame.union, scans).filter("check_no IS NOT NULL")


def _sum_occurrences(suspects: pa.Table) -> pa.Table:
    groups = suspects.group_by(
        suspects.drop_columns("occurrences").column_names, use_threads=False
    )
    return groups.aggregate([("occurrences", "sum")]).rename_columns(
        {"occurrences_sum": "occurrences"}
    )


def _sum_and_sort_occurrences(suspects: pa.Table) -> pa.Table:
    return parcels.in_order(
        _sum_occurrences(suspects), (parcels.TASK_COLUMN, "check_no", "offender")
    )


def _filter_above_tolerance(
    tolerated: Sequence[int], suspects: pa.Table
) -> Iterator[pa.Table]:
    counts = _sum_occurrences(suspects).select(suspects.column_names)
    yield counts.filter(
        counts["occurrences"].to_numpy()
        > np.take(tolerated, counts["check_no"].to_numpy())
    )


def _find_stored_suspects_for_added_keys(
    changes: Mapping[str, TableChange], checks: Sequence[Check]
) -> DataFrame:
    """Return the stored suspects whose `offender` also occurs in the added rows, for checks with nonzero tolerance."""
    lookup_checks = [
        check for check in checks if check.tolerated and check.table in changes
    ]
    key_exprs: dict[str, list[str]] = {}
    for i, check in enumerate(lookup_checks):
        key_exprs.setdefault(check.table, []).append(
            f"IF({check.condition}, {check.column}, NULL) AS key_{i}"
        )
    added_keys = _union_by_name(
        changes[table].added.selectExpr(*exprs) for table, exprs in key_exprs.items()
    )
    point_lookup_sizes = range(
        settings.max_point_lookup_records(added_keys.sparkSession) + 1
    )
    key_aggs = (
        (
            f"collect_set(key_{i})"
            if changes[check.table].added_rows in point_lookup_sizes
            else f"struct(min(key_{i}), max(key_{i}))"
        )
        for i, check in enumerate(lookup_checks)
    )
    filters = dict.fromkeys(key_exprs, F.lit(False))
    for check, keys_or_bounds in zip(
        lookup_checks, added_keys.selectExpr(*key_aggs).first()
    ):
        if isinstance(keys_or_bounds, list):
            filters[check.table] |= F.expr(
                pushdown_in_list_sql(check.column, keys_or_bounds)
            )
        else:
            filters[check.table] |= F.col(check.column).between(*keys_or_bounds)
    stored = _scan_suspects(
        {
            table: changes[table].before.filter(predicate)
            for table, predicate in filters.items()
        },
        checks,
        1,
    )
    added = _scan_suspects(
        {table: changes[table].added for table in filters}, checks, 1
    )
    return lookup_join(
        stored, added, ["check_no", "offender"], "left_semi", spread_by=["offender"]
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _aggregate_violations(
    suspects: DataFrame, occurrences_sql: str, checks: Sequence[Check]
) -> DataFrame:
    counts = suspects.groupBy("offender", "check_no").agg(
        F.expr(f"{occurrences_sql} AS occurrences")
    )
    tolerated = (
        f"array({', '.join(str(check.tolerated) for check in checks)})[check_no]"
    )
    return _with_check_labels(counts.filter(f"occurrences > {tolerated}"), checks)


def _with_check_labels(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    def label_sql(values: Sequence[str], alias: str) -> str:
        return f"array({', '.join(map(sql_text, values))})[check_no] AS {alias}"

    return rows.selectExpr(
        label_sql([check.label or check.table for check in checks], "table_name"),
        label_sql([check.column for check in checks], "column_name"),
        "* EXCEPT (check_no)",
        label_sql([check.name for check in checks], "check_name"),
    )
