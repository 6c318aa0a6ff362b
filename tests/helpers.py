"""Helpers for building small test inputs and comparing results."""

import csv
import io
from collections import Counter

import duckdb

from firmlink.operators.staging import Inputs, stage
from firmlink.queries import plain_sql
from firmlink.schemas import (
    ALIAS_SCHEMA,
    LANDING_SCHEMA,
    LIST_FIELDS,
    MASTER_FIELDS,
    MASTER_SCHEMA,
)
from firmlink.scratch import materialize, create_small_df
from firmlink.sources.tables import TABLE_SCHEMAS


def create_session(spark, options):
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, str(value))
    return session


def company(company_id, name, address="9 Elm St", zip="11111", **fields):
    values = {"company_name": name, "address": address, "zip": zip, **fields}
    return (company_id, *map(values.get, MASTER_FIELDS))


def listed(name, address="9 Elm St", zip="11111", **fields):
    values = {"company_name": name, "address_1": address, "zip": zip, **fields}
    return tuple(map(values.get, LIST_FIELDS))


def make_record(source_file, row_num, *values, **fields):
    return (source_file, row_num, *listed(*values, **fields))


def make_inputs(spark, master=(), records=(), aliases=()):
    return Inputs(
        create_small_df(spark, master, MASTER_SCHEMA),
        create_small_df(spark, records, LANDING_SCHEMA),
        create_small_df(spark, aliases, ALIAS_SCHEMA),
    )


def stage_inputs(spark, master=(), records=(), aliases=()):
    return materialize(stage(make_inputs(spark, master, records, aliases)))


def to_csv_text(rows, header=LIST_FIELDS, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted so that the order does not depend on the query plan."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def connect_database(data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(data_dir, name):
    """Run the named reference SQL statement in DuckDB and return the result as an Arrow table."""
    return (
        connect_database(data_dir)
        .sql(plain_sql.render_statement(name))
        .to_arrow_table()
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables contain the same multiset of rows, with floats rounded to nine decimals."""

    def count_rows(table):
        rows = (row.values() for row in table.to_pylist())
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert actual.column_names == expected.column_names
    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        {},
        {},
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
