"""The command line: load lists into a warehouse, look after it, and run the ready-made queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlink.functions.normalize import WordLists
from firmlink.operators import summaries
from firmlink.operators.checks import ChecksFailed
from firmlink.operators.staging import Inputs, union_inputs, with_match_keys
from firmlink.plans import catalog, tuning, upkeep
from firmlink.plans.build import BuildOptions, BuildResult, run_build
from firmlink.plans.export import build_relations, export_relations, export_report
from firmlink.plans.landing import Landing
from firmlink.plans.loads import Loader, withdraw_list
from firmlink.plans.published import explain_matches, published_tables
from firmlink.plans.suite import run_suite
from firmlink.queries.directory import all_queries
from firmlink.rules import EXACT_COPY, Thresholds, standard_rule
from firmlink.schemas import (
    ALIAS_SCHEMA,
    LANDING_SCHEMA,
    LIST_FIELDS,
    MASTER_SCHEMA,
    POSTAL_SCHEMA,
    REVIEW_SCHEMA,
)
from firmlink.scratch import materialize, create_small_df, store, working_copies
from firmlink.session import get_or_create_session
from firmlink.sources import drop_folder, files
from firmlink.sources.typed_csv import read_csv
from firmlink.sources.vendor_csv import read_next_list
from firmlink.sources.warehouse import MissingTable, Warehouse
from firmlink.streaming.folder import import_arrivals

_MAX_DISPLAY_ROWS = 200
_MAX_COLUMN_WIDTH = 40


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a table or folder is missing, or if checks that must pass did not."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmlink").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    try:
        with working_copies(spark):
            options.run(spark, options)
    except ChecksFailed as failure:
        print(f"Failed checks: {failure}")
        return 1
    except (MissingTable, FileNotFoundError) as failure:
        print(failure)
        return 1
    return 0


def _load_next(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the next pending list, or finish a load that was stopped."""
    _print_row_counts(_create_loader(spark, options).load_next())


def _load_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every pending list in one run."""
    _print_row_counts(_create_loader(spark, options).load_all())


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take in the loaded lists whose files were corrected, and leave the pending ones in the queue."""
    _print_row_counts(_create_loader(spark, options).reload())


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the lists that arrived since the last call, publishing after each batch of files."""
    import_arrivals(loader := _create_loader(spark, options), options.files_per_batch)
    if options.reclaim:
        loader.warehouse.remove_superseded()


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a list back out: its companies go, and the records that had matched it are judged again."""
    aliases = _read_input(spark, options.aliases, ALIAS_SCHEMA)
    _print_row_counts(
        withdraw_list(Warehouse(spark, options.warehouse), options.list, aliases)
    )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read every loaded file again and show those that no longer agree with what landed. Changes nothing."""
    _write_or_show(
        _create_landing(spark, options)
        .reconcile()
        .filter("finding <> 'unchanged'")
        .orderBy("source_file"),
        options.to,
    )


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start over from the master alone. The audit stays."""
    _print_row_counts(_create_loader(spark, options).reset())


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build from a table of records that were landed elsewhere."""
    _print_row_counts(
        run_build(
            Warehouse(spark, options.warehouse),
            _read_inputs(spark, options),
            _create_build_options(spark, options),
        )
    )


def _learn(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn thresholds and a match model from reviewed pairs of the stored build, and keep both in the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    reviews = _read_input(spark, options.reviews, REVIEW_SCHEMA)
    labelled = materialize(
        tuning.build_labelled_pairs(warehouse.read(catalog.STAGED_ROWS), reviews)
    )
    tuning.learn_thresholds(warehouse, labelled)
    tuning.learn_model(warehouse, labelled)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score records against the master with the stored model and thresholds, without importing them."""
    inputs = _read_inputs(spark, options)
    rows = store(
        with_match_keys(
            union_inputs(inputs), inputs.aliases, _create_word_lists(options)
        )
    )
    _write_or_show(
        tuning.score_with_stored_model(Warehouse(spark, options.warehouse), rows),
        options.to,
    )


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Say why a record did or did not match a master company, if the build kept its scored pairs."""
    asked = [(options.list, options.row, options.company)]
    question = create_small_df(
        spark, asked, "source_file string, row_num bigint, company_id bigint"
    )
    _show(
        explain_matches(
            Warehouse(spark, options.warehouse),
            question,
            Thresholds(*options.thresholds),
        )
    )


def _rebuild_landing(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the ledger's lists afresh, dropping those whose files are gone. The next load takes in the changes."""
    _create_landing(spark, options).rebuild()


def _pending(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the queue, and the records of the list at its head."""
    landing = _create_landing(spark, options)
    _show(drop_folder.load_queue(landing.folder, landing.ledger()))
    _show(
        read_next_list(landing.folder, landing.ledger(), landing.column_names).orderBy(
            "row_num"
        )
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data checks on the published tables, and fail if any has offenders."""
    warehouse = Warehouse(spark, options.warehouse)
    aliases = _read_input(spark, options.aliases, ALIAS_SCHEMA)
    report = run_suite(warehouse, aliases)
    _show(warehouse.read(catalog.CHECK_RESULTS))
    report.raise_on_failure()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the published tables, their headline numbers and the queue as JSON Lines."""
    _print_export_folders(
        export_report(
            Warehouse(spark, options.warehouse),
            options.to,
            options.drop_folder,
            options.gzip,
        )
    )


def _export_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export any tables of the build whole, and a sample of every one, as JSON Lines."""
    relations = build_relations(
        Warehouse(spark, options.warehouse),
        _read_input(spark, options.aliases, ALIAS_SCHEMA),
    )
    _print_export_folders(export_relations(relations, options.to, options.tables))


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a repeatable sample of a table in the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    name = options.name
    _show(
        summaries.preview(
            published_tables(warehouse)[name]
            if name in catalog.PUBLISHED_RELATIONS
            else warehouse.read(name)
        )
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search the company dimension for a text."""
    found = summaries.search(
        Warehouse(spark, options.warehouse).read(catalog.DIMENSION), [options.text]
    )
    _show(found.drop("search_no").orderBy("company_id"))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the tables whose files hold superseded rows, and list the folders that may now be removed."""
    warehouse = Warehouse(spark, options.warehouse)
    upkeep.compact(warehouse)
    upkeep.purge_superseded_rows(warehouse)
    print(*warehouse.unused_folders(), sep="\n")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options.to)


def _build_parser() -> argparse.ArgumentParser:
    stored, dropped, aliased, keyed, tuned, matched, landed, written = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    repeated = {"action": "append", "default": []}
    stored.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    dropped.add_argument(
        "--drop-folder", required=True, help="folder with the vendors' CSV files"
    )
    dropped.add_argument(
        "--column",
        **repeated,
        type=_header,
        metavar="FIELD=HEADER",
        help="another name of a column",
    )
    dropped.add_argument(
        "--trust-file-times",
        action="store_true",
        help="skip loaded files of equal size and time",
    )
    aliased.add_argument(
        "--aliases", required=True, help="the alias table, as CSV or Parquet"
    )
    keyed.add_argument(
        "--master", required=True, help="the master companies, as CSV or Parquet"
    )
    keyed.add_argument(
        "--suffix",
        **repeated,
        type=_word,
        metavar="WORD",
        help="a further legal suffix of names",
    )
    keyed.add_argument(
        "--abbreviation",
        **repeated,
        type=_word,
        nargs=2,
        help="a word in addresses and its short form",
    )
    tuned.add_argument(
        "--thresholds",
        nargs=3,
        type=float,
        default=(),
        metavar=("NAME", "ADDRESS", "CONTACT_NAME"),
    )
    matched.add_argument(
        "--learned-thresholds",
        action="store_true",
        help="use the thresholds that `learn` stored",
    )
    matched.add_argument(
        "--exact-copies",
        action="store_true",
        help="also match equal names at equal addresses",
    )
    matched.add_argument(
        "--postal-directory",
        help="correct zip, city and state by this CSV or Parquet table first",
    )
    matched.add_argument(
        "--certify-streets",
        action="store_true",
        help="let the directory correct streets too",
    )
    matched.add_argument(
        "--reviews",
        help="let the stewards' labels in this CSV or Parquet table overrule the rule",
    )
    matched.add_argument(
        "--strict", action="store_true", help="publish nothing if a check fails"
    )
    matched.add_argument(
        "--quarantine", action="store_true", help="set records with a blank name aside"
    )
    matched.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the dimension instead of upserting",
    )
    matched.add_argument(
        "--keep-scored-pairs",
        action="store_true",
        help="also store the pairs that did not match",
    )
    matched.add_argument(
        "--namespace",
        help="give the published tables lasting names in this namespace of the catalog",
    )
    landed.add_argument(
        "--records", required=True, help="the records, as CSV or Parquet"
    )
    written.add_argument(
        "--to",
        help="write the whole result to this new folder as Parquet instead of showing it",
    )
    built = (stored, aliased, keyed, tuned, matched)

    parser = argparse.ArgumentParser(
        prog="firmlink", description="Import company lists without creating duplicates."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    for load in (_load_next, _load_all, _reload, _reset):
        command(load, *built, dropped)
    stream = command(_stream, *built, dropped)
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="by default a batch takes all files that are waiting",
    )
    stream.add_argument(
        "--reclaim",
        action="store_true",
        help="remove the folders that this run wrote and superseded",
    )
    command(_withdraw, stored, aliased).add_argument(
        "list", help="the list's name, without '.csv'"
    )
    command(_reconcile, stored, dropped, written)
    command(_build, *built, landed)
    command(_rebuild_landing, stored, dropped)
    command(_pending, stored, dropped)
    command(_check, stored, aliased)
    command(_learn, stored).add_argument(
        "--reviews", required=True, help="the stewards' labels, as CSV or Parquet"
    )
    command(_score, stored, aliased, keyed, landed, written)
    question = command(_explain, stored, tuned)
    question.add_argument("list", help="the record's list, without '.csv'")
    question.add_argument("row", type=int, help="its row number")
    question.add_argument("company", type=int, help="the id of the master company")
    chosen = command(_export_tables, stored, aliased)
    chosen.add_argument("--to", required=True, help="folder of the export")
    chosen.add_argument("tables", nargs="*", help="the tables to export whole")
    export = command(_export, stored)
    export.add_argument("--to", required=True, help="folder of the export")
    export.add_argument("--drop-folder", help="also export the queue of this folder")
    export.add_argument("--gzip", action="store_true", help="compress the files")
    command(_table, stored).add_argument("name")
    command(_search, stored).add_argument("text")
    command(_compact, stored)
    query = command(_query, written)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in all_queries().items()
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    return parser


def _header(argument: str) -> tuple[str, str]:
    field, _, header = argument.partition("=")
    if field not in LIST_FIELDS or not header:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=HEADER with a field among {', '.join(LIST_FIELDS)}"
        )
    return field, header


def _word(argument: str) -> str:
    return WordLists((argument.lower(),)).suffixes[0]


def _read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV or Parquet file, or a folder of either. CSV is parsed once, however often a job reads it."""
    if any(name.endswith(".csv") for name in files.list_names(spark, path)):
        return store(read_csv(spark, path, schema))
    return spark.read.schema(schema).parquet(path)


def _read_master_and_aliases(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_input(spark, options.master, MASTER_SCHEMA), _read_input(
        spark, options.aliases, ALIAS_SCHEMA
    )


def _read_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    master, aliases = _read_master_and_aliases(spark, options)
    return Inputs(master, _read_input(spark, options.records, LANDING_SCHEMA), aliases)


def _create_word_lists(options: argparse.Namespace) -> WordLists:
    return WordLists().extended(options.suffix, dict(options.abbreviation))


def _create_build_options(
    spark: SparkSession, options: argparse.Namespace
) -> BuildOptions:
    thresholds = Thresholds(*options.thresholds)
    if options.learned_thresholds:
        thresholds = tuning.load_thresholds(Warehouse(spark, options.warehouse))
    return BuildOptions(
        rule=standard_rule(thresholds, *([EXACT_COPY] if options.exact_copies else [])),
        strict=options.strict,
        quarantine=options.quarantine,
        full_refresh=options.full_refresh,
        words=_create_word_lists(options),
        postal_directory=(
            _read_input(spark, options.postal_directory, POSTAL_SCHEMA)
            if options.postal_directory
            else None
        ),
        certify_streets=options.certify_streets,
        reviews=(
            _read_input(spark, options.reviews, REVIEW_SCHEMA)
            if options.reviews
            else None
        ),
        keep_scored_pairs=options.keep_scored_pairs,
        namespace=options.namespace,
    )


def _create_landing(spark: SparkSession, options: argparse.Namespace) -> Landing:
    column_names: dict[str, list[str]] = {}
    for field, header in options.column:
        column_names.setdefault(field, []).append(header)
    return Landing(
        Warehouse(spark, options.warehouse),
        options.drop_folder,
        column_names,
        options.trust_file_times,
    )


def _create_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    tables = _read_master_and_aliases(spark, options)
    stamp = files.get_change_token(spark, options.master)
    return Loader(
        _create_landing(spark, options),
        *tables,
        _create_build_options(spark, options),
        stamp,
    )


def _print_export_folders(export: Warehouse) -> None:
    for table in export.tables():
        print(table, *export.folders(table))


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        _show(result)


def _print_row_counts(result: BuildResult) -> None:
    for table in catalog.PUBLISHED_RELATIONS:
        print(f"{table}: {result.row_counts[table]} rows")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, _MAX_COLUMN_WIDTH)
