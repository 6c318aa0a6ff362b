"""Column names, schemas and the constant labels that appear in results."""

MASTER_FIELDS = (
    "company_name",
    "address",
    "city",
    "state",
    "zip",
    "phone_number",
    "website",
    "primary_contact",
)
MASTER_COLUMNS = ("company_id", *MASTER_FIELDS)

LIST_FIELDS = (
    "company_name",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state",
    "zip",
    "website",
    "primary_phone_number",
)
LANDING_COLUMNS = ("source_file", "row_num", *LIST_FIELDS)

MATCH_KEYS = (
    "name_norm",
    "address_norm",
    "city_norm",
    "state_norm",
    "zip5",
    "phone10",
    "web_domain",
    "name_match",
    "street_num",
)


def _string_columns_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


# Zips and phones are declared as strings because schema inference would drop their leading zeros.
MASTER_SCHEMA = f"company_id bigint, {_string_columns_ddl(MASTER_FIELDS)}"
LANDING_SCHEMA = (
    f"source_file string, row_num bigint, {_string_columns_ddl(LIST_FIELDS)}"
)
UPDATE_SCHEMA = f"change_id bigint, {MASTER_SCHEMA}, updated_at timestamp"
ALIAS_SCHEMA = "alias string, canonical_name string"
LEDGER_SCHEMA = "source_file string, load_seq bigint"
DELIVERY_SCHEMA = "source_file string, arrived_at timestamp"
FILE_ARCHIVE_SCHEMA = "file_name string, arrived_at timestamp, file_text string"
REVIEW_SCHEMA = "review_id bigint, source_file string, row_num bigint, company_id bigint, is_same boolean, reviewed_at timestamp"
# One row per street segment, with its house number range.
POSTAL_SCHEMA = "range_id bigint, street string, first_number bigint, last_number bigint, zip string, city string, state string"
AUDIT_SCHEMA = (
    "model_name string, row_count bigint, invocation_id string, loaded_at timestamp"
)

# Names, addresses, keys and ids have high cardinality, and attempting dictionary encoding doubles their write cost.
_LOW_CARDINALITY_COLUMNS = (
    "source_file",
    "source",
    "state",
    "state_norm",
    "status",
    "matched_side",
    "match_class",
    "run_timestamp",
)
PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}
PARQUET_OPTIONS |= {
    f"parquet.enable.dictionary#{column}": "true" for column in _LOW_CARDINALITY_COLUMNS
}
# Snappy only compresses repeated byte sequences, so it barely shrinks digits and names.
PARQUET_OPTIONS |= {"parquet.compression": "zstd"}

MASTER_SOURCE = "crm_company"
LIST_SUFFIX = ".csv"

# The source of a record's match. The lexicographic order of these values is also their order of precedence.
CRM = "crm"
CROSS_FILE = "cross_file"
WITHIN_FILE = "within_file"

NEW = "new"
STATUS_BY_SIDE = {
    CRM: "duplicate_of_crm",
    CROSS_FILE: "duplicate_cross_file",
    WITHIN_FILE: "duplicate_within_file",
}
STATUSES = (NEW, *STATUS_BY_SIDE.values())
