"""Small synthetic input tables with many ties, duplicates and edge-case values."""

import csv
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from firmlink.schemas import LIST_FIELDS
from firmlink.sources.tables import TABLE_SCHEMAS
from tests.helpers import company, to_csv_text, listed, make_record

NAMES = [
    "Willow Works",
    "The Willow Works, LLC",
    "Willow Worsk",
    "Willow Works #12",
    "Willows",
    "WW",
    "Zorva Tools",
    "Zorva Tool Co Ltd",
    "Zorba Foods",
    "Café  Quill\u00a0",
    "Quill " + "very long " * 30,
    "Quill " + "very lnog " * 29,
    "霧の商会",
    "Inc.",
    "",
    None,
]
ADDRESSES = [
    "9 Elm Street",
    "9 Elm St.",
    "9 Elm St Suite 4",
    "9 Quarry Hollow Parkway Northwest",
    "09 Elm St",
    "12b Oak Road",
    "12 Oak\nRd",
    "PO Box 7",
    "",
    None,
]
VALUE_POOLS = {
    "company_name": NAMES,
    "address_1": ADDRESSES,
    "address_2": [None, None, None, "", "Suite 4", '12 "Oak", Rd\\'],
    "address_3": [None, None, None, " Floor 2 "],
    "city": ["Alder", " ALDER\u00a0", "İzmir", "Birch|X", "", None, None],
    "state": ["qa", "QA ", "ZB", "\t", None],
    "zip": ["02134", "02134-0001", "2134", "55555", "n/a", None, None],
    "website": [
        "HTTPS://WWW.Willow.example/a?b",
        "willow.example",
        "zorva.example:80",
        "http://",
        None,
        None,
        None,
    ],
    "primary_phone_number": [
        "212.155.0147",
        "+1 (212) 155-0147",
        "000-000-0000",
        "155-0147",
        "none",
        None,
        None,
    ],
}

# List names that are prefixes of one another, and row numbers of different widths, sort differently as record keys.
LISTS = ["a", "a b", "a b+", "a-1", "a.x", "b", "Z", "é"]
ROW_NUMBERS = [*range(1, 25), *range(95, 105), *range(995, 1005), *range(9995, 10005)]
COMPANY_IDS = [-12, -11, *range(1, 31), *range(98, 112), 2**33]

FILE_NAMES = [
    "m",
    "m 2+",
    "m-1",
    "_under",
    ".dot",
    "a:b",
    "x[1]*{2}?",
    "50%25",
    "c,d",
    "é.v2",
    "n#1",
    "z",
]

ALIASES = [
    ("WW", "Willow Works"),
    ("ww!", "Zorva Tools"),
    ("W.W.", "Willow Works"),
    ("w w", "Willow Works, Inc."),
    ("Willows", "WW"),
    ("Zorba Foods", "--"),
    ("Zorva Tool", "Zorva Tool"),
    ("Unused", None),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    duplicate_values = listed(
        "Willow Works", "9 Elm Street", "02134", website="willow.example"
    )

    def random_values():
        return (
            duplicate_values
            if rng.random() < 1 / 3
            else tuple(rng.choice(VALUE_POOLS[field]) for field in LIST_FIELDS)
        )

    def random_master_fields():
        name, address, _, _, city, state, zip_code, website, phone = random_values()
        return (
            name,
            address,
            city,
            state,
            zip_code,
            phone,
            website,
            rng.choice(["Pat Doe", None]),
        )

    def random_timestamp():
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=rng.randrange(5))

    records = [
        (name, row_num, *random_values())
        for name in LISTS
        for row_num in rng.sample(ROW_NUMBERS, 40)
    ]
    records += _generate_unmatched_chain(rng) + _generate_transitive_matches(rng)
    rng.shuffle(records)
    updated_ids = [None, 2, 10, *range(200, 215)]
    updates = [
        (
            change_id,
            rng.choice(updated_ids),
            *random_master_fields(),
            random_timestamp(),
        )
        for change_id in range(50)
    ]
    reviews = [
        (
            review_id,
            *rng.choice(records[:25] + [("gone", 1)])[:2],
            rng.choice([*COMPANY_IDS[:9], 999]),
            is_match,
            random_timestamp(),
        )
        for review_id, is_match in enumerate(rng.choices([True, False, None], k=250))
    ]
    models = ["dim_company", "DIM_COMPANY", "dm_naive_import", "it's gone "]
    write_tables(
        output_dir,
        crm_company=[
            (company_id, *random_master_fields()) for company_id in COMPANY_IDS
        ],
        purchased_company=records,
        company_name_aliases=ALIASES,
        list_deliveries=[
            (name, random_timestamp()) for name in [*LISTS[2:-1], "no rows"]
        ]
        + [("a b", random_timestamp() + timedelta(9))],
        incoming_files=[
            (name, random_timestamp(), text)
            for name, text in _generate_files(rng, random_values).items()
        ],
        load_ledger=[
            ("z", 1),
            ("gone", 7),
            ("M", 3),
            ("m", 4),
            ("_under", 2),
            ("x[1]*{2}?", 5),
        ],
        crm_updates=updates + updates[:9],
        pair_reviews=reviews,
        build_audit=[
            (
                rng.choice(models),
                rng.randrange(3),
                rng.choice("abc"),
                random_timestamp(),
            )
            for _ in range(230)
        ],
        corrected_files=[
            (name, random_timestamp(), text)
            for name, text in _generate_files(rng, random_values).items()
            if name[0] in "_xm"
        ]
        + [
            ("gone.csv", random_timestamp(), to_csv_text([random_values()])),
            ("z.csv", random_timestamp(), to_csv_text([])),
        ],
        postal_directory=[
            (range_id, *_generate_postal_entry(rng))
            for range_id in rng.sample(range(1000), 150)
        ],
    )


def write_spelling_variant_tables(output_dir, seed=1):
    """Write two companies with hundreds of spelling variants each. Only one of them is in the master table."""
    rng = random.Random(seed)

    def random_variant(text, prefix_length=0):
        position = rng.randrange(prefix_length, len(text))
        typo = (
            text[:position]
            + rng.choice(["", "e", "x", text[position] * 2])
            + text[position + 1 :]
        )
        return rng.choice(
            [text, text, typo, f"{text} {rng.randrange(30)}", text[:position]]
        )

    def random_fields(name):
        return (
            random_variant(name),
            random_variant("9 Quarry Hollow Rd", prefix_length=2),
            rng.choice([str(len(name)), None]),
        )

    master = [
        company(company_id, *random_fields("Willow Works"), website="12.example")
        for company_id in COMPANY_IDS
    ]
    records = [
        make_record(
            source_file,
            row_num,
            *random_fields(name),
            website=rng.choice([f"{len(name)}.example", None]),
        )
        for source_file in LISTS
        for row_num, name in zip(
            ROW_NUMBERS,
            rng.choices(["Willow Works", "Marlow Fuel"], k=len(ROW_NUMBERS)),
        )
    ]
    deliveries = [
        (name, datetime(2024, 1, rng.randrange(1, 29), tzinfo=UTC)) for name in LISTS
    ]
    write_tables(
        output_dir,
        crm_company=master,
        purchased_company=records,
        list_deliveries=deliveries,
    )


def _generate_unmatched_chain(rng):
    """Generate branches of a chain absent from the master: same website and address, a few spellings, many zips."""
    spellings = [
        "Marlow Fuel",
        "Marlow Fuel",
        "Marlow Fuels",
        "Marlow Fual",
        "Marlow Fuel Stop",
    ]
    row_numbers = [*range(500, 508), *range(4000, 4008)]
    record_keys = rng.sample(
        [(name, row_num) for name in LISTS[:3] for row_num in row_numbers], 40
    )
    return [
        make_record(
            *key,
            rng.choice(spellings),
            "70 Ash Rd",
            str(70000 + rng.randrange(20)),
            website="marlow.example",
        )
        for key in record_keys
    ]


def _generate_transitive_matches(rng):
    """Generate records that alternately change phone and website, so they link only transitively along one long path."""
    records = []
    for step in range(30):
        contact = {
            "website": f"{step // 2}.example",
            "primary_phone_number": str((step + 1) // 2),
        }
        source_file = LISTS[0] if step < 12 else rng.choice(LISTS)
        records.append(
            make_record(source_file, 200 + step, "Relay", "3 Fir Ln", None, **contact)
        )
    return records


def _generate_postal_entry(rng):
    street = rng.choice(
        [
            "Elm Street",
            "ELM ST",
            "Elm",
            "Elm S",
            "Elm St Suite 4",
            "Oak Rd",
            "Quarry",
            "?",
            None,
        ]
    )
    range_bounds = (
        rng.choice(choices)
        for choices in ([-5, 1, 9, 12, 300, None], [9, 11, 12, 999, 2**62, None])
    )
    return (
        street,
        *range_bounds,
        *(rng.choice(VALUE_POOLS[field]) for field in ("zip", "city", "state")),
    )


def _generate_files(rng, random_values):
    files = {
        "empty.csv": "",
        "header.csv": to_csv_text([]),
        "upper.CSV": to_csv_text([random_values()]),
        "notes.txt": "a,b\n1,2\n",
    }
    for name in FILE_NAMES:
        header = rng.sample([*LIST_FIELDS, "zip", "ZIP", "vendor, ref"], 11)
        records = [dict(zip(LIST_FIELDS, random_values())) for _ in range(9)]
        rows = [[record.get(column, "7") for column in header] for record in records]
        rows += [rows[0][:4], rows[1] + ["surplus"], [], [""] * len(header)]
        rng.shuffle(rows)
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        text = to_csv_text(
            rows, header, lineterminator=line_terminator, quoting=quoting
        )
        files[f"{name}.csv"] = rng.choice([text, text.rstrip("\r\n")])
    return files
