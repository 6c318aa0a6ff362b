"""Validate addresses against a caller-supplied postal directory before matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions import normalize
from firmlink.functions.normalize import WordLists
from firmlink.functions.similarity import jaro_winkler
from firmlink.operators.blocking import agree_on
from firmlink.operators.pairs import generate_pairs
from firmlink.operators.skew import lookup_join
from firmlink.rules import PASSES
from firmlink.scratch import store

# Overwriting a match key requires a higher street similarity than only suggesting a correction.
MIN_STREET_SIMILARITY = 0.92
MIN_PROPOSAL_SIMILARITY = 0.85

_LOCALITY_KEYS = (PASSES["zip"], PASSES["city"])
_LOCALITY_COLUMNS = (*PASSES["zip"], *PASSES["city"])

# A unit starts with one of these designators, or is a trailing number that is not a route or highway number.
_UNIT_PATTERN = r" (?:ste|unit|apt|floor|fl|bldg|room)(?: .*)?|(?<!route|hwy) \d+"
_ADDRESS_PARTS_PATTERN = rf"^(\d\S*) (.+?)({_UNIT_PATTERN}|)$"
# Directions and numbers distinguish streets with otherwise similar names.
_DIRECTION_OR_NUMBER_PATTERN = r"\b(?:[ns][ew]?|[ew])(?=(?:orth|outh|ast|est)?\b)|\d+"


def complete_localities(
    rows: DataFrame, directory: DataFrame, words: WordLists = WordLists()
) -> DataFrame:
    """Set the zip, city and state keys of staged rows from the matching directory entry, and add its `range_id`.

    An entry matches if it has the same zip, or city and state, its range contains the house number, and its street is
    a whole-word prefix of the rest of the address. Prefers the longest street, then the smallest id. Unmatched rows
    keep their keys.
    """
    with_place = rows.withColumn(
        "place", _place_struct(F.regexp_extract("address_norm", " (.*)", 1))
    )
    matches = _join_address_ranges(
        with_place,
        directory,
        words,
        "startswith(record.street || ' ', target.street || ' ')",
    )
    entry = F.struct(
        *(f"target.{column}" for column in ("range_id", *_LOCALITY_COLUMNS))
    )
    best_matches = matches.groupBy("place").agg(
        F.min_by(entry, F.struct(-F.length("target.street"), "target.range_id")).alias(
            "entry"
        )
    )
    return (
        lookup_join(with_place, best_matches, ["place"])
        .withColumns(_coalesce_locality())
        .select(*rows.columns, "entry.range_id")
    )


def propose_addresses(
    rows: DataFrame, directory: DataFrame, words: WordLists = WordLists()
) -> DataFrame:
    """Return staged rows with the `range_id`, `certified_address`, zip, city and state of the best directory match.

    Candidates are the entries in the row's zip or city whose range contains its house number. Each candidate street
    is scored against the same number of words from the address. Prefers the highest score, then the longest street,
    then the smallest id. `verdict` is 'verified' for an exact street match, 'corrected' for a fuzzy match, and
    otherwise 'not_found' or 'no_number'.
    """
    with_place = rows.withColumn(
        "place", _place_struct(F.regexp_extract("address_norm", " (.*)", 1))
    )
    street_prefix = F.expr(
        "substring_index(record.street, ' ', size(split(target.street, ' ')))"
    )
    score = F.round(jaro_winkler(street_prefix, F.col("target.street")), 9)
    scored = _join_address_ranges(with_place, directory, words).withColumn(
        "score", score
    )
    entry = F.struct(
        "score",
        *(f"target.{column}" for column in ("range_id", "street", *_LOCALITY_COLUMNS)),
    )
    best_matches = (
        scored.filter(F.col("score") >= MIN_PROPOSAL_SIMILARITY)
        .groupBy("place")
        .agg(
            F.min_by(
                entry,
                F.struct(
                    -F.col("score"), -F.length("target.street"), "target.range_id"
                ),
            ).alias("entry")
        )
    )
    verdict_sql = """CASE WHEN street_num IS NULL THEN 'no_number'
                      WHEN entry IS NULL THEN 'not_found'
                      WHEN entry.score = 1 THEN 'verified'
                      ELSE 'corrected' END AS verdict"""
    address_sql = "concat(substring_index(address_norm, ' ', 1), ' ', entry.street) AS certified_address"
    proposed = lookup_join(with_place, best_matches, ["place"]).withColumns(
        _coalesce_locality()
    )
    return proposed.selectExpr(
        *rows.columns, verdict_sql, "entry.range_id", address_sql
    )


def certify_addresses(
    rows: DataFrame, directory: DataFrame, words: WordLists = WordLists()
) -> DataFrame:
    """Set the street, zip, city and state keys of staged rows from the directory, and add a `certification` status.

    An address is 'verified' if it matches the directory exactly, and 'corrected' if it has a single best match among
    the streets in its zip or city that contain its house number. A correction never adds, drops or changes a direction
    or a number in the street. Addresses marked 'ambiguous', 'not_found' or 'no_street_number' are unchanged.
    """
    house_number, street, unit = (
        F.regexp_extract("address_norm", _ADDRESS_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    with_place = rows.withColumn("place", _place_struct(street))
    with_entry = lookup_join(
        with_place,
        _select_best_entry(_join_address_ranges(with_place, directory, words)),
        ["place"],
    )
    input_fields_sql = ", ".join(
        f"place.{column}" for column in ("street", *_LOCALITY_COLUMNS)
    )
    certification_sql = f"""CASE WHEN street_num IS NULL THEN 'no_street_number'
                             WHEN is_ambiguous THEN 'ambiguous'
                             WHEN entry IS NULL THEN 'not_found'
                             WHEN entry = struct({input_fields_sql}) THEN 'verified'
                             ELSE 'corrected' END"""
    certified = with_entry.withColumns(
        {
            "certification": F.expr(certification_sql),
            "address_norm": F.coalesce(
                F.concat(house_number, F.lit(" "), "entry.street", unit), "address_norm"
            ),
            **_coalesce_locality(),
        }
    )
    return certified.select(*rows.columns, "certification")


def _place_struct(street: Column) -> Column:
    return F.struct(
        street.alias("street"),
        *_LOCALITY_COLUMNS,
        F.expr("try_cast(street_num AS bigint) AS number"),
    )


def _coalesce_locality() -> dict[str, Column]:
    return {key: F.coalesce(f"entry.{key}", key) for key in _LOCALITY_COLUMNS}


def _join_address_ranges(
    with_place: DataFrame,
    directory: DataFrame,
    words: WordLists,
    condition: str = "true",
) -> DataFrame:
    """Join each distinct `place` to the entries in its zip or city that contain its number and satisfy `condition`.

    This is a binned range join. All numbers in a range share a prefix once their low `shift` bits are dropped, and
    that prefix is part of the join key. An address is thus compared only with nearby ranges, not with its whole city.
    """
    entries = store(
        directory.select(
            F.col("range_id").alias("row_id"),
            "range_id",
            normalize.address_key(F.col("street"), dict(words.abbreviations)).alias(
                "street"
            ),
            normalize.zip_key(F.col("zip")).alias("zip5"),
            normalize.city_key(F.col("city")).alias("city_norm"),
            normalize.state_key(F.col("state")).alias("state_norm"),
            "first_number",
            "last_number",
            F.expr(
                "int(least(ceil(length(bin(first_number ^ last_number)) / 8) * 8, 63)) AS shift"
            ),
        ).filter("street <> '' AND first_number <= last_number AND last_number >= 0")
    )
    shifts = F.lit(
        [row.shift for row in entries.select("shift").distinct().collect()]
    ).cast("array<int>")
    places = store(
        with_place.filter("place.street <> '' AND place.number IS NOT NULL")
        .select("place")
        .distinct()
    )
    exploded_places = places.select(
        "place.*", F.xxhash64("place").alias("row_id"), F.explode(shifts).alias("shift")
    )
    bin_template = "concat(shift, ':', shiftright({}, shift))"
    pairs = generate_pairs(
        exploded_places.withColumn("stretch", F.expr(bin_template.format("number"))),
        entries.withColumn("stretch", F.expr(bin_template.format("last_number"))),
        [(*key, "stretch") for key in _LOCALITY_KEYS],
        f"record.number BETWEEN target.first_number AND target.last_number AND {condition}",
    )
    fields = places.schema["place"].dataType.names
    return pairs.withColumn("place", F.struct(*(f"record.{field}" for field in fields)))


def _select_best_entry(pairs: DataFrame) -> DataFrame:
    """Select the best `entry` per place by street similarity, then locality agreement. Flag ties as ambiguous."""
    record_street = F.col("record.street")
    target_street = F.col("target.street")
    qualifiers = [
        F.regexp_extract_all(street, F.lit(_DIRECTION_OR_NUMBER_PATTERN), 0)
        for street in (record_street, target_street)
    ]
    scored = pairs.filter(qualifiers[0] == qualifiers[1]).withColumn(
        "similarity", jaro_winkler(record_street, target_street)
    )
    matches = scored.filter(F.col("similarity") >= MIN_STREET_SIMILARITY).selectExpr(
        "place",
        "similarity",
        " + ".join(f"int({agree_on(key)} IS TRUE)" for key in _LOCALITY_KEYS)
        + " AS agreement",
        f"struct({', '.join(f'target.{column}' for column in ('street', *_LOCALITY_COLUMNS))}) AS entry",
    )
    # The min and max entries among the top-ranked matches are equal if and only if there is no tie.
    min_max_entries = matches.groupBy("place").agg(
        F.expr("min(struct(-similarity, -agreement, entry)).entry AS first"),
        F.expr("max(struct(similarity, agreement, entry)).entry AS last"),
    )
    return min_max_entries.selectExpr(
        "place",
        "first <> last AS is_ambiguous",
        "IF(first = last, first, NULL) AS entry",
    )
