"""Match rules that define when two rows are the same company. The matcher takes them as configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from firmlink.functions.similarity import jaro_winkler

Key = tuple[str, ...]

# Blocking passes: rows are compared only if they agree on every column of at least one key.
PASSES: dict[str, Key] = {
    "zip": ("zip5",),
    "city": ("city_norm", "state_norm"),
    "phone": ("phone10",),
    "domain": ("web_domain",),
}
BLOCKING_KEYS = tuple(PASSES.values())
SAME_STREET_KEYS = tuple((*key, "street_num") for key in BLOCKING_KEYS)


@dataclass(frozen=True)
class Tier:
    """A match criterion: a pair must agree on at least one of `keys` and meet both similarity thresholds.

    A threshold of 0 disables that check. The same name at a different street number is treated as a separate
    location unless `same_street_number` is False.
    """

    keys: tuple[Key, ...]
    min_name: float = 0.0
    min_address: float = 0.0
    same_street_number: bool = True

    @property
    def full_keys(self) -> tuple[Key, ...]:
        """The blocking keys, extended with the street number if it must also match."""
        return (
            tuple((*key, "street_num") for key in self.keys)
            if self.same_street_number
            else self.keys
        )

    def is_as_lenient_as(self, other: "Tier") -> bool:
        """Return whether all scores that satisfy `other` also satisfy this tier."""
        return self.min_name <= other.min_name and self.min_address <= other.min_address


@dataclass(frozen=True)
class MatchRule:
    """A pair is a duplicate if both rows have a name and any tier matches.

    `similarity` must be symmetric and return 1 for identical strings.
    """

    tiers: tuple[Tier, ...]
    similarity: Callable[[Column, Column], Column] = jaro_winkler

    @property
    def blocking_keys(self) -> tuple[Key, ...]:
        """The keys that generate candidate pairs, including pairs that cannot be duplicates."""
        return tuple(dict.fromkeys(key for tier in self.tiers for key in tier.keys))

    @property
    def searches(self) -> tuple[tuple[Key, Tier], ...]:
        """The most selective blocking keys that still cover every duplicate, with their tiers, most lenient first."""
        tiers = sorted(self.tiers, key=lambda tier: (tier.min_name, tier.min_address))
        return tuple((key, tier) for tier in tiers for key in tier.full_keys)

    @property
    def search_keys(self) -> tuple[Key, ...]:
        """The keys of `searches`."""
        return tuple(key for key, _ in self.searches)

    @property
    def compared_columns(self) -> tuple[str, ...]:
        """All columns that the rule reads. Rows with equal values in these columns are interchangeable."""
        key_columns = (column for key in self.search_keys for column in key)
        return tuple(dict.fromkeys(("name_match", "address_norm", *key_columns)))


@dataclass(frozen=True)
class Thresholds:
    """The three similarity thresholds of the standard rule. The defaults were chosen manually."""

    tier1_name: float = 0.85
    tier1_address: float = 0.70
    tier2_name: float = 0.80


def standard_rule(
    thresholds: Thresholds = Thresholds(), *extra_tiers: Tier
) -> MatchRule:
    """Build the standard match rule.

    Tier 1: similar name and address in the same zip or city. Tier 2: similar name with the same phone or domain.
    """
    location_tier = Tier(
        (PASSES["zip"], PASSES["city"]), thresholds.tier1_name, thresholds.tier1_address
    )
    contact_tier = Tier((PASSES["phone"], PASSES["domain"]), thresholds.tier2_name)
    return MatchRule((location_tier, contact_tier, *extra_tiers))


DEFAULT_RULE = standard_rule()

# Catches exact duplicates that the standard tiers miss, such as two rows with the same PO box.
EXACT_COPY = Tier((("name_match", "address_norm"),), same_street_number=False)
