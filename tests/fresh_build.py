"""Helpers for comparing a stored build with a full rebuild in reference SQL."""

import tempfile

from firmlink.plans import catalog
from firmlink.sources.tables import read_table
from tests.helpers import collect_sorted_rows


def read_stored_companies(warehouse):
    return collect_sorted_rows(warehouse.read(catalog.DIMENSION).drop("run_timestamp"))
