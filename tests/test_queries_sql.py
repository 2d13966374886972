"""Every job over a warehouse snapshot returns what its expected-result SQL states."""

import os

import pytest

from expected_sql import assert_same_rows, sql_file
from tidemark.plans import extract, keys, stream_feed


def test_rows_changed_by_every_month_of_the_stream(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = stream_feed.stream_upsert_changed_rows(spark, base)
    assert_same_rows(rows, base, sql_file("tidemark.plans", "rows_changed_by_stream.sql"))
