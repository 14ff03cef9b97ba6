"""Compaction keeps what readers see and leaves few files."""

import collections
import os

import pytest
from brute import replay as brute_replay
from conftest import data_dir

from feedloom.plans import compaction


def contents(rp):
    return {t: collections.Counter(map(repr, (r.asDict() for r in rp.visible(*t).collect()))) for t in rp.targets()}


def data_files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and "/_" not in d)


def test_rows_per_partition_equal_a_reloading_replay(spark):
    d = data_dir("odd")
    found = {(r.table_schema, r.table_name, r.partition): r.n_rows for r in compaction.target_compaction(spark, d).collect()}
    assert found == brute_replay(d, reload_paths=True)[1]
