"""The command-line runner and the query lookup."""

import pytest

from kestrel.__main__ import main
from kestrel.plans.registry import find_query
from tests.conftest import data_dir


def test_find_query_only_returns_queries():
    assert find_query("order_totals").__name__ == "order_totals"
    with pytest.raises(LookupError):
        find_query("read_table")
    with pytest.raises(LookupError):
        find_query("no_such_query")


def test_cli_writes_the_whole_result(spark, scratch):
    main(["wine_quality_counts", data_dir("sf0.001"), "--out", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["quality", "cnt"]
    assert sum(r.cnt for r in written.collect()) == spark.read.parquet(f"{data_dir('sf0.001')}/wine_samples.parquet").count()
