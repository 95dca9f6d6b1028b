"""Every query with a DuckDB reference statement equals it, on the smallest
generated scale and on the odd tables (NULLs, repeated rows and keys)."""

import datetime as dt
from pathlib import Path

import pytest

from clickrank.plans import (
     refresh,
)
from clickrank.sources.orders_csv import read_orders_csv
from clickrank.sources.tables import read_order_lines
from tests.oracle_compare import diff

AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("dataset", ["sf_small", "odd"])
def test_order_csv_round_trip(spark, request, tmp_path, dataset):
    tables_dir = request.getfixturevalue(dataset)
    csv = str(Path(tmp_path) / "orders")
    (read_order_lines(spark, tables_dir).select("price", "product_id", "quantity")
     .write.option("header", "true").csv(csv))
    problem = diff(read_orders_csv(spark, csv), tables_dir,
                   "SELECT product_id, quantity, price FROM order_lines")
    assert problem is None, problem
