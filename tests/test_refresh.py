"""A warehouse that grows by deliveries, against marts computed from everything at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storewise.plans import marts as M
from storewise.plans import star as S
from storewise.plans.refresh import GrowingWarehouse
from storewise.sources.staging import read_staging
from storewise.sources.workspace import run_folder
from tests.compare import assert_same_rows


def test_every_mart_equals_one_computed_from_the_whole_fact(spark, odd):
    main, late = (read_staging(spark, odd, name) for name in ("mock_data", "mock_data_late"))
    warehouse = GrowingWarehouse.create(spark, run_folder(spark, "refresh-test"))
    assert warehouse.take_in(main) == main.distinct().count()
    first = {name: warehouse.read(name).collect() for name in S.star_table_names()}
    added = warehouse.take_in(late)
    assert added == main.union(late).distinct().count() - main.distinct().count()
    tables = {name: warehouse.read(name) for name in S.star_table_names()}
    for name, rows in first.items():  # rows and ids stay
        assert tables[name].count() >= len(rows)
        assert not set(rows) - set(tables[name].collect())
    assert tables["fact_sales"].count() == main.union(late).distinct().count()
    stored = {}
    for name, mart in M.build_marts(tables).items():
        stored[name] = warehouse.read(name).collect()
        assert_same_rows(stored[name], mart.collect())
    assert warehouse.take_in(late) == 0 and len(warehouse.loads()) == 2
    assert {name: warehouse.read(name).collect() for name in stored} == stored


def test_a_stopped_load_leaves_the_warehouse_as_it_was(spark, sf0001, monkeypatch):
    main, late = (read_staging(spark, sf0001, name) for name in ("mock_data", "mock_data_late"))
    warehouse = GrowingWarehouse.create(spark, run_folder(spark, "refresh-test"))
    warehouse.take_in(main)
    names = ["staging", *S.star_table_names(), "sales_by_time"]
    before = {name: warehouse.read(name).count() for name in names}

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(M, "product_quality", fail)
        with pytest.raises(OSError):
            warehouse.take_in(late)
    assert {name: warehouse.read(name).count() for name in names} == before
    assert warehouse.take_in(late) > 0
    revenue = warehouse.read("sales_by_time").agg(F.sum("total_revenue")).first()[0]
    both = main.union(late).distinct()
    assert revenue == both.agg(F.sum(F.col("product_price") * F.col("sale_quantity"))).first()[0]
