"""A full run over real CSV, gzip CSV and Parquet files, read back from its outputs.

The sales lines below are made up for the test; each one exercises one rule
(cleaned keys, master rescue of a missing channel, ties, eviction by an invalid
row, ISO year boundary, both rejection reasons).
"""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfsense.plans.pipeline import JobSpec, RunPaths, RunSpec, run
from shelfsense.sources.files import read_files, supported_paths

INTERNAL = """week_start_date,upc_code,customer_name,retailer_banner,area,sales_channel,prod_brand,quantity_units,net_revenue,on_promo
2025-10-06,0001,"  Alpha   Mart ",,,,,10,50,Y
2025-10-06,0001,Alpha Mart,Alpha,East,Grocery,Red,4,20,N
2025-10-06,0002,Alpha Mart,Alpha,East,Grocery,Own,5,30,N
2025-10-06,0002,Alpha Mart,Alpha,East,Grocery,Own,5,99,Y
2025-10-06,0003,Alpha Mart,Alpha,East,Grocery,,2,8,N
2025-10-06,0003,Alpha Mart,Alpha,East,Grocery,,9,-1,N
"""
CIRCANA = """week_start,upc,retailer,market,channel,brand,units,dollar_sales,promo
2025-10-06,0001,Alpha Mart,East,Grocery,Red,10,20,0
2025-10-06,0009,Beta Shop,,Online,,0,0,
junk,0001,Alpha Mart,East,Grocery,Red,1,5,1
"""
PRODUCTS = "upc_code,prod_brand\n0001,Red\n0002,Blue\n0003,Red\n"
CUSTOMERS = "customer_name,retailer_banner,area,sales_channel\nAlpha Mart,Alpha,East,Grocery\n"


def write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def nielsen_file(path: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table({
        "week_beg_dt": pa.array([dt.date(2024, 12, 30), dt.date(2024, 12, 30)], pa.date32()),
        "upc": ["0002", None], "retlr": ["Beta Shop", "Beta Shop"], "geo": [None, None],
        "chnl": ["Online", "Online"], "unit_sls": [4.0, -1.0], "net_sls": [10.0, 3.0],
        "promo_ind": [True, False],
    })
    pq.write_table(table, path)


@pytest.fixture()
def landing(tmp_dir):
    write(f"{tmp_dir}/internal/a.csv", INTERNAL)
    write(f"{tmp_dir}/circana/b.csv.gz", CIRCANA, gz=True)
    nielsen_file(f"{tmp_dir}/nielsen/c.parquet")
    write(f"{tmp_dir}/masters/product_master.csv", PRODUCTS)
    write(f"{tmp_dir}/masters/customer_master.csv", CUSTOMERS)
    return tmp_dir


def job(root: str, out: str, **spec) -> JobSpec:
    return JobSpec(
        feeds={"internal": f"{root}/internal/*", "circana": f"{root}/circana/*", "nielsen": f"{root}/nielsen/*"},
        product_master=f"{root}/masters/product_master.csv",
        customer_master=f"{root}/masters/customer_master.csv",
        paths=RunPaths(f"{out}/curated", f"{out}/badrows", dt.date(2025, 10, 20)),
        spec=RunSpec(**spec),
    )


def curated_schema(spark, out):
    return spark.read.parquet(f"{out}/curated").drop("fiscal_week").schema


def test_rerun_same_date_replaces_dead_letters(spark, landing, tmp_dir):
    out = f"{tmp_dir}/out"
    run(spark, job(landing, out, write_mode="overwrite_partitions"))
    run(spark, job(landing, out, write_mode="overwrite_partitions"))
    assert spark.read.json(f"{out}/badrows/bad-20251020").count() == 3
    assert spark.read.parquet(f"{out}/curated").count() == 5


def test_append_mode_doubles_on_rerun(spark, landing, tmp_dir):
    out = f"{tmp_dir}/out"
    run(spark, job(landing, out))
    run(spark, job(landing, out))
    assert spark.read.parquet(f"{out}/curated").count() == 10


@pytest.mark.parametrize("codec", ["snappy", "gzip", "zstd"])
def test_codecs(spark, landing, tmp_dir, codec):
    out = f"{tmp_dir}/out-{codec}"
    run(spark, job(landing, out, compression=codec))
    files = [f for d, _, fs in os.walk(f"{out}/curated") for f in fs if f.endswith(".parquet")]
    marker = {"snappy": ".snappy.", "gzip": ".gz.", "zstd": ".zstd."}[codec]
    assert files and all(marker in f for f in files)


def test_headers_bind_by_name_and_unsupported_files_are_skipped(spark, tmp_dir):
    # Two made-up extracts whose columns come in different orders and sets.
    write(f"{tmp_dir}/feed/x.csv", "upc_code,quantity_units,customer_name\n0001,3,Alpha\n")
    write(f"{tmp_dir}/feed/y.CSV", "customer_name,upc_code,net_revenue\nBeta,0002,9.5\n")
    write(f"{tmp_dir}/feed/z.csv.bak", "upc_code\n9999\n")
    write(f"{tmp_dir}/feed/_SUCCESS", "")
    groups = supported_paths(spark, f"{tmp_dir}/feed/*")
    assert [os.path.basename(p) for p in groups["csv"]] == ["x.csv", "y.CSV"]
    df = read_files(spark, f"{tmp_dir}/feed/*")
    rows = sorted(df.select("upc_code", "customer_name", "quantity_units", "net_revenue").collect())
    assert [tuple(r) for r in rows] == [("0001", "Alpha", "3", None), ("0002", "Beta", None, "9.5")]


def test_glob_without_match_is_empty(spark, tmp_dir):
    assert read_files(spark, f"{tmp_dir}/nothing/*.csv") is None


def test_no_input_writes_nothing(spark, tmp_dir):
    out = f"{tmp_dir}/out"
    spec = JobSpec(
        feeds={"internal": f"{tmp_dir}/none/*", "circana": None, "nielsen": None},
        product_master=None, customer_master=None, paths=RunPaths(f"{out}/c", f"{out}/b"),
    )
    assert run(spark, spec) is None
    assert not os.path.exists(out)
