"""CSV files as providers write them. All feed lines here are made up for the test."""

import datetime as dt
from shelfsense.sources.files import read_csv_by_header


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy("__source_file", "__row_order").collect()]


def test_quoted_line_breaks_commas_and_quotes(spark, tmp_dir):
    path = write(f"{tmp_dir}/week 1.csv", 'upc,retailer,units\r\n1,"North\r\nMarket",2\r\n2,"A ""B"", C",3\r\n')
    assert values(read_csv_by_header(spark, [path]), "upc", "retailer", "units") == [
        ("1", "North\nMarket", "2"), ("2", 'A "B", C', "3")]


def test_columns_are_bound_by_name_in_any_order(spark, tmp_dir):
    paths = [write(f"{tmp_dir}/a.csv", "upc,units\n1,2\n"), write(f"{tmp_dir}/b.csv", "units,banner,upc\n5,Z,4\n,,6\n"), write(f"{tmp_dir}/c.csv", "")]
    assert values(read_csv_by_header(spark, paths), "upc", "units", "banner") == [("1", "2", None), ("4", "5", "Z"), ("6", None, None)]


def test_wide_files_keep_every_column_and_their_row_order(spark, tmp_dir):
    names = [f"n{i}" for i in range(100)]
    lines = [",".join(f"{r}.{i}" for i in range(100)) for r in range(50)]
    df = read_csv_by_header(spark, [write(f"{tmp_dir}/wide.csv", "\n".join([",".join(names), *lines]))])
    assert values(df, *names) == [tuple(line.split(",")) for line in lines]
