"""Headed CSV reading and writing: null tokens, integer text, quotes, outer spaces, failures."""

import os

import pytest

from lakeforge import schemas
from lakeforge.sources.csv import read_csv, write_csv

# Made-up customer rows for the test, with awkward text on purpose.
CUSTOMERS_CSV = (
    "customer_id,customer_name,email,country,created_date\n"
    '1,Ann Lee," Ann.Lee@Example.COM ",UK,2022-01-01 00:00:00\n'
    '2.0,"Lee, ""Ann""",ann@example.org,\t guinea-bissau ,2022-06-01 00:00:00\n'
    "3,Bo O'Neil,,NA,\n"
    "4,Åsa Öberg,#N/A,N/A,2024-01-01 00:00:00\n"
)


def _write(folder, text, name="customers.csv"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_tokens_integers_and_text(spark, tmp_path):
    path = _write(str(tmp_path), CUSTOMERS_CSV)
    rows = sorted(tuple(r) for r in read_csv(spark, path, schemas.CUSTOMERS).collect())
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert rows[0][2] == " Ann.Lee@Example.COM "
    assert rows[1][1] == 'Lee, "Ann"' and rows[1][3] == "\t guinea-bissau "
    assert rows[2][2] is None and rows[2][3] is None and rows[2][4] is None
    assert rows[3][1] == "Åsa Öberg" and rows[3][2] is None and rows[3][3] is None


def test_bad_number_fails_the_read(spark, tmp_path):
    path = _write(str(tmp_path), "product_id,sku,product_name,category,unit_price\n1,S,N,C,abc\n", "products.csv")
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.PRODUCTS).collect()


def test_write_read_round_trip_keeps_text(spark, tmp_path):
    rows = [
        (1, "SKU-00001", 'Long, "quoted" ' + "é" * 3000, "Sensors ", 10.5),
        (2, "SKU-00002", "  padded  ", "cables", None),
    ]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = str(tmp_path / "products.csv")
    write_csv(df, path)
    write_csv(df, path)  # a second write replaces the first
    back = sorted(tuple(r) for r in read_csv(spark, path, schemas.PRODUCTS).collect())
    assert back == rows


def test_columns_found_by_header_name(spark, tmp_path):
    text = "email,customer_id,created_date,country,customer_name\nx@example.com,7,2023-01-02 00:00:00,UK,Made Up\n"
    path = _write(str(tmp_path), text)
    row = read_csv(spark, path, schemas.CUSTOMERS).first()
    assert (row["customer_id"], row["customer_name"], row["email"], row["country"]) == (7, "Made Up", "x@example.com", "UK")
