"""Round trips through the raw file readers, with awkward rows.

The feed objects and order lines below are made up for the tests.
"""

import json
import os

from shopflow.sources.files import read_json_feed, read_order_csv

FIELDS = ["product_id", "name", "price", "reviews_count"]


def test_json_feed_round_trip(spark, tmp_path):
    objs1 = [{"product_id": f"P{i}", "name": f"Item {i}", "price": i * 1.5, "reviews_count": "12.7", "color": "x"}
             for i in range(50)]
    objs1[3] = {"name": "No key", "price": None}
    objs2 = [{"product_id": "Q1", "name": "Größe 禅"}, {"product_id": "Q2", "price": "n/a"}]
    (tmp_path / "a.json").write_text(json.dumps(objs1))
    (tmp_path / "b.json").write_text(json.dumps(objs2, ensure_ascii=False))
    rows = read_json_feed(spark, str(tmp_path), FIELDS).collect()
    got = {(os.path.basename(r.file_name), r.pos): (r.product_id, r.name, r.price, r.reviews_count) for r in rows}
    want = {}
    for name, objs in (("a.json", objs1), ("b.json", objs2)):
        for pos, o in enumerate(objs):
            want[(name, pos)] = tuple(None if o.get(f) is None else str(o.get(f)) for f in FIELDS)
    assert got == want


def test_missing_feed_gives_no_rows(spark, tmp_path):
    assert read_json_feed(spark, str(tmp_path / "absent.json"), FIELDS).count() == 0


def test_order_csv_round_trip(spark, tmp_path):
    lines = ["quantity,order_id,customer_id,order_date,product_id"]
    rows = []
    for i in range(300):
        rows.append((str(i % 5), f"O{i // 3}", "C1", "2024-01-02", f"P{i % 7}"))
    rows[10] = ("", "O3", "", "2024-01-02", 'P"x"')
    rows[11] = ("NA", "O3", "null", "04/01/2024", "P1")
    for r in rows:
        lines.append(",".join('"' + v.replace('"', '""') + '"' if '"' in v else v for v in r))
    (tmp_path / "orders-1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "orders-2.csv").write_text("order_id,customer_id,order_date,product_id,quantity\nO9,C9,2024-02-01,P9,1\n")
    df = read_order_csv(spark, str(tmp_path))
    got = {(os.path.basename(r.file_name), r.line_no): (r.order_id, r.customer_id, r.order_date, r.product_id, r.quantity)
           for r in df.collect()}
    assert got[("orders-2.csv", 2)] == ("O9", "C9", "2024-02-01", "P9", "1")
    for i, r in enumerate(rows):
        q, o, c, d, p = r
        assert got[("orders-1.csv", i + 2)] == (o, c or None, d, p, q or None)
    assert len(got) == 301


def test_jdbc_round_trip_with_embedded_database(spark):
    """Write stored order headers into an in-memory embedded database and read
    them back in parallel ranges (the database lives inside this JVM)."""
    from decimal import Decimal
    from shopflow.sources.files import read_jdbc_table
    url = "jdbc:derby:memory:shopflow_test;create=true"
    rows = [(i, f"O{i}", Decimal(i) / 4) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "item_id bigint, order_id string, price decimal(10,2)")
    df.write.format("jdbc").option("url", url).option("dbtable", "ITEMS").option(
        "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver").mode("overwrite").save()
    back = read_jdbc_table(spark, url, "ITEMS", partition_column="ITEM_ID", lower_bound=1, upper_bound=200,
                           num_partitions=4, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_order_csv_line_numbers_survive_file_splits(spark, tmp_path):
    """A file read in many splits still numbers its lines exactly (rows made up for the test)."""
    lines = ["order_id,customer_id,order_date,product_id,quantity"]
    lines += [f"O{i},C{i % 13},2024-01-{1 + i % 28:02d},P{i % 17},{i % 9}" for i in range(3000)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_order_csv(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = {r.line_no: r.order_id for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 2: f"O{i}" for i in range(3000)}


def test_order_csv_of_any_width(spark, tmp_path):
    """Fields past the fortieth column, quoted commas and short lines."""
    names = [f"extra {i}" for i in range(40)] + ["order_id", "customer_id", "order_date", "product_id", "quantity"]
    (tmp_path / "wide.csv").write_text("\n".join([
        ",".join(names),
        "," * 40 + 'O1,"C,1",2024-01-02,"P ""x""",3',
        '"a,b",' + "," * 39 + "O2,C2,2024-01-03,,",
        "only,two"]) + "\n")
    rows = read_order_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.order_id, r.customer_id, r.order_date, r.product_id, r.quantity) for r in rows] == [
        ("O1", "C,1", "2024-01-02", 'P "x"', "3"), ("O2", "C2", "2024-01-03", None, None), (None,) * 5]
