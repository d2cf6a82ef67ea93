"""Delivered folders of raw files against a plain run, folder by folder. The files of the small cases are made up."""

import csv
import datetime as dt
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import helpers
from shopflow import jobs
from shopflow.__main__ import main
from shopflow.plans import drops as plan
from shopflow.schemas import CANONICAL_TO_ALIAS, MAX_LENGTHS, PRODUCT_FIELDS
from shopflow.sources.drops import drop_orders
from shopflow.sources.store import TableStore
from shopflow.sources.tables import read_stored, read_table

DROP = "drop_id bigint, landed_at timestamp, products_source_1 string, products_source_2 string, orders string, date_format string"
DAY = dt.datetime(2024, 5, 1)


def plain_records(drop):
    """(order_id, customer_id, date text, date, product_id, quantity) of each record, by the csv module."""
    rows = [r for r in csv.reader(io.StringIO(drop.orders or "", newline="")) if r]
    out = []
    for row in rows[1:]:
        r = {c: (row[k] or None) if k < len(row) else None for k, c in reversed(list(enumerate(rows[0])))}
        text, day, form = r.get("order_date"), None, drop.date_format
        try:
            if text and form and len(text) == len(form):
                day = dt.datetime.strptime(text, form.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")).date()
            elif text and not form and re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text):
                day = dt.date.fromisoformat(text[:10])
        except ValueError:
            pass
        count = r.get("quantity")
        out.append((r.get("order_id"), r.get("customer_id"), text, day, r.get("product_id"),
                    int(count) if count and re.fullmatch(r"-?\d+", count) else None))
    return out


def plain_products(text):
    """The objects of a feed, or None if it is broken."""
    try:
        text = (text or "").strip()
        found = json.loads(text, parse_float=str, parse_int=str) if text.startswith("[") else [
            json.loads(line, parse_float=str, parse_int=str) for line in text.splitlines() if line.strip()]
    except ValueError:
        return None
    return [{f: o.get(f) if o.get(f) is not None else o.get(CANONICAL_TO_ALIAS[f]) for f in PRODUCT_FIELDS} for o in found]


def plain_ingest(drops, products, headers, last_id):
    """Order lines that the drops add, one drop after the other."""
    out = []
    for drop in sorted(drops, key=lambda d: (d.landed_at, d.drop_id)):
        feeds = [plain_products(t) for t in (drop.products_source_1, drop.products_source_2)]
        records = plain_records(drop)
        if None in feeds or any(r[2] and not r[3] for r in records):
            continue
        prices, sound = {}, True
        for o in feeds[0] + feeds[1]:
            if o["product_id"] is not None and o["name"] is not None and o["product_id"] not in prices:
                numbers = {f: Decimal(o[f]).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"-?\d+(\.\d+)?", o[f] or "") else None
                           for f in ("price", "rating")}
                prices[o["product_id"]] = numbers["price"]
                sound &= all(len(o[f] or "") <= n for f, n in MAX_LENGTHS["products"].items()) and abs(numbers["rating"] or 0) < 10
        if not prices:
            continue
        if sound:
            products |= set(prices)
        if all(r[0] and r[1] and r[3] and r[4] in products and r[5] is not None and max(map(len, (r[0], r[1], r[4]))) <= 50 for r in records):
            for order, customer, _, day, product, count in records:
                headers.setdefault(order, (customer, day))
                last_id += 1
                out.append((last_id, drop.drop_id, order, *headers[order], product, count, prices.get(product, Decimal("0.00"))))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_records_and_ingest_like_a_plain_run(spark, folder):
    where = helpers.tables_dir(folder)
    drops = read_table(spark, where, "drops").collect()
    got = sorted(tuple(r) for r in jobs.drop_orders_read(spark, where).select("drop_id", "record_no", "order_id", F.struct(
        "customer_id", "order_date_text", "order_date", "product_id", "quantity")).collect())
    assert [(i, n, o, *rest) for i, n, o, rest in got] == [
        (d.drop_id, k, *r) for d in sorted(drops, key=lambda d: d.drop_id) for k, r in enumerate(plain_records(d), 1)]
    stored = {t: read_stored(spark, where, t) for t in ("products", "order_headers", "order_items")}
    want = plain_ingest(drops, {r.product_id for r in stored["products"].collect()},
                        {r.order_id: (r.customer_id, r.order_date) for r in stored["order_headers"].collect()},
                        stored["order_items"].agg(F.max("order_item_id")).first()[0])
    assert sorted(tuple(r) for r in jobs.drop_ingest(spark, where).collect()) == want and want


def folder(number, orders, products=("P1",), price="1.00", **other):
    feed = json.dumps([{"product_id": p, "name": "x", "price": price} for p in products])
    row = {"products_source_1": feed, "products_source_2": None, "date_format": None, **other}
    return (number, DAY + dt.timedelta(days=number), row["products_source_1"], row["products_source_2"],
            "order_id,customer_id,order_date,product_id,quantity\n" + orders if orders else None, row["date_format"])


FOLDERS = [
    folder(1, "O1,C1,2024-01-01,P1,1\nO1,C1,2024-01-01,P2,1\n"),  # P2 comes with the next drop only
    folder(2, "O1,C2,2024-01-02,P2,2\nO2,C2,2024-01-02,P1,3\n", ("P2",), "2.50"),
    folder(3, "O3,C1,soon,P1,1\n", ("P3",)),
    folder(4, "O4,C1,2024-01-04,P3,1\n"),  # nothing of drop 3 was written
    folder(5, "O5,C1,31.01.2024,P1,1\n", ("P5",), date_format="dd.MM.yyyy", products_source_2='[{"item_id": '),
    folder(6, None, (), products_source_1="[]"),
    folder(7, "O7,C1,2024-01-07,P1,4\nO1,C9,2024-01-07,P2,1\n", ("P1", "P7"), "9.00"),
]


def stored(store):
    return [sorted(map(tuple, store.read(t).collect()), key=repr) for t in ("products", "order_headers", "order_items")]


def test_runs_add_only_new_drops_and_survive_a_stop(spark, scratch):
    table = spark.createDataFrame(FOLDERS, DROP)
    whole = TableStore(spark, scratch + "-whole")
    report = {r.drop_id: (r.status, r.reason, r.products_written, r.lines_written) for r in plan.ingest_drops(whole, table).collect()}
    assert report == {1: ("partial", "unknown_product", 1, 0), 2: ("loaded", None, 1, 2), 3: ("failed", "unreadable_order_date", 0, 0),
                      4: ("partial", "unknown_product", 1, 0), 5: ("failed", "broken_feed", 0, 0), 6: ("failed", "empty_catalog", 0, 0),
                      7: ("loaded", None, 2, 2)}
    want = stored(whole)
    assert [(r[0], r[1], r[3], r[4]) for r in want[2]] == [
        (1, "O1", 2, Decimal("2.50")), (2, "O2", 3, Decimal("0.00")), (3, "O7", 4, Decimal("9.00")), (4, "O1", 1, Decimal("0.00"))]
    assert [r[:2] for r in want[1]] == [("O1", "C2"), ("O2", "C2"), ("O7", "C1")]
    plan.ingest_drops(whole, table)
    assert stored(whole) == want  # the same drops again add nothing

    def stop():
        raise KeyboardInterrupt

    for hook in ("after_products", "after_headers"):
        store = TableStore(spark, f"{scratch}-{hook}")
        plan.ingest_drops(store, table.where("drop_id <= 2"))
        with pytest.raises(KeyboardInterrupt):
            plan.ingest_drops(store, table, **{hook: stop})
        again = TableStore(spark, f"{scratch}-{hook}")
        assert plan.ingest_drops(again, table).count() == len(FOLDERS)
        assert stored(again) == want
        assert {r.drop_id: r.headers_written for r in again.progress("drops", plan.DROP_REPORT).collect()}[7] == 1


def test_quotes_line_ends_and_column_orders(spark):
    text = ('note,quantity,order_id,attr_1,product_id,order_date\r\n\r\n"a ""b""\r\nc,\n\nd",1,"O,1",x,P1,12/31/2024\r\n'
            ',,,,,\r\n"one\ntwo","2","O""2",, P2 ,02/30/2024\r\n"",-3,O3,,P3,2024-12-31')
    rows = drop_orders(spark.createDataFrame([(1, DAY, None, None, text, "MM/dd/yyyy"), (2, DAY, None, None, "order_id\nO9\n\n", None),
                                              (3, DAY, None, None, "", None), (4, DAY, None, None, None, None)], DROP))
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (1, 1, "O,1", None, "12/31/2024", dt.date(2024, 12, 31), "P1", 1), (1, 2, None, None, None, None, None, None),
        (1, 3, 'O"2', None, "02/30/2024", None, " P2 ", 2), (1, 4, "O3", None, "2024-12-31", None, "P3", -3),
        (2, 1, "O9", None, None, None, None, None)]


def test_records_over_block_ends(spark, monkeypatch):
    monkeypatch.setattr("shopflow.sources.records.BLOCK_LINES", 3)
    lines = ["order_id,quantity"] + [f'"O{k}\n\nx",{k}' if k % 3 == 0 else f"O{k},{k}" for k in range(200)]
    rows = drop_orders(spark.createDataFrame([(1, DAY, None, None, "\n".join(lines), None)], DROP)).collect()
    assert sorted((r.record_no, r.order_id, r.quantity) for r in rows) == [
        (k + 1, f"O{k}\n\nx" if k % 3 == 0 else f"O{k}", k) for k in range(200)]


def test_raw_folders_from_the_command_line(spark, tmp_path, capsys):
    for number, (name, price) in enumerate([("first", "1.00"), ("second", "2.00")], 1):
        place = tmp_path / "landing" / name
        place.mkdir(parents=True)
        (place / "products_source_1.json").write_text(json.dumps([{"product_id": "P1", "name": "x", "price": price}]))
        (place / "orders.csv").write_text(f"order_id,customer_id,order_date,product_id,quantity,note\nO{number},C1,31/01/2024,P1,2,\"a\nb\"\n")
        main(["ingest", str(tmp_path / "landing"), "--store", str(tmp_path / "store"), "--date-format", "dd/MM/yyyy"])
        assert capsys.readouterr().out.count("|loaded|") == number
    items = TableStore(spark, str(tmp_path / "store")).read("order_items").collect()
    assert sorted((r.order_id, r.unit_price_at_order) for r in items) == [("O1", Decimal("1.00")), ("O2", Decimal("2.00"))]
