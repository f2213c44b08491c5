"""Database lines and change feeds say exactly what the shop holds; erased customers keep their books."""

import datetime as dt
import glob
import json
import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.totals import order_item_totals
from ledgerline.plans import exports, maintenance
from ledgerline.sources.schema import SHOP_TABLES
from ledgerline.sources.tables import read_requests, read_shop, read_table, table_path

UNESCAPED = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}


def text_of(value):
    """A stored value as the database prints it, before escapes."""
    if isinstance(value, bool):
        return "t" if value else "f"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f+00")
    return None if value is None else str(value)


def fields_of(line):
    return [None if f == r"\N" else re.sub(r"\\(.)", lambda m: UNESCAPED[m[1]], f) for f in line.split("\t")]


def is_object(text):
    try:
        return text is None or isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_database_lines_give_back_the_clean_shop(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "odd"), f"{tmp_path}/export"
    rows = jobs.export_database_load(spark, root, out=out).collect()
    clean = read_shop(spark, f"{out}/clean")
    keys = defaultdict(set)
    for name, table in clean.items():
        want = [[text_of(v) for v in row] for row in table.collect()]
        if name == "shop_order_items":
            kept = [row for row in want if is_object(row[-1])]
            assert 0 < len(kept) < len(want)
            want = kept
        short = name.removeprefix("shop_")
        lines = []
        for path in glob.glob(f"{out}/{short}/part-*"):
            with open(path, encoding="utf-8", newline="\n") as file:
                lines += file.read().split("\n")[:-1]
        got = [r for r in rows if r.table_name == short]
        assert sorted(lines) == sorted(r.line for r in got)
        assert all(fields_of(r.line)[0] == r.row_key for r in got)
        order = lambda row: row[0]
        assert sorted(map(fields_of, lines), key=order) == sorted(want, key=order)
        keys[name] = {row[0] for row in want}
        for column, parent, _ in SHOP_TABLES[name].references:
            at = SHOP_TABLES[name].columns.index(column)
            assert {row[at] for row in want} <= keys[parent]
    rejected = Counter(r.rule for r in spark.read.parquet(table_path(out, "rejected")).collect())
    assert rejected[exports.BAD_SPECS] == clean.order_items.count() - len(keys["shop_order_items"])
    assert len(rejected) > 1


def test_breaks_and_backslashes_stay_inside_their_line(spark):
    notes = ["a\tb\\n", "\r\n", "\\N", "", " ü🙂 ", None, "\\\t"]  # made up for the test
    rows = [(str(i), None, dt.datetime(2026, 3, 1, 9, 5), "PENDING", note) for i, note in enumerate(notes)]
    table = spark.createDataFrame(rows, SHOP_TABLES["shop_orders"].schema)
    lines = [r.line for r in exports.load_lines(table, "shop_orders").orderBy("row_key").collect()]
    assert lines[0] == "0\t\\N\t2026-03-01 09:05:00.000000+00\tPENDING\ta\\tb\\\\n"
    assert not any(c in line for line in lines for c in "\r\n")
    assert [fields_of(line)[4] for line in lines] == notes


def test_feed_turns_the_given_shop_into_the_snapshot(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "odd"), f"{tmp_path}/feed"
    result = jobs.shop_change_feed(spark, root, out=out).collect()
    summary = {r.table_name: r for r in maintenance.apply_change_batches(spark, root, f"{out}/batches").collect()}
    found = {(r.table_name, r.row_key): (r.change, r.changed_columns) for r in result}
    assert len(found) == len(result)
    for name, spec in SHOP_TABLES.items():
        given = read_table(spark, root, name).distinct()
        after = read_table(spark, f"{out}/batches/snapshot", name)
        old, new = ({r[0]: r for r in table.collect()} for table in (given, after))
        want = {}
        for key in old.keys() | new.keys():
            if key not in old or key not in new:
                want[name, key] = ("inserted" if key in new else "deleted", None)
            elif old[key] != new[key]:
                want[name, key] = ("updated", [c for c in spec.columns if old[key][c] != new[key][c]])
        assert {k: v for k, v in found.items() if k[0] == name} == want
        kinds = Counter(change for change, _ in want.values())
        assert kinds["inserted"] - kinds["deleted"] == summary[name].rows_after - summary[name].rows_before
        followed = exports.follow(given, spark.read.parquet(table_path(out, f"{name}_feed")))
        assert followed.exceptAll(after).count() == after.exceptAll(followed).count() == 0
    assert {change for change, _ in found.values()} == {"inserted", "updated", "deleted"}


def test_erased_customers_keep_their_orders(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "odd"), f"{tmp_path}/erased"
    shop = read_shop(spark, root)
    customers, orders, lines = (
        {tuple(r): r for r in t.collect()}.values() for t in (shop.customers, shop.orders, shop.order_items))
    by_ref, placed, engraved = {}, defaultdict(list), Counter()
    for c in customers:
        by_ref[c.customer_id.lower()] = min(c.customer_id, by_ref.get(c.customer_id.lower(), c.customer_id))
    for o in orders:
        placed[o.customer_id].append(o)
    for line in lines:
        engraved[line.order_id] += line.custom_text is not None
    # Requests of the shop, and made-up ones: a customer whose orders are all closed, asked for twice.
    closed = min(c for c in by_ref.values() if placed[c] and not any(o.status in ("PENDING", "IN_PRODUCTION") for o in placed[c]))
    idle = max(c for c in by_ref.values() if not placed[c])
    given = read_requests(spark, root, "delete_requests")
    at = dt.datetime(2026, 9, 1)
    extra = [(-3, "customer", closed.upper(), at), (-2, "customer", closed, at), (-1, "customer", idle, at), (-4, "customer", None, at)]
    requests = given.unionByName(spark.createDataFrame(extra, given.schema))
    want, erased = {}, {}
    for r in sorted(requests.filter("target = 'customer'").collect(), key=lambda r: r.seq):
        customer = by_ref.get((r.ref or "").lower())
        mine = placed[customer]
        if customer is None or customer in erased:
            want[r.seq] = (r.ref, "no_match", None, 0, 0)
        elif any(o.status in ("PENDING", "IN_PRODUCTION") for o in mine):
            want[r.seq] = (r.ref, "deferred", customer, 0, 0)
        else:
            texts = sum((o.notes is not None) + engraved[o.order_id] for o in mine)
            want[r.seq] = (r.ref, "erased", customer, len(mine), texts)
            erased[customer] = len(mine)
    source = f"{tmp_path}/source"
    for name, table in shop.items():
        table.write.parquet(table_path(source, name))
    requests.write.parquet(table_path(source, "delete_requests"))
    got = {r.seq: tuple(r)[1:] for r in jobs.erase_customer_data(spark, source, out=out).collect()}
    assert got == want and {w[1] for w in want.values()} == {"no_match", "deferred", "erased"}

    after = read_shop(spark, out)
    expected = {(c.customer_id, "erased", f"{c.customer_id}@erased.invalid", None, c.created_at) if erased.get(c.customer_id)
                else tuple(c) for c in customers if erased.get(c.customer_id) != 0}
    assert {tuple(c) for c in after.customers.collect()} == expected
    assert {tuple(o) for o in after.orders.collect()} == {
        (*tuple(o)[:4], None if o.customer_id in erased else o.notes) for o in orders}
    gone = {o.order_id for c in erased for o in placed[c]}
    left = after.order_items.filter(F.col("order_id").isin(*gone) & F.col("custom_text").isNotNull())
    assert left.count() == 0 < len(gone)
    totals, before = order_item_totals(after.order_items), order_item_totals(shop.order_items)
    assert totals.exceptAll(before).count() == before.exceptAll(totals).count() == 0
