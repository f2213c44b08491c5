"""Constructs without a SQL statement of their result: checked by round trips and by shape."""

import json
import os
import re

from pyspark.sql import functions as F

from ledgerline.plans import constructs
from ledgerline.sources.tables import read_shop

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_insert_values_appends_the_literal_row(spark, data_root):
    root = os.path.join(data_root, "odd")
    products = read_shop(spark, root).products
    out = constructs.insert_values(spark, root)
    assert out.count() == products.count() + 1
    added = out.join(products, "product_id", "left_anti").collect()
    assert [(r.name, str(r.base_price), r.material) for r in added] == [
        ("Slate Door Sign with House Number", "34.50", "slate")
    ]


def test_parent_child_keys_agree_and_defaults_fill(spark, data_root):
    root = os.path.join(data_root, "odd")
    pairs = constructs.insert_parent_child(spark, root).collect()
    assert pairs and len({p.order_id for p in pairs}) == len(pairs)
    assert all(UUID.match(p.order_id) and UUID.match(p.order_item_id) for p in pairs)
    defaults = constructs.column_defaults(spark, root)
    requests = spark.read.parquet(os.path.join(root, "order_requests.parquet"))
    joined = defaults.join(requests.select("seq", F.col("specs").alias("asked")), "seq").collect()
    assert all(r.status == "PENDING" for r in joined)
    assert all(r.specs == (r.asked if r.asked is not None else "{}") for r in joined)


def test_write_returning_gives_the_stored_new_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = constructs.write_returning(spark, root).collect()
    assert rows and all(r.is_customizable is not None and r.created_at is not None for r in rows)


def test_uuid_keys_are_unique_v4_text(spark, data_root):
    keys = [r.key for r in constructs.fn_uuid(spark, os.path.join(data_root, "sf0.01")).collect()]
    assert len(set(keys)) == len(keys) and all(UUID.match(k) for k in keys)


def test_json_build_round_trips(spark, data_root):
    root = os.path.join(data_root, "odd")
    items = {r.order_item_id: r for r in read_shop(spark, root).order_items.collect()}
    for r in constructs.fn_json_build(spark, root).collect():
        obj = json.loads(r.spec)
        item = items[r.order_item_id]
        assert obj.get("font") == item.font and obj.get("color") == item.color
        assert obj.get("quantity") == item.quantity
        assert float(obj["unit_price"]) == float(item.unit_price)


def test_json_from_text_keeps_valid_objects(spark, data_root):
    root = os.path.join(data_root, "odd")
    items = {r.order_item_id: r.specs for r in read_shop(spark, root).order_items.collect()}
    for r in constructs.fn_json_from_text(spark, root).collect():
        if r.specs_json is not None:
            # Repeated keys keep their last value, as dict() does with pairs.
            original = json.loads(items[r.order_item_id], object_pairs_hook=dict)
            assert json.loads(r.specs_json) == original
