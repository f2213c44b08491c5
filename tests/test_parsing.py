"""Parsers against plain-Python versions of the same rules, on stored rows and made-up odd texts."""

import decimal
import json
import os
import re

from ledgerline import jobs
from ledgerline.plans.parsing import parse_item_specs, parse_payment_amounts
from ledgerline.sources.tables import read_shop

AMOUNT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def python_amount(text):
    if text is None:
        return None, "missing"
    t = text.strip()
    if not AMOUNT.match(t):
        return None, "unparseable"
    exact = decimal.Decimal(t)
    if exact and exact.adjusted() > 40:
        return None, "overflow"
    if exact.adjusted() < -40:
        exact = decimal.Decimal(0)
    wide = decimal.Context(prec=200)
    value = exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP, context=wide)
    if abs(value) > decimal.Decimal("99999999.99"):
        return None, "overflow"
    if value <= 0:
        return value, "not_positive"
    return value, "ok"


def python_specs(text):
    if text is None:
        return (None, None, None, None, None)
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: ("obj", kv))
    except ValueError:
        return (False, None, None, None, None)
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return (False, None, None, None, None)
    obj = {}
    for k, v in pairs[1]:
        obj[k] = v
    def text_of(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None
    w = obj.get("width_cm")
    width = float(w) if isinstance(w, (int, float)) and not isinstance(w, bool) else None
    return (True, len(obj), text_of("event_type"), text_of("finish"), width)


def test_amounts_match_python(spark, data_root):
    for scale in ("sf0.01", "odd"):
        got = jobs.parse_payment_amounts(spark, os.path.join(data_root, scale)).collect()
        assert got
        for row in got:
            amount, verdict = python_amount(row.amount_text)
            assert (row.amount, row.verdict) == (amount, verdict), row


def test_amount_edge_texts(spark):
    # Made-up amount texts covering each verdict.
    texts = [" 7.50 ", "1,200.00", "99999999.995", "1.005", "0.004", "-5.00", "100000000", "12.5",
             "1e2", "", "abc", None, "+3", ".5", "5.", "1e40", "-0.004", "99999999.99"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, amount string")
    for row in parse_payment_amounts(df).collect():
        assert (row.amount, row.verdict) == python_amount(row.amount_text), row


def test_specs_match_python(spark, data_root):
    for scale in ("sf0.01", "odd"):
        items = read_shop(spark, os.path.join(data_root, scale)).order_items
        specs = dict(items.select("order_item_id", "specs").collect())
        for row in parse_item_specs(items).collect():
            want = python_specs(specs[row.order_item_id])
            got = (row.specs_valid, row.key_count, row.event_type, row.finish, row.width_cm)
            assert got == want, (specs[row.order_item_id], got, want)


def test_specs_edge_texts(spark):
    # Made-up specs texts: repeated keys, wrong types, nesting, truncation and non-objects.
    texts = ['{"a":1,"a":"x","event_type":"w","width_cm":23}', "{}", "[1,2]", '{"a":1} x', None,
             ' { "finish" : null , "width_cm":"12"} ', '{"event_type":5,"width_cm":1.5e1}', "{bad",
             '{"event_type": "graduation', '{"dims":{"w":20},"finish":"gloss","finish":"matte"}', '"s"']
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "order_item_id string, specs string")
    for row in parse_item_specs(df).collect():
        want = python_specs(texts[int(row.order_item_id)])
        got = (row.specs_valid, row.key_count, row.event_type, row.finish, row.width_cm)
        assert got == want, (texts[int(row.order_item_id)], got, want)


def test_extreme_exponents(spark):
    # Made-up amount texts at the edges of the exponent range.
    texts = ["1e99999999", "1e-99999999", "-1e400", "9.999999999999999999999e7", "5e-3", "0E41", "-0e99999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, amount string")
    for row in parse_payment_amounts(df).collect():
        assert (row.amount, row.verdict) == python_amount(row.amount_text), row


def test_amounts_are_rounded_once(spark):
    texts = {"1.00499999999999999999": "1.00", "99999999.99499999999999999999": "99999999.99",
             "\u00a01.005\u2003": "1.01"}
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, amount string")
    got = {r.amount_text: str(r.amount) for r in parse_payment_amounts(rows).collect()}
    assert got == texts


def test_specs_are_exactly_one_object(spark):
    texts = {'{"a":1}': True, ' {"a":1}\n': True, "{}": True, '{"a":1} {"b":2}': False, '{"a":1}}': False,
             '{"a":1},{"b":2}': False, '{"a":1},"end"': False, '{"a":1}]': False, "[]": False, "": False}
    rows = spark.createDataFrame([(t, t) for t in texts], "order_item_id string, specs string")
    assert {r.order_item_id: r.specs_valid for r in parse_item_specs(rows).collect()} == texts
