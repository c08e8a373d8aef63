"""Rows that silver leaves out, on hand-made rows."""

from orderly.plans.audits import rejected_order_lines
from orderly.plans.analytics import products_bought_together


def test_a_line_is_rejected_once_with_all_its_reasons(spark):
    lines = spark.createDataFrame(
        [("good", 1, 5, 1, 2.0, 2.0), ("no header", 9, 5, 1, 2.0, 2.0), ("many", None, None, 0, None, 2.0)],
        "rowguid string, salesorderid long, productid long, orderqty int, unitprice double, linetotal double",
    )
    headers = spark.createDataFrame([(1,), (1,), (None,)], "salesorderid long")
    found = {r["rowguid"]: r["reasons"] for r in rejected_order_lines(lines, headers).collect()}
    assert found == {
        "no header": ["header_missing"],
        "many": ["productid_not_null", "salesorderid_not_null", "valid_orderqty", "valid_unitprice"],
    }


def test_lift_compares_shared_orders_with_chance(spark):
    baskets = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (4, 9)], "salesorderid long, productid long")
    assert [tuple(r) for r in products_bought_together(baskets).collect()] == [(7, 8, 2, 3, 2, 2 * 4 / (3 * 2))]
