"""A third of all rows on one key: results stay whole and exact."""

from pyspark.sql import functions as F

from hangar import schemas
from hangar.operators import finance, marts, staging


def _skewed_orders(spark, n=60000):
    # Generated orders: every third one belongs to customer 1 and product 1.
    ids = spark.range(n)
    hot = (F.col("id") % 3 == 0)
    return ids.select(
        (F.col("id") + 1).alias("order_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("contractor_id"),
        (F.col("id") % 7 + 1).alias("quantity"),
        ((F.col("id") % 1000) / 10 + 1).cast("decimal(18,2)").alias("total_price"),
        F.lit("USD").alias("currency"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("order_date"),
        F.lit(None).cast("date").alias("delivery_deadline"),
        F.lit(None).cast("date").alias("actual_delivery_date"),
        F.when(F.col("id") % 11 == 0, "terminated").otherwise("fulfilled").alias("status"),
        F.lit(1).cast("long").alias("responsible"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 39 + 2).alias("product_id"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SALES_ORDERS.fields])


def test_revenue_by_customer_under_skew(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        so = staging.stg_sales_orders(_skewed_orders(spark))
        customers = spark.range(1, 1000).select(F.col("id").alias("contractor_id"),
                                                F.concat(F.lit("c"), F.col("id")).alias("contractor_name"),
                                                F.lit("NORWAY").alias("country"), F.lit("research").alias("client_type"))
        got = {r.contractor_id: (r.total_orders, float(r.total_revenue)) for r in
               marts.mart_revenue_by_contractor(so, customers).collect()}
        want = {r.contractor_id: (r.n, float(r.rev)) for r in
                so.filter(F.col("status") != "terminated").groupBy("contractor_id")
                .agg(F.count("order_id").alias("n"), F.sum("total_price").alias("rev")).collect()}
        assert got == want
        assert sum(v[0] for v in got.values()) == so.filter(F.col("status") != "terminated").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_payments_on_one_invoice(spark):
    n = 30000
    pays = spark.range(n).select(
        F.col("id").alias("payment_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("invoice_id"),
        F.lit(1).cast("decimal(18,2)").alias("amount"),
        F.lit("2025-03-01").cast("date").alias("payment_date"),
        F.lit("wire").alias("method"))
    from decimal import Decimal

    invoices = spark.createDataFrame([(7, "sales_order", 1, 1, None, Decimal("5.00"), "USD", None, None, "paid")],
                                     "invoice_id long, source_type string, source_id long, client_id long, "
                                     "supplier_id long, amount decimal(18,2), currency string, issue_date date, "
                                     "due_date date, status string")
    dup = finance.duplicate_payments(pays, invoices).collect()
    assert [(r.invoice_id, r.payment_count, float(r.excess)) for r in dup] == [(7, 10000, 9995.0)]
    rec = finance.receivables_by_contractor(invoices, pays).first()
    assert float(rec.paid) == 10000.0 and float(rec.outstanding) == -9995.0
