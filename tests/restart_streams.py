"""Runs the stream jobs once in a session of their own and prints how many rows each returns.

Arguments: the data folder, and the folder that sessions share.
"""

import sys

from mercata import jobs
from mercata.session import local_session

root, shared = sys.argv[1:]
spark = local_session(4, 4, conf={"spark.sql.warehouse.dir": f"{shared}/warehouse", "spark.checkpoint.dir": f"{shared}/checkpoints"})
orders = jobs.stream_order_ingest(spark, root).count()
alerts = jobs.stream_late_delivery_alerts(spark, root).count()
months = jobs.stream_monthly_revenue(spark, root).groupBy().sum("total_orders").first()[0]
items = jobs.stream_seller_daily_sales(spark, root).groupBy().sum("items").first()[0]
print("rows", orders, alerts, months, items)
