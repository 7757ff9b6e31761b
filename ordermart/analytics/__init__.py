"""Business reports on revenue, sellers, buyers, products, payments and delivery.

Each report is a function that takes a `Star` or staging tables. Each module defines its reports
first, followed by the jobs that run them on a data directory. Jobs that accept `warehouse_dir`
query the warehouse stored there, or fall back to views over the first export if it is omitted.
"""
