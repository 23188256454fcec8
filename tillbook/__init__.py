"""tillbook: retail order-to-cash analytics as Spark DataFrame operators.

Raw order, customer, product, exchange-rate and stock feeds go in; validated,
priced and taxed orders, loyalty points, stock positions, purchase orders,
balanced journals, settlements and sales, customer-value and inventory
reports come out. Every operator is a function from DataFrames to
DataFrames, money is exact decimal, and rejected rows come back as data.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
