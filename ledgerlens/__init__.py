"""ledgerlens: accounts-payable invoice analytics on Spark.

Raw ERP invoice extracts go in; typed, validated, enriched invoices (balances,
aging, payment timing, discount outcomes, purchase-order match, duplicate risk
and prioritised exceptions as of a snapshot date) and the reports built on them
come out. Every operator is a DataFrame-to-DataFrame function, so the whole
flow stays one lazy Spark plan until a sink or an action runs it.
"""

from ledgerlens.config import Settings

__all__ = ["Settings"]
