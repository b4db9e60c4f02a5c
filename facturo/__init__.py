"""Billing and receivables jobs for a print shop's order ledger, on Spark.

From the order ledger, the association directory, the invoice archive and the
price catalog, the jobs find unbilled and unpaid orders, price their items,
number them with unique monthly invoice numbers and produce invoice
documents, one message per client and an updated ledger, all as DataFrame
transformations. See the README for the layout.
"""
