"""Retail-banking warehouse on Spark.

Raw extracts of a bank (accounts, clients, cards, loans, standing orders,
postings and district demographics) arrive as append-only logs. The package
keeps the current row of every key, decodes legacy codes and dates, builds a
star schema (dimensions, owner-attributed posting fact, daily closing
balances, yearly district statistics), keeps type 2 history of client moves
and loan status, and reports on data quality, deliveries and activity.

Every transform is a function from DataFrames to a DataFrame, so Catalyst
sees one plan per job; I/O stays in :mod:`bankmart.sources` and
:mod:`bankmart.plans.publish`.
"""

__all__ = ["session", "jobs"]
