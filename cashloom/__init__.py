"""cashloom: household cash-flow analytics on Spark.

Bank-transaction exports land per household; cashloom picks each household's
newest export, removes re-imported lines, applies the household's rules to
correct categories and to separate spending, income, refunds and internal
transfers, and derives monthly cash flow, savings rate, category and merchant
rankings, trends and searchable drill-downs, in batch or as exports stream in.
"""

__version__ = "0.1.0"
