"""Reporting warehouse jobs for company financial data, built on Spark DataFrames.

Raw provider responses are screened, parsed and loaded into keyed raw tables;
data-quality suites check them; models build a staged company view, annual
summaries and a small star schema.  Every step is a function from DataFrames
to a DataFrame made of native Spark expressions.
"""

__version__ = "0.1.0"
