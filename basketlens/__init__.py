"""basketlens: customer analytics over retail invoice lines, on Spark.

Cleans and profiles invoice lines, reports revenue and cohort retention,
builds recency / frequency / monetary features, clusters customers into
named segments, models churn and six-month value, compares segments with
rank tests, effect sizes and bootstrap intervals, and exports scored
customers with recommended actions. Every job is a DataFrame plan or a
model fit; see README.md.
"""

__version__ = "0.1.0"
