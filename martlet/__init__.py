"""martlet: a Spark-native bookstore sales data mart.

The package turns a raw order database (orders, order lines, a status event
log and the customer, book and author tables around them) into an
analytics-ready dimensional mart, and answers cube-style questions over it.

Layout:

* ``sources``   declared source schemas, strict readers, the versioned table
                store and the load high-water marks.
* ``functions`` column expressions shared by every job (date keys, day
                differences, status labels, text keys and defect rules).
* ``operators`` general DataFrame operators: surrogate keys, lookups, change
                detection, slowly changing dimension loads, data quality rules,
                rollups, top-N and connected components.
* ``plans``     the mart's jobs: cleaning, dimension and fact loads, reports and
                the whole nightly refresh.
* ``streaming`` Structured Streaming variants of the cleaning and fact loads.
"""

__version__ = "0.1.0"
