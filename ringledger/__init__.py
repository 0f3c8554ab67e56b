"""Contact-centre cost and performance analytics on Spark.

Prices contact-centre interactions per minute across several billing
accounts and builds the cost, performance, sentiment, dashboard and
data-quality reports over them as DataFrame transformations.
"""

__version__ = "0.1.0"
