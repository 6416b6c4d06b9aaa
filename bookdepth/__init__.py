"""Limit order book analytics on Spark.

From an exchange order log (placements, cancellations and executions) this
package computes each order's remaining volume, the depth of the book at every
price, the best bid and ask and the relative bid-ask spread, at one instant or
on a regular time grid, for every instrument and trading day at once; it also
validates and ingests the raw feed, and keeps books current from a stream.
"""

__version__ = "0.1.0"
