"""Rail reservation analytics on Spark.

Fare tables, seat inventory, booking, cancellation, queue promotion, audits and
reports over whole tables of reservations, expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
