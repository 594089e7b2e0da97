"""Spark jobs that load a handmade-goods marketplace into a star schema.

Three differently shaped order sources are conformed into craftsman,
customer and product dimensions and an order fact with change-aware upserts
and stable surrogate keys; a monthly craftsman report is refreshed from the
star. Every step is a DataFrame operator built from Spark's own functions.
"""

__all__ = ["schemas"]
