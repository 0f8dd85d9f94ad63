"""Booking analytics on Spark: bronze bookings to a star schema and gold marts."""

__version__ = "0.1.0"
