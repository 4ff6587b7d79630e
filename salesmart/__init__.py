"""Spark jobs that build a vehicle-kit sales warehouse and its reporting marts."""
