"""Distributed statistics: one Spark aggregation produces the moments, and only
small p x p results are solved on the driver."""
