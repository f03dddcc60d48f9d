"""Economic indicators by country and year on Spark: decode, unify, publish and analyse."""

__version__ = "0.1.0"
