"""Build a validated dimensional warehouse from raw, denormalised hotel booking exports with Spark."""

__version__ = "0.1.0"
