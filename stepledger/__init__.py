"""Season-over-season score analytics for a rhythm-game competition, built on PySpark."""

__version__ = "0.1.0"
