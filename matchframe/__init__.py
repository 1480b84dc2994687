"""matchframe: Spark jobs that match volunteers (supply) with aid requests
(demand): loading and validation, matching, scoring, trends and streams."""

from .tables import Tables

__all__ = ["Tables"]
