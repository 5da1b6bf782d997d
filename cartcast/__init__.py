"""Purchase prediction from shop behaviour logs, built on Spark DataFrames.

Subpackages:

- ``sources``: typed readers for the action log, catalogue, user register and
  comment counts; ingestion jobs; exports; the feature store.
- ``functions``: column expressions shared by the operators (window bounds,
  decay weights, safe ratios, keys).
- ``operators``: lazy ``DataFrame -> DataFrame`` building blocks: windowed
  counts, shares, labels, the training matrix, ranking, evaluation, sampling
  and model stages.
- ``plans``: end-to-end jobs wiring the operators together.
- ``streaming``: Structured Streaming ingestion and running counts.
"""

from cartcast.calendar import Calendar, DEFAULT_CALENDAR

__all__ = ["Calendar", "DEFAULT_CALENDAR"]
