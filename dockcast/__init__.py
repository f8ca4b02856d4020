"""dockcast: station availability forecasting on Spark.

Ingests a bike-share network's station sheet, availability snapshots and weather
feed, turns recent history into per-station lag features, trains boosted
regression trees that forecast parked bikes 30, 60 and 120 minutes ahead, and
lines up earlier forecasts with what actually happened.  Every step is a
DataFrame transformation; MLlib does the training.
"""

from dockcast.horizons import DEFAULT_AS_OF, H30, H60, H120, HORIZONS, Horizon

__all__ = ["DEFAULT_AS_OF", "H30", "H60", "H120", "HORIZONS", "Horizon"]
