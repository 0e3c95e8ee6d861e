"""tessera: all-of completion joins over frame requests and tile arrivals on Spark.

A request says "at frame time ``ts``, cube X needs the tiles of cameras
[c1..cn]"; an arrival says "camera c delivered its tile for ``ts``".  The
library releases each request once every camera it needs has arrived for the
same frame time, copes with replayed, re-sent and out-of-order rows, and
reports unmatched requests, missing cameras and unrequested arrivals at an
event-time deadline.  Everything is expressed as DataFrame transformations
(batch) or Structured Streaming queries (streams).
"""

__all__ = ["session"]
