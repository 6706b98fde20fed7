"""marquee: box-office charts, film catalog and audience ratings on Spark.

The library turns stored chart web pages, tab-separated catalog dumps and a
topic of review messages into typed tables, batch views, key-sorted serving
tables and an opening-weekend report whose ratings stay current as reviews
stream in.  Every step is a DataFrame -> DataFrame function; I/O sits at the
edges in ``marquee.sources`` and whole jobs in ``marquee.plans``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
