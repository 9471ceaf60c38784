"""Graph algorithms on an edge DataFrame, ``links``: distinct, non-null ``src`` and ``dest`` pairs without self-loops.

Edges may be arbitrarily skewed towards a hub. Every aggregation here uses a map-side combine, and every join on
a node goes through ``join_dimension``. Loops keep their state in scratch tables, which survive executor loss. The
edges are scanned several times, so pass a DataFrame read directly from storage.
"""
