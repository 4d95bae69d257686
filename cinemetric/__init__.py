"""cinemetric: Spark batch and streaming analytics for movie ratings and tag genomes.

The library computes per-movie rating statistics, rolls them up over multi-valued
genre lists, totals tag-genome relevance against a tag dictionary, draws
reproducible consistent samples, parses delivered CSV text, and runs a set of
reports, graph, similarity and learning jobs over the same tables.

Every operator is a function from DataFrames to DataFrames; file handling lives
in ``sources`` and ``sinks``; whole jobs over a folder of tables live in
``plans``; continuous versions live in ``streaming``.
"""

__version__ = "0.1.0"
