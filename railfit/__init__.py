"""railfit: which trains fit on which railway tracks, as Spark DataFrame jobs.

The package turns infrastructure registers (XML dumps, knowledge-graph
triples, OCR'd clearance tables and track centre lines) into answers about
loading gauges: which profile fits inside which, the biggest standard train
each segment takes, hex-grid summaries and stitched map lines.

Layout:

* ``sources``   - readers for the raw inputs (tables, XML, CSV, OCR pages).
* ``functions`` - column expressions: number and WKT parsing, projections,
  hexagonal cells, significant-digit rounding.
* ``operators`` - DataFrame-to-DataFrame steps (profiles, register, graph,
  clearance, platforms, network, trails).
* ``sinks``     - writers for CSV, JSON features, hex layers and stages.
* ``plans``     - whole jobs and one callable per named query.
* ``streaming`` - incremental ingest of arriving register dumps.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
