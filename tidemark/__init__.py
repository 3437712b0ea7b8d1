"""tidemark: type-2 history of repeatedly published statistical snapshots, as Spark jobs.

Delimited snapshot files are scanned, typed and fingerprinted into staging rows, merged into
type-2 slowly changing histories with delete detection, and every run is recorded in an audit log.
"""

__version__ = "0.1.0"
