"""picsift: image dataset collection and curation as Spark DataFrame jobs.

The package turns the raw records of an image-collection workload (search
specs, recorded API responses, stored HTML pages, seed lists, a COCO-style
index and the log of image downloads) into curated outputs: validated and
deduplicated manifests with deterministic filenames, annotation sheets,
dataset statistics and operational reports.

Layout:

- ``functions``: Column expressions (naming, URL handling, image headers,
  verdicts). They stay inside Spark's JVM and whole-stage code generation.
- ``operators``: DataFrame -> DataFrame building blocks (selection,
  deduplication, reports, labels, COCO index work).
- ``sources``: readers with declared schemas, HTML and JSON extraction,
  file listings and the HTTP fetcher.
- ``sinks``: image store, manifest exports, annotation sheets.
- ``plans``: end-to-end jobs taking ``(spark, root)``, where ``root`` is the
  folder holding the input tables.
- ``streaming``: Structured Streaming versions of the manifest jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (HTML parsing, URL resolution, fetching)
# are shipped by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
