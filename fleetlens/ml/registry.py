"""Publishing and loading models under a kind and minute stamp.

A model version is saved as ``<kind>_yyyy-MM-dd_HH-mm`` in a folder of its own under ``<root>/<kind>`` and then
recorded in the manifest, so a reader never loads a half-written model. The
loader takes the newest recorded version of a kind, or a named fallback path,
or reports that no model exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
