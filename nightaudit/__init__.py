"""Hotel reservation ingestion, validation and revenue reporting on Apache Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     forecasting, risk and clustering models
``sources``    tables, drop folders and scratch space
``jobs``       batch jobs that write output: ingestion, reports, derived tables
``streaming``  long-running streaming jobs
``plans``      predefined queries that take a session and a data directory
"""

from nightaudit.session import build_session
from nightaudit.settings import IngestSettings
from nightaudit.sources.store import Store

__all__ = ["IngestSettings", "Store", "build_session"]
