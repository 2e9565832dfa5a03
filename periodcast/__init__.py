"""periodcast: keyed mixed-cadence series to daily rows and quarter forecasts, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so the whole job stays one Catalyst plan that Spark partitions, shuffles
and optimises. Readers and writers live in :mod:`periodcast.sources`, composite jobs
in :mod:`periodcast.plans` and streaming jobs in :mod:`periodcast.streaming`; the batch
jobs also run from the command line with ``python -m periodcast``.
"""

__version__ = "0.1.0"
