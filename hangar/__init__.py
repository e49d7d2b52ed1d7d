"""hangar: a Spark-native warehouse for a maker of unmanned aircraft.

Raw operational tables, nested negotiation documents and attendance files are
landed as raw tables, exposed as typed staging views, checked for data quality
and turned into analytic marts.  Every transformation is a DataFrame-to-DataFrame
function built from Spark built-ins, so the same code runs on a laptop or on a
cluster.

Layout:

* ``hangar.session``     a session with the settings the jobs are designed around
* ``hangar.schemas``     declared source schemas and status domains
* ``hangar.functions``   column-expression helpers (rounding, rates, months, trims)
                         and parallel global ranks
* ``hangar.sources``     readers, writers, table landing and views
* ``hangar.operators``   staging models, marts, checks and derived tables
* ``hangar.plans``       end-to-end jobs and ``(spark, data_dir)`` entry points
* ``hangar.streaming``   incremental versions of selected marts
"""

__version__ = "0.1.0"
