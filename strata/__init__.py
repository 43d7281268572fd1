"""strata: a layered sales warehouse on Spark.

Raw CRM and ERP extracts are loaded into a *bronze* layer, cleaned into a
*silver* layer and modelled as a *gold* star schema (two dimensions and one
fact).  Everything is expressed with DataFrame operations so Catalyst plans
and distributes the work.

Subpackages:

* ``functions``  -- Column expressions (key normalisation, code decoding,
  integer dates, measure repair).
* ``operators``  -- generic, table-agnostic DataFrame operators: cleansing,
  dimensional modelling and data-quality checks.
* ``sources``    -- delimited-feed readers and the snapshot store that
  replaces tables atomically.
* ``plans``      -- the sales model: schemas, clean/gold builders, reports,
  checks and load jobs.
* ``streaming``  -- Structured Streaming versions of the sales and customer
  loads.
* ``jobs``       -- one ``(spark, source_dir)`` runner per query.
"""

__version__ = "0.1.0"
