"""gearhouse: a Spark-native sales warehouse for CRM and ERP extracts.

The library loads six raw extracts (CRM customers, product versions and sales lines; ERP
demographics, locations and the category lookup) into a typed bronze layer, cleanses them into
silver, models a star schema in gold and answers business questions on top of it. Every step is a
``DataFrame -> DataFrame`` function, so Spark plans, partitions and shuffles the work.

Subpackages:

* ``functions`` - column expressions (date parsing, exact rounding, code recoding).
* ``sources``   - raw extract readers and the restartable bronze load.
* ``operators`` - cleansing steps, quality checks, surrogate keys, joins, analytics, reports.
* ``plans``     - the layer builds (silver, gold, warehouse refresh) and one job per question.
* ``streaming`` - Structured Streaming variants of the sales cleansing and monthly totals.
"""

from gearhouse.session import DEFAULT_AS_OF, build_session

__all__ = ["DEFAULT_AS_OF", "build_session"]
