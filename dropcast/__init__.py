"""dropcast: Spark-native analytics for predicting and explaining a rare yes/no outcome.

The library turns a raw learner-enrolment export and a platform clickstream into
clean model-ready tables, a class-weighted logistic regression, evaluation
tables and ingestion-rate reports.  Everything is a lazy DataFrame plan that
Spark optimises and distributes; only model parameters and a handful of
summary numbers ever reach the Python driver.

Sub-packages:

* ``sources``   -- declared schemas, table readers and report sinks
* ``functions`` -- Column-level helpers (strict date parsing, guarded ratios, keyed hashing, ...)
* ``operators`` -- reusable DataFrame -> DataFrame operators (cleaning, profiling,
  class balance, sampling, model, evaluation, event rates)
* ``streaming`` -- Structured Streaming versions of the event-rate report
* ``plans``     -- the course-completion recipe: end-to-end jobs and report queries
"""

__version__ = "0.1.0"
