"""lodestar: summary statistics, text weighting and linear regression as Spark jobs.

The package is organised by role:

* ``sources``   - readers and writers for tables, raw text lines and CSV files.
* ``functions`` - column expressions (text cleaning, field parsing, hashing, vectors).
* ``operators`` - DataFrame -> DataFrame building blocks (moments, TF-IDF, splits...).
* ``ml``        - ``pyspark.ml`` stages: gradient-descent regressors and linear models.
* ``plans``     - end-to-end jobs over named tables, one function per job.
* ``streaming`` - Structured Streaming versions of the jobs that must run on feeds.
"""

__version__ = "0.1.0"
