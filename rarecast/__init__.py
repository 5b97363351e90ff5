"""rarecast: distributed jobs for predicting rare outcomes with PySpark.

Two domains share one toolbox:

* factory returns: test runs, station visits, assembly scans and repair
  tickets become labelled cohorts and wide measurement features, which are
  profiled, cleaned, sampled and fed to Spark ML classifiers;
* ad clicks: raw click lines become one-hot and hashed sparse features for
  logistic click models, with log loss, ROC and precision-recall reports.

Every operator takes and returns DataFrames; nothing row-level is collected
to the driver.  Only bounded fitted state (key lists, top-k legends,
per-feature statistics, model coefficients) is ever brought back.
"""

__version__ = "0.1.0"
