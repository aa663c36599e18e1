"""labelscope: screening, training and evaluation of binary classifiers on Spark.

The library turns raw labelled records into a clean case table, profiles and
tests every feature for a difference between the two classes, makes
reproducible holdout and cross-validation splits, trains logistic and small
feed-forward classifiers by full-batch gradient descent over distributed data,
and evaluates, tunes and ranks the resulting models.

Every operator is a function from DataFrames to DataFrames.  Fitted state
(modes, levels, scaler statistics, network weights) is small and kept apart
from the case rows, which never pass through the driver.
"""

from labelscope.roles import FeatureRoles

__all__ = ["FeatureRoles"]
