"""Customer-churn analytics on Spark: ingest, profile, train, evaluate and score."""

from holdfast.spec import SUBSCRIBERS, FeatureSpec

__all__ = ["SUBSCRIBERS", "FeatureSpec"]
