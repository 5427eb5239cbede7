"""fleethealth: failure-risk analytics for fleets of machines, on Spark.

Labels run-to-failure histories, builds rolling sensor features, trains and compares failure
classifiers with Spark MLlib, scores readings in batch or as a stream, raises and resolves
alerts, and reports machine health and fleet measures.
"""

__version__ = "0.1.0"
