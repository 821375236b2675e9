"""The learners as ``pyspark.ml`` stages, for use in a ``Pipeline`` and with Spark's tuning tools.

An estimator fits one model per distinct value of ``keyCols``, or one global model if none are set. Fitted state is
stored in tables, so a ``PipelineModel`` of millions of models is saved and loaded by the executors.
"""

from shardlearn.ml.classification import (
    CascadeClassifier,
    CascadeModel,
    HopfieldClassifier,
    HopfieldModel,
    SvmClassifier,
    SvmModel,
)
from shardlearn.ml.feature import ArrayAssembler, CyclicalEncoder, CyclicalEncoderModel

__all__ = [
    "ArrayAssembler",
    "CascadeClassifier",
    "CascadeModel",
    "CyclicalEncoder",
    "CyclicalEncoderModel",
    "HopfieldClassifier",
    "HopfieldModel",
    "SvmClassifier",
    "SvmModel",
]
