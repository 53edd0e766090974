"""Inference with pretrained forecasting models. No fitting is performed."""

import base64
import posixpath
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, size, transform
from pyspark.sql.types import ArrayType, DoubleType

from panelcast.functions.arrays import (
    array_mean,
    last_values,
    left_pad,
    population_stddev_or_one,
    standardize,
)
from panelcast.functions.forecasts import clip_at_zero, nan_to_null
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources.folders import Folder
from panelcast.sources.registry import load_dense_layer

CONTEXT_WEEKS = 512
# Sentinel horizon: return all steps from a single model call.
SINGLE_CALL = -1

# Maps a matrix of context windows and a padding mask (0 where padded) to a matrix of forecast steps.
MaskedPredictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PretrainedModel:
    """A model that maps standardised context windows, left-padded with zeros, to standardised forecasts.

    ``load`` returns the predict function, which receives at most ``batch_size`` series per call. ``load`` runs once
    per Python worker, and its result is cached for that worker's later tasks.
    """

    name: str
    load: Callable[[], MaskedPredictor]
    context_weeks: int = CONTEXT_WEEKS
    batch_size: int = 1024

    @classmethod
    def from_registry(cls, model: Row) -> "PretrainedModel":
        """Load a saved network with one ``hidden`` ReLU layer and an ``output`` layer."""
        (hidden, hidden_bias), (output, output_bias) = load_dense_layer(
            model, "hidden"
        ), load_dense_layer(model, "output")

        def predict(contexts: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return np.maximum(contexts @ hidden + hidden_bias, 0) @ output + output_bias

        return cls(
            f"{model.model_name} v{model.model_version}", lambda: predict, len(hidden)
        )

    @classmethod
    def from_table(cls, models: DataFrame) -> "PretrainedModel":
        """Load the latest version from a table of ONNX models."""
        latest = models.orderBy(desc("model_version"), desc("pretrained_id")).first()
        if latest is None:
            raise LookupError(
                "There is no stored pretrained model; name a model file instead."
            )
        write_model = partial(
            Folder.write_bytes, content=base64.b64decode(latest.model_base64)
        )
        return cls._from_onnx(
            models.sparkSession,
            f"pretrained v{latest.model_version}",
            write_model,
            latest.context_weeks,
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, context_weeks: int = CONTEXT_WEEKS
    ) -> "PretrainedModel":
        """Load an ONNX file of any size from any file system that Spark can read."""
        return cls._from_onnx(
            spark,
            posixpath.basename(path),
            partial(Folder.copy_in, source=path),
            context_weeks,
        )

    @classmethod
    def _from_onnx(
        cls,
        spark: SparkSession,
        name: str,
        write_model: Callable[[Folder, str], None],
        context_weeks: int,
    ) -> "PretrainedModel":
        """Wrap an ONNX model that takes contexts and an optional ``mask``; its first output is the point forecast.

        ``write_model`` saves it to shared storage under a unique name. Each executor downloads the file once, so the
        model is never serialised into a task or broadcast. Requires ``onnxruntime`` on the executors.
        """
        folder = Folder(spark, f"{ensure_checkpoint_dir(spark)}/pretrained")
        file_name = f"{uuid.uuid4().hex}.onnx"
        write_model(folder, file_name)
        spark.sparkContext.addFile((folder / file_name).uri)

        def load() -> MaskedPredictor:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(SparkFiles.get(file_name), options)
            dtypes = {
                arg.name: "f8" if arg.type == "tensor(double)" else "f4"
                for arg in session.get_inputs()
            }

            def predict(contexts: np.ndarray, mask: np.ndarray) -> np.ndarray:
                inputs = {
                    name: (mask if name == "mask" else contexts).astype(dtype)
                    for name, dtype in dtypes.items()
                }
                return session.run(None, inputs)[0]

            return predict

        return cls(name, load, context_weeks, batch_size=32)

    def forecast(
        self, series: DataFrame, horizon: Column | int | None = None
    ) -> DataFrame:
        """Add ``yhats``, the forecast for each ``history``, in sales units and clipped at 0.

        Without a ``horizon``, the model is called once. With a ``horizon``, which may vary by series, predictions are
        fed back into the context autoregressively until the horizon is reached.
        """
        mean, stddev = col("center"), col("spread")
        n_steps = (
            lit(SINGLE_CALL)
            if horizon is None
            else greatest(lit(horizon), lit(0)).cast("int")
        )
        yhats = self._steps(
            left_pad("context", self.context_weeks, lit(0.0)), size("context"), n_steps
        )
        trimmed_yhats = (
            col("yhats") if horizon is None else F.slice("yhats", 1, n_steps)
        )
        return (
            series.withColumn("context", last_values("history", self.context_weeks))
            .withColumn("center", array_mean("context"))
            .withColumn("spread", population_stddev_or_one("context", mean))
            .withColumn("context", standardize("context", mean, stddev))
            .withColumn("yhats", yhats)
            .withColumn(
                "yhats",
                transform(
                    trimmed_yhats,
                    lambda yhat: clip_at_zero(nan_to_null(yhat) * stddev + mean),
                ),
            )
            .drop("context", "center", "spread")
        )

    @cached_property
    def _steps(self) -> Callable[..., Column]:
        """The prediction UDF, shared by all forecasts of this model because workers cache loaded models per UDF."""
        load = self.load
        shapes = {0: [self.context_weeks]}

        def make_predict_fn() -> Callable[..., np.ndarray]:
            return partial(_forecast_autoregressively, load())

        return_type = ArrayType(DoubleType())
        udf = predict_batch_udf(
            make_predict_fn,
            return_type=return_type,
            batch_size=self.batch_size,
            input_tensor_shapes=shapes,
        )
        return udf.asNondeterministic()


def _forecast_autoregressively(
    predict: MaskedPredictor, values: np.ndarray, n_known: np.ndarray, reach: np.ndarray
) -> np.ndarray:
    """Return forecasts right-padded with zeros. A series is excluded from later calls once it reaches its horizon."""
    context_length = values.shape[1]
    mask = (np.arange(context_length) >= context_length - n_known[:, None]).astype(
        float
    )
    active = np.arange(len(values))
    chunks = []
    n_steps = 0
    while len(active):
        outputs = predict(values, mask)
        chunks.append(np.zeros((len(reach), outputs.shape[1])))
        chunks[-1][active] = outputs
        n_steps += outputs.shape[1]
        still_active = reach[active] > n_steps
        values = np.hstack([values, outputs])[still_active, -context_length:]
        mask = np.hstack([mask, np.ones(outputs.shape)])[still_active, -context_length:]
        active = active[still_active]
    return np.hstack(chunks)
