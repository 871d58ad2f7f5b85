"""Preprocess incoming policies for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.encoding import TargetEncoding
from foldwright.operators.imputation import Imputer
from foldwright.plans.policies.features import FILLED, fit_fills, fit_vehicle_encoding
from foldwright.plans.policies.tables import VEHICLE_MODEL, read_training_policies
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import stream_table
from foldwright.streaming.progress import run_available_now
from foldwright.workspace import checkpoint, run_concurrently

_ENCODED_COLUMN = f"{VEHICLE_MODEL}_te"


def _load_or_fit_preprocessors(
    spark: SparkSession, source: str, outputs: Outputs
) -> tuple[Imputer, TargetEncoding]:
    """Load the imputer and target encoding, fitting and saving them first if no earlier run has."""
    if not (outputs.is_whole("fills") and outputs.is_whole("encoding")):
        train_df = checkpoint(
            read_training_policies(spark, source, [*FILLED, VEHICLE_MODEL])
        )
        imputer, encoding = run_concurrently(
            spark, lambda: fit_fills(train_df), lambda: fit_vehicle_encoding(train_df)
        )
        outputs.tables(fills=imputer.to_table(spark), encoding=encoding.to_table())
    imputer, encoding = (
        spark.read.parquet(outputs.path(name)) for name in ("fills", "encoding")
    )
    return Imputer.from_table(imputer), TargetEncoding.from_table(encoding)


def stream_policy_preparation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute and target-encode incoming policies, and return all policies prepared so far.

    The first run fits ``fills`` and ``encoding`` on the training policies and saves them; later runs reuse them.
    Each micro-batch writes its own partition of ``prepared``, which is overwritten if the batch is replayed.
    """
    outputs = Outputs(spark, output)
    imputer, encoding = _load_or_fit_preprocessors(spark, source, outputs)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = encoding.transform(
            imputer.transform(batch_df), {VEHICLE_MODEL: _ENCODED_COLUMN}, "id"
        )
        outputs.table(
            f"prepared/batch={batch_id}",
            prepared_df.select("id", *FILLED, _ENCODED_COLUMN),
        )

    stream_df = stream_table(spark, source, "policies_test").select(
        "id", *FILLED, VEHICLE_MODEL
    )
    run_available_now(stream_df.writeStream.foreachBatch(append_batch), outputs)
    return outputs.read(
        "prepared",
        f"{stream_df.drop(VEHICLE_MODEL).schema.toDDL()}, {_ENCODED_COLUMN} double",
    ).drop("batch")
