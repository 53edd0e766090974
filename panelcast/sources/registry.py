"""Look up and register models in the registry table, which stores one complete model per row."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, inline, size, when

from panelcast.session import ddl_to_arrow_schema
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.tables import Tables
from panelcast.sources.workspace import Workspace

REGISTRY_TABLE = "model_registry"
# Spark's reader loads a row's arrays in full, at about 200 bytes per node. Larger models are read one field at a time.
MAX_NODES_PER_BATCH = 500_000


def get_latest_model(registry_df: DataFrame, name: str) -> Row:
    """Return the highest version of a model. Versions are compared numerically and may not follow ``model_id``."""
    model = _select_versions(registry_df, name).first()
    if model is None:
        raise LookupError(f"The registry has no model named {name}.")
    return model


def list_model_versions(registry_df: DataFrame, name: str) -> list[Row]:
    """Return all versions of a model in descending order."""
    return _select_versions(registry_df, name).collect()


def load_model_nodes(registry_df: DataFrame, model_id: int) -> pa.Table:
    """Collect a model's ``nodes`` as an Arrow table. The node count depends on hyperparameters, not on data size."""
    model_df = registry_df.filter(col("model_id") == model_id)
    if model_df.select(size("nodes.tree_no")).collect()[0][0] <= MAX_NODES_PER_BATCH:
        return model_df.select(inline("nodes")).toArrow()
    field_names = registry_df.schema["nodes"].dataType.elementType.names
    return pa.table(
        {
            name: model_df.select(explode(col("nodes")[name])).toArrow()[0]
            for name in field_names
        }
    )


def get_current_registry(tables: Tables, workspace: Workspace) -> DataFrame:
    """Return the workspace registry if a model has been registered there, otherwise the source registry."""
    return (
        workspace.read(REGISTRY_TABLE)
        if workspace.has(REGISTRY_TABLE)
        else tables.registry
    )


def register_model_version(
    workspace: Workspace,
    registry_df: DataFrame,
    name: str,
    arrays: Mapping[str, pa.Table],
) -> DataFrame:
    """Write and return a copy of the registry with a model's next version, given as the elements of its array columns.

    The write is atomic. Each model is stored in its own file, so reading one does not decode the others.
    """
    matching_versions = when(col("model_name") == name, col("model_version"))
    max_id, max_version = registry_df.agg(
        F.max("model_id"), F.max(matching_versions)
    ).first()
    row = {
        "model_id": [(max_id or 0) + 1],
        "model_name": [name],
        "model_version": [(max_version or 0) + 1],
    }
    for column, elements in arrays.items():
        row[column] = pa.ListArray.from_arrays(
            [0, len(elements)], elements.to_struct_array().combine_chunks()
        )
    schema = ddl_to_arrow_schema(SCHEMAS[REGISTRY_TABLE])
    new_entry = pa.table(
        {column: row.get(column, [[]]) for column in schema.names}, schema
    )
    with workspace.table_versions(REGISTRY_TABLE).add() as version:
        registry_df.write.option("maxRecordsPerFile", 1).parquet(
            version.path, mode="append"
        )
        version.publish_table("added.parquet", new_entry)
    return workspace.read(REGISTRY_TABLE)


def load_dense_layer(model: Row, layer_name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a saved dense layer's weights, with shape (inputs, units), and its biases."""
    units = sorted(
        (unit for unit in model.units if unit.layer_name == layer_name),
        key=lambda unit: unit.unit_no,
    )
    return np.array([unit.weights for unit in units]).T, np.array(
        [unit.bias for unit in units]
    )


def _select_versions(registry_df: DataFrame, name: str) -> DataFrame:
    return registry_df.filter(col("model_name") == name).orderBy(
        desc("model_version"), desc("model_id")
    )
