"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "sales_history": "store bigint, dept bigint, week_date date, weekly_sales double, is_holiday boolean",
    "stores": "store bigint, store_type string, store_size bigint",
    "store_features": """
        store bigint, week_date date, temperature double, fuel_price double,
        markdown1 double, markdown2 double, markdown3 double, markdown4 double, markdown5 double,
        cpi double, unemployment double, is_holiday boolean""",
    "forecast_requests": "request_id bigint, store bigint, dept bigint, week_date date, is_holiday boolean",
    "sales_updates": """
        update_id bigint, store bigint, dept bigint, week_date date, weekly_sales double, is_holiday boolean,
        received_at timestamp_ltz""",
    "csv_lines": "line_id bigint, file_name string, file_kind string, line_no int, line_text string",
    "outside_forecasts": "store bigint, dept bigint, week_date date, forecaster string, yhat double",
    "forecast_paths": "path_id bigint, store bigint, dept bigint, last_date date, yhats array<double>",
    "trial_runs": """
        run_id bigint, experiment_id bigint, run_name string, started_at timestamp_ltz,
        params array<struct<param: string, setting: string>>, logged_score double, log_text string""",
    "model_registry": """
        model_id bigint, model_name string, model_version int,
        fills array<struct<feature: string, fill_value: double>>,
        members array<struct<member_name: string, weight: double, base_value: double>>,
        nodes array<struct<
            member_name: string, tree_no: int, node_no: int,
            feature: string, threshold: double, leaf_value: double>>,
        units array<struct<layer_name: string, unit_no: int, bias: double, weights: array<double>>>""",
    "pretrained_models": """
        pretrained_id bigint, model_version int, context_weeks int, output_weeks int, model_base64 string""",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(table_name: str, actual: StructType) -> None:
    """Raise ``SchemaError`` listing any mismatches with the declared schema, ignoring extra columns and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
