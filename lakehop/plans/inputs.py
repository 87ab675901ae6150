"""Access to a data folder's tables and to the pipelines its control rows declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehop.operators.control import LAYERS, fill_env, refreshed_rows
from lakehop.operators.spec import TransformSpec, parse_schema
from lakehop.session import configure
from lakehop.sources import SpecStore, read_table, to_bronze

BRONZE_CONTROL_FILE = "bronze_metadata.csv"
SILVER_CONTROL_FILE = "silver_metadata.csv"
DEFAULT_ENV = "prd"


class Inputs:
    """The input tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self, *topics: str) -> DataFrame:
        """Topic records as read from the broker, optionally of some topics only."""
        df = self.table("topic_messages")
        return df.where(F.col("topic").isin(*topics)) if topics else df

    def bronze(self, *topics: str) -> DataFrame:
        """Bronze rows: the records unchanged plus kafka_date."""
        return to_bronze(self.records(*topics))

    def specs(self) -> SpecStore:
        return SpecStore.from_table(self.spark, self.table("spec_files"))

    def control_rows(self, layer: str, control_file: str | None = None) -> DataFrame:
        df = self.table(f"{layer}_controls")
        if control_file is not None:
            df = df.where(F.col("control_file") == F.lit(control_file))
        return df

    def templated(self, layer: str, control_file: str, env: str = DEFAULT_ENV) -> DataFrame:
        """Rows of one control file with {env} filled, whether or not the file passes."""
        return fill_env(self.control_rows(layer, control_file), env, LAYERS[layer][1])

    def refreshed(self, layer: str, control_file: str, env: str = DEFAULT_ENV) -> DataFrame:
        """Rows of one control file after a refresh (none when the file fails a rule)."""
        return refreshed_rows(self.control_rows(layer, control_file), layer, env)

    def silver_row(self, silver_table: str, env: str = DEFAULT_ENV) -> dict:
        """The first silver control row of a silver table, {env} filled (one row)."""
        rows = (self.templated("silver", SILVER_CONTROL_FILE, env)
                .where(F.trim("silver_table") == F.lit(silver_table)).orderBy("line_no").limit(1).collect())
        if not rows:
            raise LookupError(f"no silver control row for {silver_table}")
        return rows[0].asDict()

    def spec(self, path: str) -> TransformSpec:
        return TransformSpec.parse(self.specs().require(path))

    def schema(self, path: str):
        return parse_schema(self.spark, self.specs().require(path))

    def spec_and_schema(self, spec_path: str, schema_path: str | None):
        """A transformation spec and, when a path is given, its payload schema, fetched
        in one lookup."""
        bodies = self.specs().read_many([spec_path, schema_path])
        if spec_path not in bodies:
            raise FileNotFoundError(f"spec file not found: {spec_path}")
        if schema_path is not None and schema_path not in bodies:
            raise FileNotFoundError(f"spec file not found: {schema_path}")
        spec = TransformSpec.parse(bodies[spec_path])
        return spec, (parse_schema(self.spark, bodies[schema_path]) if schema_path else None)
