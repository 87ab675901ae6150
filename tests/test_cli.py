"""The command line runs a named job into Parquet and refreshes control tables."""

from lakehop.__main__ import main
from lakehop.schemas import BRONZE_CONTROL_COLUMNS


def test_refresh_controls(spark, tmp_path):
    # made-up control file for the test
    csv = tmp_path / "bronze.csv"
    csv.write_text(",".join(BRONZE_CONTROL_COLUMNS) + "\n"
                   + "1,1,w_{env}_v1,u,p,s,emea,w_{env}_v1,bronze,/c/{env},,,,,,\n")
    table = str(tmp_path / "controls")
    assert main(["refresh-controls", "bronze", "stg", str(csv), table]) == 0
    row = spark.read.parquet(table).first()
    assert (row.kafka_topic, row.bronze_checkpoint, row.trigger_interval) == ("w_stg_v1", "/c/stg", None)
