"""Pipeline that turns a data directory's ``documents`` table into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import stages
from txrisk.llm.corpus import scratch_work
from txrisk.sources.tables import materialize, overwrite_table, get_table_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_each_copy),
    ("substring_dedup", stages.cut_repeated_passages),
    ("pii", stages.mask_identifiers),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage to read."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    with scratch_work(spark, "training-sequences") as path:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return overwrite_table(last_stage(spark, docs, sf_dir), path)
