"""From raw documents to a training corpus: clean, deduplicated, mixed by source and cut into shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage returns
the columns of ``documents``; the last one also adds ``size``, ``shard`` and ``slot``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm import plans
from cardwarden.llm.sharding import write_shards
from cardwarden.scratch import create_managed_folder, scope
from cardwarden.session import build_session

STAGES = [
    ("toxicity", plans.remove_toxic),
    ("near_duplicates", plans.remove_near_duplicates),
    ("decontamination", plans.remove_benchmark_leaks),
    ("mixing", plans.mix_documents),
    ("sharding", plans.shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch folder, so losing an executor recomputes
    at most part of one stage. Once a checkpoint is written, the stage's intermediate tables and the previous
    checkpoint are deleted, so the scratch folder never holds more than two versions of the corpus.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = create_managed_folder(spark, name)
        with scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(checkpoint.location)
        if previous_checkpoint is not None:
            previous_checkpoint.remove()
        docs = spark.read.schema(result.schema).parquet(checkpoint.location)
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
