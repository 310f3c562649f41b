"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and write.

    spark-submit corpus_pipeline.py DATA_DIR SHARDS_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
consumes the full output of the previous stage and is materialized before the next one starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forgepulse import build_session
from forgepulse.llm import decontamination, mixing, simhash, token_shards, toxicity
from forgepulse.llm.corpus import read_table, limit_disk_usage
from forgepulse.llm.tokenizer import Tokenizer
from forgepulse.plans.lineage import materialize, release, scratch_folder

SHARDS_SETTING = "spark.forgepulse.shards.dir"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, max_distance=4)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that shares a word n-gram with a benchmark item."""
    index = decontamination.index_benchmark(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, index)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mixing.mix_sources(docs, mixing.STANDARD_MIXTURE)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return their index, with one row per training sequence.

    ``spark.forgepulse.shards.dir`` sets the output directory. If it is unset, this is a trial run:
    shards go to the shared scratch directory and are kept only until the application ends.
    """
    output_dir = spark.conf.get(SHARDS_SETTING, None) or scratch_folder(spark, "shards")
    return token_shards.write_token_shards(docs, output_dir, Tokenizer.load()).index(
        spark
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the output of the last stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with limit_disk_usage(spark):
            previous, docs = docs, materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("shards_dir")
    args = parser.parse_args()
    spark = build_session({SHARDS_SETTING: args.shards_dir})
    print(f"{run(spark, args.data_dir).count()} sequences in {args.shards_dir}")


if __name__ == "__main__":
    main()
