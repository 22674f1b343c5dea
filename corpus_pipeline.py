"""Filter raw documents by language, deduplicate and decontaminate them, and encode them as token ids.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the data folder. All but the last only filter rows,
preserving their values and any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.llm import bpe
from pricetide.llm.corpus import or_empty, read_corpus_table
from pricetide.llm.decontamination import drop_contaminated
from pricetide.llm.exact_dedup import drop_exact_duplicates
from pricetide.llm.jaccard_join import drop_near_duplicates
from pricetide.llm.language_id import drop_rejected, train_language_models
from pricetide.session import build_session
from pricetide.sources.scratch import stage, stepwise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled documents, and drop texts that match none, are null or have no letters."""
    return drop_rejected(docs, train_language_models(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the smallest id. Fully duplicated rows collapse to one."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by shingle similarity and keep the smallest id per cluster. Rows with no id or no words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and short texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, packed `token_ids` and `round_trips` flag. Null text counts as empty."""
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text"), bpe.Vocabulary.load(spark)
    )
    round_trips = col("decoded") == or_empty("text").cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, encode = (stage_fn for _, stage_fn in STAGES)
    with stepwise(spark) as persist_result:
        for stage_fn in filters:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return persist_result(encode(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
