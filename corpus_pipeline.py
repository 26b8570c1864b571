"""Pipeline that transforms raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including arbitrary extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import line_dedup, mixing, recipe, simhash, toxicity
from lodgelens.llm.expressions import word_count
from lodgelens.llm.frames import pack, materialize, unpack
from lodgelens.session import build_session
from lodgelens.sources.tables import read_table_as_stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table in `sf_dir`.

    Null and empty texts are scored like any text with no informative n-grams. Duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, recipe.fit_toxicity_model(docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all words as a result.

    `n_chars` is recomputed from the new text. Null, empty and blank texts pass through. Rows with the same id and
    text retain the same lines and are deduplicated in the next stage.
    """
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null texts and texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting each zero, one or two times.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    packed_df = pack(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(F.col("text")),
    )
    return unpack(mixing.apply_mix(recipe.plan_training_mix(packed_df)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids`, the token count, and digests of the ids and the decoded text.

    Null text is encoded as an empty string. Existing columns with the same names as the new ones are overwritten.
    """
    return recipe.tokenize(docs).drop("text")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table_as_stored(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    for stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="folder with the documents and labels tables")
    parser.add_argument(
        "output", help="new folder to store the token ids in as Parquet"
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted master",
    )
    arguments = parser.parse_args(argv)
    run(build_session(arguments.local_cores), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
