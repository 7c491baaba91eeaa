"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
Null and empty texts pass the filters and are treated as duplicates of each other; see each operator for other edge
cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.corpus import (
    read_repartitioned,
    read_table,
    get_tokenizer_path,
    train_toxicity_model,
)
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.line_dedup import drop_repeated_lines
from reelmart.llm.packing import assemble_sequences, pack_documents
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.toxicity import drop_toxic
from reelmart.scratch import materialize, scratch_scope
from reelmart.session import build_session
from reelmart.sources.commits import CommitLog, current_folder, publish_folder

# Token ID of <|endoftext|> in the standard tokenizer.
END_OF_TEXT = 49407


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each line in only one document."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents a position in a training sequence."""
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish_stages(
    spark: SparkSession, sf_dir: str, location: str, end_id: int = END_OF_TEXT
) -> dict[str, DataFrame]:
    """Like `run`, but publish each stage's output, the retained documents' `tokens` and the assembled `sequences`.

    Each output is published atomically to `location/<name>` and returned keyed by name. An interrupted job resumes
    after its last published output, so a location is tied to one version of one corpus. Reusing it with a different
    `sf_dir` or `end_id` raises ValueError.
    """
    commit_log = CommitLog(spark, location)
    job_config = {"corpus": sf_dir, "end_id": end_id}
    if not commit_log.latest_version():
        commit_log.add(1, job_config)
    if (existing_config := commit_log.read(1)) != job_config:
        raise ValueError(
            f"{location} holds the results of another job: {existing_config}."
        )

    results: dict[str, DataFrame] = {}
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = results[name] = _publish_stage(
            spark, f"{location}/{name}", partial(stage, spark, docs, sf_dir)
        )
    *_, filtered_docs, packing_plan = results.values()

    if not CommitLog(spark, f"{location}/tokens").latest_version():
        write_token_files(
            filtered_docs, f"{location}/tokens", get_tokenizer_path(), end_id
        )
    tokens = read_token_files(spark, f"{location}/tokens")
    sequences = _publish_stage(
        spark,
        f"{location}/sequences",
        partial(assemble_sequences, packing_plan, tokens),
    )
    return {**results, "tokens": tokens, "sequences": sequences}


def main(argv: Sequence[str] | None = None) -> None:
    """Run `publish_stages` from the command line and print each output's row count and path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the results go; name it again to go on after a stop",
    )
    parser.add_argument(
        "--end-id",
        type=int,
        default=END_OF_TEXT,
        help="the token id that ends each document",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, df in publish_stages(
        spark, args.data_dir, args.output, args.end_id
    ).items():
        print(
            name, df.count(), current_folder(spark, f"{args.output}/{name}"), sep="\t"
        )


def _publish_stage(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not CommitLog(spark, location).latest_version():
        with scratch_scope(spark):
            publish_folder(spark, location, compute().write.parquet)
    return spark.read.parquet(current_folder(spark, location))


if __name__ == "__main__":
    main()
