"""The corpus pipeline: raw documents to tokenised training text, in five stages.

Every stage reads what the one before has written, so a failed run can go on from there.  A stage's own
intermediate steps are deleted when the next stage over the same tables starts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from carryover.llm import boilerplate, bpe, jaccard, mixing, quality
from carryover.llm.common import drop_steps, noted_steps
from carryover.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_steps: dict[str, list[str]] = {}


def tidy(stage: Stage) -> Stage:
    """``stage``, which first deletes what the stage before it has stored and no longer needs."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_steps(docs, _steps.pop(sf_dir, []))
        with noted_steps() as _steps[sf_dir]:
            return stage(spark, docs, sf_dir)
    return run


@tidy
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base test or a rule learned from the labels."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@tidy
def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand on many sites from the texts, and count the characters anew."""
    return boilerplate.shortened(docs, "n_chars")


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80 of 100 five-word shingles in common."""
    return jaccard.keep_one(docs)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until each source has its weight."""
    return mixing.mix(docs)


@tidy
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", filter_quality),
    ("line de-duplication", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
