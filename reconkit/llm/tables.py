"""Readers for the corpus tables and tokenizer vocabulary, and the train/test split."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reconkit.llm.columns import assign_fold
from reconkit.llm.vocabulary import Vocabulary, read_ranks
from reconkit.sources.inputs import Inputs

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Maps each label to (number of folds, fold held out from training).
_HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs(spark, data_dir).table(name)


def is_held_out(label: str) -> Column:
    """Return whether ``doc_id`` is in the test fold for ``label``. Null ids are always held out."""
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label]
    return coalesce(assign_fold(col("doc_id"), num_folds) == held_out_fold, lit(True))


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out(label))


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Read the multilingual BPE ranks from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR.

    A path without a URI scheme is resolved on the driver's local filesystem.
    """
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {RANKS_FILE}"
        )
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return Vocabulary(read_ranks(spark, f"{folder}/{RANKS_FILE}"))
