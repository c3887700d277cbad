"""Input loaders and session defaults for corpus jobs."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.llm.bpe import Vocabulary
from touchline.llm.labels import in_fold
from touchline.operators.frames import ensure_parallelism
from touchline.sources.tables import Tables

# Several copies of each batch sent to Python are held off-heap. Parquet reader batches have no size limit
# in bytes, and a document's token ids take several times the memory of its text.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}
VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def text_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a text job's entry point to apply any `SMALL_BATCH_CONFIG` settings the session has not set.

    The settings must persist after the call because the job's result is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        for key, value in SMALL_BATCH_CONFIG.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        return job(spark, *args, **kwargs)

    return wrapper


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores if it has too few splits."""
    return ensure_parallelism(Tables(spark, data_dir)["documents"], "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from classifier training."""
    return in_fold(5, 0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, excluding the holdout set."""
    return Tables(spark, data_dir)["labels"].where(~is_held_out())


def tokenizer_file(name: str) -> Path:
    """Return the path to a file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_default_vocabulary() -> Vocabulary:
    """Load the default byte-level BPE vocabulary."""
    return Vocabulary.load(tokenizer_file(VOCABULARY_FILE))
