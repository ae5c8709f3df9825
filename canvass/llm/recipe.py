"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.mixing import cycling_weights, plan_mix
from canvass.llm.packing import pack_best_fit
from canvass.llm.tokenizing import token_pieces
from canvass.llm.toxicity import ToxicityModel
from canvass.operators.sizing import repartition_if_small

NUM_SHARDS = 8
QUERY_SAMPLE_INTERVAL = 100
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SOURCE_WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
SEQUENCE_TOKENS, END_ID = 2048, 0
# This tokenizer drops whitespace and merges only within words.
TOKENIZER_FILE = "word_bpe_49k.json"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3m"


def read_table(
    spark: SparkSession, data_dir: str, name: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read a corpus table, repartitioning for parallelism if it is a single small file."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_small(df, id_col) if len(df.inputFiles()) == 1 else df


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a source mix that targets the corpus's total word count."""
    return plan_mix(
        docs, cycling_weights(SOURCE_WEIGHTS), share=1.0, max_repeats=MAX_REPEATS
    )


def build_packing_layout(
    docs: DataFrame, with_tokens: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence, offset and token checksum.

    Set ``with_tokens`` to also return the token ids. The tokenizer leaves workers little free
    memory, so a small Arrow batch size is set on the session unless one is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_SIZE))
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID, by_word=True)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return pack_best_fit(
        checksummed if with_tokens else checksummed.drop("token_ids"), SEQUENCE_TOKENS
    )
