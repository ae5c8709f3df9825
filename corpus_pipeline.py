"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All but the last return document rows with their
columns unchanged. Null, empty and duplicate rows are handled as documented by each stage's
operator, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from canvass.llm import recipe
from canvass.llm.exact_dedup import drop_exact_duplicates
from canvass.llm.mixing import apply_mix
from canvass.llm.simhash import drop_near_duplicates
from canvass.session import build_session
from canvass.sources import storage
from canvass.workspace import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on ``sf_dir``'s labels. Null text scores as empty."""
    return recipe.fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the lowest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Upsampled rows keep their id; null is its own source."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks into sequences, including duplicates. Null text yields only the EOS token."""
    return recipe.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing Parquet to ``<output>/<stage>``.

    Pass the ``output`` of an interrupted run to resume after its last completed stage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not storage.is_published(spark, path):
            storage.write_table(stage(spark, docs, sf_dir), path)
        docs = storage.read_table(spark, path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
