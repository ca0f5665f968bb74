"""From raw documents to training batches, with the operators of `axlewatch.llm`.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the data directory. All stages except the last preserve the input schema. Null text is treated as
empty, repeated rows are treated as duplicates, and empty input produces empty output.

When run as a script, the pipeline saves each stage's output so that it can resume after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from axlewatch.llm.commands import build_corpus_parser, get_or_create_session
from axlewatch.llm.exact_dedup import drop_exact_duplicates
from axlewatch.llm.quality import drop_low_quality
from axlewatch.llm.queries import quality_rules, token_batches, weighted_mix
from axlewatch.llm.simhash import drop_near_duplicates
from axlewatch.llm.stages import run_stages
from axlewatch.runtime import new_scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from labels in `sf_dir`."""
    return drop_low_quality(docs, quality_rules(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (Hamming distance <= 3) and keep the lowest-ID row in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to meet per-source targets, then shuffle them."""
    return weighted_mix(docs).documents()


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a slot in a length-bucketed batch."""
    return token_batches(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, staging outputs as Parquet in the shared scratch directory."""
    *_, final_output = run_stages(
        spark, STAGES, sf_dir, new_scratch_dir(spark, "corpus")
    )
    return final_output.rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run any unfinished stages and print each stage's row count and output path."""
    args = build_corpus_parser(
        "corpus_pipeline.py", __doc__.splitlines()[0]
    ).parse_args(argv)
    for output in run_stages(
        get_or_create_session(args), STAGES, args.data, args.output
    ):
        print(output.name, output.rows.count(), output.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
