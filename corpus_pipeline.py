"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymize, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory described in
``fareloom.llm.queries``. All stages except the last preserve their input columns, regardless of column
names. Every stage processes texts without truncation, passes through nulls in other columns, and returns
an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.columns import temp_column_name, with_struct_column
from fareloom.llm.decontamination import drop_contaminated
from fareloom.llm.packing import assemble_sequences, join_token_ids, tokenize_pieces
from fareloom.llm.pseudonyms import pseudonymize_text
from fareloom.llm.queries import (
    fit_quality_classifier,
    build_packing_layout,
    get_pseudonym_key,
    read_table,
    read_texts,
)
from fareloom.llm.simhash import drop_near_duplicates
from fareloom.session import build_session
from fareloom.sources.files import OwnedFolder, StoragePath
from fareloom.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and duplicates get the same prediction.
    """
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars`` by the length change. All rows and nulls are preserved."""
    temp_col = temp_column_name(docs, "new_text")
    result_df = with_struct_column(
        docs,
        temp_col,
        pseudonymize_text(F.col("text").cast("string"), get_pseudonym_key(spark))[
            "text"
        ],
    )
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length(temp_col) - F.length("text"), F.lit(0))
        result_df = result_df.withColumn("n_chars", F.col("n_chars") + length_delta)
    return result_df.withColumn("text", F.col(temp_col)).drop(temp_col)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within 4,096-token sequences.

    Every row is packed; a null or empty text becomes a single EOS token.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_documents),
]


def _write_atomically(rows: DataFrame, root: StoragePath, name: str) -> None:
    """Write to a hidden staging directory and then rename, so partial output is never visible."""
    staging_dir = OwnedFolder.create(root, "_draft")
    try:
        rows.write.parquet((staging_dir / name).path)
        (staging_dir / name).move_to(root / name)
    finally:
        staging_dir.remove()


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet to ``<folder>/<stage>`` and read back, so losing an executor reruns
    only its tasks and every stage can be audited. The training texts are the output of ``pseudonyms``.
    ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.

    Raises ``FileExistsError`` if ``folder`` already contains stage outputs, since they may come from different
    input. With ``resume``, they are reused as is and the run continues from the first incomplete stage.
    """
    root = (
        StoragePath(spark, folder) if folder else create_scratch_folder(spark, "corpus")
    )
    completed = [name for name, _ in STAGES if (root / name).exists()]
    if completed and not (
        resume and completed == [name for name, _ in STAGES[: len(completed)]]
    ):
        raise FileExistsError(
            f"{root.path} holds {completed}; resume a stopped run or choose a new folder"
        )
    docs = read_texts(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        if name not in completed:
            _write_atomically(stage(spark, docs, sf_dir), root, name)
        docs = spark.read.parquet((root / name).path)
    return docs


def read_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token ids and chunk start offsets of each packed sequence from a completed run."""
    texts, layout = (spark.read.parquet(f"{folder}/{name}") for name, _ in STAGES[-2:])
    return assemble_sequences(join_token_ids(layout, tokenize_pieces(texts)))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's result and for 'sequences'",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on with a stopped run of the same input and key",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    root = StoragePath(spark, args.output)
    run(spark, args.data, args.output, args.resume)
    if not (root / "sequences").exists():
        _write_atomically(
            read_training_sequences(spark, args.output), root, "sequences"
        )


if __name__ == "__main__":
    main()
